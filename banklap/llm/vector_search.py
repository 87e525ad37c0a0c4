"""Exact nearest vectors by inner product, with blocks left out that cannot hold any.

Vectors that are strong in the same component lie next to each other in the
index, cut into blocks with the highest and lowest value of every component.
For a query these sum up to a bound for all products with a block. A task
visits its blocks for each query from the highest bound down, scores a block's
vectors together, and stops when a bound falls below the worst product kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from banklap.session import ship_package, work_path

#: Vectors in one block.
BLOCK = 1_024
#: Queries sent to the tasks at a time, for which the index is read once, and queries that are scored together.
QUERIES_PER_PASS, TOGETHER = 20_000, 2_000
#: Sums of products below this are exact in floating point.
EXACT = 2**53

_SCHEMA = "width int, ids binary, vectors binary, high array<long>, low array<long>"
_LEAST = -(2**63)


def whole_components(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down to whole numbers; null for a vector with a null or non-finite component."""
    x = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(x, lambda v: F.floor(v * scale)))


def _matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as rows, with zeros after the end of shorter ones."""
    lengths, flat = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy()
    out = np.zeros((len(vectors), max(width, lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = flat
    return out


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            part = batch.slice(start, size)
            ids = part.column("vec_id").to_numpy()
            order = np.argsort(ids, kind="stable")
            vectors = _matrix(part.column("vector"))[order]
            edges = [pa.array([x.tolist()], pa.list_(pa.int64())) for x in (vectors.max(axis=0), vectors.min(axis=0))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([vectors.shape[1]], pa.int32()), pa.array([ids[order].tobytes()]), pa.array([vectors.tobytes()]), *edges],
                names=["width", "ids", "vectors", "high", "low"],
            )


def build_index(vectors: DataFrame, path: str, block: int = BLOCK) -> None:
    """Write the blocks of all vectors (``vec_id``, ``vector`` of whole numbers) to a new folder ``path``.

    Rows without an id or a vector are left out; repeated rows are vectors of their own.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.where("vec_id is not null and vector is not null").select(
        F.col("vec_id").cast("long"), "vector", F.array_position("vector", F.array_max("vector")).alias("strongest")
    )
    laid = rows.repartitionByRange("strongest", "vec_id").sortWithinPartitions("strongest", "vec_id").drop("strongest")
    laid.mapInArrow(partial(_blocks, size=block), _SCHEMA).write.parquet(path)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of two sets of rows, exact: in floating point where that is safe, for it is much faster."""
    if int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * max(a.shape[1], 1) < EXACT:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


class Best:
    """The ``k`` highest products of each query so far, equal ones by id."""

    def __init__(self, ids: np.ndarray, k: int):
        self.ids, self.k = ids, k
        self.found = np.zeros((3, 0), np.int64)
        self.least = np.full(len(ids), _LEAST)

    def visit(self, rows: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score the queries at ``rows`` with one block, in which ids ascend."""
        scores = _products(queries[rows], vectors)
        own = np.flatnonzero(np.isin(self.ids[rows], ids))
        scores[own] = np.where(self.ids[rows[own], None] == ids, _LEAST, scores[own])
        if len(ids) >= self.k:
            self.least[rows] = np.maximum(self.least[rows], np.partition(scores, len(ids) - self.k, axis=1)[:, -self.k])
        row, at = np.nonzero((scores >= self.least[rows, None]) & (scores > _LEAST))
        self.found = np.concatenate([self.found, [rows[row], ids[at], scores[row, at]]], axis=1)

    def settle(self) -> None:
        """Keep the best of what was found, and raise the bars that later blocks must reach."""
        query, ids, scores = self.found
        order = np.lexsort((ids, -scores, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        self.found = self.found[:, order[place < self.k]]
        last = place == self.k - 1
        self.least[query[last]] = scores[order][last]


def _search(batches: Iterator[pa.RecordBatch], asked: Broadcast, k: int) -> Iterator[pa.RecordBatch]:
    all_ids, all_queries = asked.value
    parts = [slice(i, i + TOGETHER) for i in range(0, len(all_ids), TOGETHER)]
    best = [Best(all_ids[p], k) for p in parts]
    for batch in batches:
        width = max([all_queries.shape[1], *batch.column("width").to_pylist()])
        high, low = _matrix(batch.column("high"), width), _matrix(batch.column("low"), width)
        for part, kept in zip(parts, best):
            queries = np.pad(all_queries[part], ((0, 0), (0, width - all_queries.shape[1])))
            bounds = _products(np.maximum(queries, 0), high) + _products(np.minimum(queries, 0), low)
            order = np.argsort(-bounds, axis=1)
            for nth in order.T:
                alive = bounds[np.arange(len(nth)), nth] >= kept.least
                if not alive.any():
                    break
                for block in np.unique(nth[alive]):
                    ids = np.frombuffer(batch.column("ids")[block].as_buffer(), np.int64)
                    vectors = np.frombuffer(batch.column("vectors")[block].as_buffer(), np.int64).reshape(len(ids), -1)
                    kept.visit(np.flatnonzero(alive & (nth == block)), queries[:, : vectors.shape[1]], ids, vectors)
                kept.settle()
    for part, kept in zip(parts, best):
        query, ids, scores = kept.found
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (all_ids[part][query], ids, scores)], names=["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, block: int = BLOCK) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers; a
    vector is never found for a query with its own id, equal products are
    ranked by ``vec_id``, and missing components of shorter vectors count as 0.
    Rows without an id or a vector take no part. Repeated query rows count
    once. Other columns are not read. Products must fit 64 bits.
    """
    spark = vectors.sparkSession
    build_index(vectors, path := work_path(spark, "vector-blocks"), block)
    index = spark.read.parquet(path)
    queries = queries.where("vec_id is not null and vector is not null").select(F.col("vec_id").cast("long"), "vector").distinct()
    passes = max(1, -(-queries.count() // QUERIES_PER_PASS))
    result = None
    for i in range(passes):
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == i).toArrow().combine_chunks()
        ids = asked.column("vec_id").to_numpy()
        sent = spark.sparkContext.broadcast((ids, _matrix(pa.concat_arrays(asked.column("vector").chunks)) if len(ids) else np.zeros((0, 0), np.int64)))
        part = index.mapInArrow(partial(_search, asked=sent, k=k), "query_id long, vec_id long, score long")
        result = part if result is None else result.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return result.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
