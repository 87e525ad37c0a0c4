"""Ranked search over a block index of words: exact best documents without reading most postings.

Documents are indexed in shards of bounded size. A word's postings in a shard
are cut into blocks, each with its highest word count and its shortest
document. These bound what the word can add to a score: in a shard, the words
of a query are taken from the highest bound down until the rest together
cannot lift a document into the best ones. The rest are read only where the
bounds of a candidate's own blocks still leave it a chance. The best documents
of all shards are then merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from banklap.llm.word_hashes import text_slices, word_hashes
from banklap.session import ship_package

#: Terms, with repeats, that close a shard of the index; a document lies in one shard, however long it is.
TERMS_PER_SHARD = 4_000_000
#: Postings in one block of a shard's list.
BLOCK = 128
#: Queries sent to the tasks at a time; the index is read once for each such set.
QUERIES_PER_PASS = 5_000
#: Stands for a missing ``doc_id`` in the index.
NO_ID = -(2**63)

#: Bytes that belong to terms: ASCII letters and digits, and all of multi-byte characters. Others count as blanks.
_TERM_BYTES = np.full(256, ord(" "), np.uint8)
for _first, _last in ((48, 57), (65, 90), (97, 122), (128, 255)):
    _TERM_BYTES[_first : _last + 1] = np.arange(_first, _last + 1)

_SCHEMA = (
    "shard long, block int, term long, n_docs long, n_terms long, doc_ids array<long>, lengths array<int>, "
    "firsts array<int>, lasts array<int>, top_counts array<int>, least_lengths array<int>, ends array<int>, data binary"
)


def terms_of(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a text column as (first row, hashes of all terms, index of each row's first term and the end).

    Terms are runs of letters and digits, A-Z in lower case; every character outside ASCII counts as a letter.
    """
    for row, data, starts in text_slices(texts):
        yield row, *word_hashes(_TERM_BYTES[data], starts)


def _widths(values: np.ndarray) -> np.ndarray:
    """Bytes that hold each value: 1, 2 or 4."""
    return np.where(values < 256, 1, np.where(values < 65536, 2, 4))


def _lists(flat: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(flat.astype(np.int32)))


def _shard(number: int, block: int, ids: list, terms: list[np.ndarray], lengths: np.ndarray) -> pa.RecordBatch:
    """Rows of one shard: one with its documents, and one for each term with its blocks of postings."""
    words, docs = np.concatenate(terms), np.repeat(np.arange(len(lengths)), lengths)
    order = np.argsort(words, kind="stable")
    words, docs = words[order], docs[order]
    new_word = np.diff(words, prepend=~words[:1]) != 0
    at = np.flatnonzero(new_word | (np.diff(docs, prepend=-1) != 0))
    counts = np.diff(at, append=len(words))
    docs, firsts = docs[at], np.flatnonzero(new_word[at])
    sizes = np.diff(firsts, append=len(at))
    starts = np.flatnonzero((np.arange(len(at)) - np.repeat(firsts, sizes)) % block == 0)
    stops = np.append(starts[1:], len(at))
    rows = pa.array([None, *words[at[firsts]].view(np.int64).tolist()], pa.int64())
    if len(at):
        gaps = np.diff(docs, prepend=0)
        gaps[starts] = 0
        top, gap = np.maximum.reduceat(counts, starts), np.maximum.reduceat(gaps, starts)
        least = np.minimum.reduceat(lengths[docs], starts)
        wide = np.repeat(np.stack([_widths(gap), _widths(top)], 1), stops - starts, axis=0)
        kept = np.concatenate([np.arange(4) < wide[:, :1], np.arange(4) < wide[:, 1:]], 1)
        data = np.stack([gaps, counts], 1).astype("<u4").view(np.uint8).reshape(-1, 8)[kept]
        block_ends = np.cumsum((stops - starts) * (_widths(gap) + _widths(top)))
    else:
        top = least = block_ends = np.zeros(0, np.int64)
        data = np.zeros(0, np.uint8)
    # Blocks and bytes up to the end of each row's term; the row of documents comes first and has none.
    until = np.concatenate([[0], np.searchsorted(starts, firsts + sizes)]).astype(np.int64)
    bytes_until = np.concatenate([[0], block_ends])[until]
    own_ends = block_ends - np.repeat(bytes_until[:-1], np.diff(until))
    none = np.zeros(len(firsts), np.int64)
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(rows), number)), pa.array(np.full(len(rows), block, np.int32)), rows,
        pa.array(np.concatenate([[np.count_nonzero(lengths)], sizes])), pa.array(np.concatenate([[lengths.sum()], none])),
        pa.ListArray.from_arrays(pa.array([0] + [len(ids)] * len(rows), pa.int32()), pa.array(ids, pa.int64())),
        _lists(lengths, np.full(len(rows), len(lengths))),
        *[_lists(x, until) for x in (docs[starts], docs[stops - 1], top, least, own_ends)],
        pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(np.concatenate([[0], bytes_until]).astype(np.int32)), pa.py_buffer(data)]),
    ], names=[c.split()[0] for c in _SCHEMA.split(", ")])


def _index(batches: Iterator[pa.RecordBatch], terms_per_shard: int, block: int) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    ids, terms, lengths, size = [], [], [], 0
    for batch in batches:
        for row, words, ends in terms_of(batch.column("text")):
            ids += pc.fill_null(batch.column("doc_id")[row : row + len(ends) - 1], NO_ID).to_pylist()
            terms.append(words)
            lengths.append(np.diff(ends))
            size += len(words)
            if size >= terms_per_shard:
                yield _shard(number, block, ids, terms, np.concatenate(lengths))
                ids, terms, lengths, size, number = [], [], [], 0, number + 1
    if ids:
        yield _shard(number, block, ids, terms, np.concatenate(lengths))


def build_index(docs: DataFrame, path: str, terms_per_shard: int = TERMS_PER_SHARD, block: int = BLOCK) -> None:
    """Write the index of ``doc_id`` and ``text`` of all documents to a new folder ``path``.

    Null texts have no terms. Repeated rows are documents of their own. Other
    columns of ``docs`` are not read. Terms are told apart by 64-bit hashes.
    """
    ship_package(docs.sparkSession)
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(partial(_index, terms_per_shard=terms_per_shard, block=block), _SCHEMA).write.parquet(path)


class Postings:
    """One term in one shard; blocks are decoded when they are first needed."""

    def __init__(self, row: dict, norms: np.ndarray, norm):
        self.firsts, self.lasts, self.ends = row["firsts"], row["lasts"], np.concatenate([[0], row["ends"]])
        self.bounds = saturation(row["top_counts"].astype(np.int64), norm(row["least_lengths"].astype(np.int64)))
        self.widths, self.data, self.norms = _widths(row["top_counts"]), row["data"], norms
        self.sizes = [row["block"]] * (len(self.firsts) - 1) + [(row["n_docs"] - 1) % row["block"] + 1]
        self.decoded: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        if i not in self.decoded:
            n, wide = self.sizes[i], self.widths[i]
            packed = np.frombuffer(self.data, np.uint8, self.ends[i + 1] - self.ends[i], self.ends[i]).reshape(n, -1)
            whole = np.zeros((n, 8), np.uint8)
            whole[:, : packed.shape[1] - wide] = packed[:, :-wide]
            whole[:, 4 : 4 + wide] = packed[:, -wide:]
            gaps, counts = whole.view("<u4").astype(np.int64).T
            docs = self.firsts[i] + np.cumsum(gaps)
            self.decoded[i] = docs, saturation(counts, self.norms[docs])
        return self.decoded[i]

    def blocks(self, which) -> tuple[np.ndarray, np.ndarray]:
        docs, parts = zip(*map(self.block, which))
        return np.concatenate(docs), np.concatenate(parts)

    @cached_property
    def whole(self) -> tuple[np.ndarray, np.ndarray]:
        return self.blocks(range(len(self.firsts)))


def saturation(count, norm):
    """What ``count`` occurrences add to a score, before the term's weight; more for more, less in longer documents."""
    return 1_000_000_000 * count // (1_000 * count + 8 * norm)


def _best(scores: np.ndarray, k: int) -> int:
    """The ``k``-th highest score, or 0 with fewer."""
    return int(np.partition(scores, len(scores) - k)[-k]) if len(scores) >= k else 0


def search_shard(lists: dict[int, Postings], n_docs: int, query: dict[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a shard that can be among the ``k`` best for ``query`` (weight by term), with their scores."""
    found = [(weight, lists[t]) for t, weight in query.items() if t in lists and weight]
    found.sort(key=lambda x: -x[0] * int(x[1].bounds.max()))
    rest = np.cumsum([0, *[w * int(p.bounds.max()) for w, p in reversed(found)]])[::-1]
    scores, least, i = np.zeros(n_docs, np.int64), 1, 0
    # Essential lists: a document that is in none of them cannot reach the best k.
    while i < len(found) and rest[i] >= least:
        weight, postings = found[i]
        docs, parts = postings.whole
        scores[docs] += weight * parts
        least, i = max(least, _best(scores[docs], k)), i + 1
    some = np.flatnonzero(scores)
    for j in range(i, len(found)):
        weight, postings = found[j]
        some = some[scores[some] + rest[j] >= least]
        block = np.minimum(np.searchsorted(postings.lasts, some), len(postings.lasts) - 1)
        inside = (postings.firsts[block] <= some) & (some <= postings.lasts[block])
        alive = scores[some] + np.where(inside, weight * postings.bounds[block], 0) + rest[j + 1] >= least
        some, needed = some[alive], np.unique(block[alive & inside])
        if len(needed):
            docs, parts = postings.blocks(needed)
            at = np.minimum(np.searchsorted(docs, some), len(docs) - 1)
            scores[some] += np.where(docs[at] == some, weight * parts[at], 0)
            least = max(least, _best(scores[some], k))
    some = some[scores[some] >= least]
    return some, scores[some]


def _queries(items: DataFrame) -> Iterator[list[tuple[int, Counter]]]:
    """The terms of all distinct items, a bounded number of items at a time."""
    items = items.select(F.col("item_id").cast("long"), "text").distinct()
    passes = max(1, -(-items.count() // QUERIES_PER_PASS))
    for i in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).collect()
        queries = []
        for first, words, ends in terms_of(pa.array([r.text for r in rows], pa.string())):
            queries += [(rows[first + n].item_id, Counter(words[a:b].view(np.int64).tolist())) for n, (a, b) in enumerate(zip(ends, ends[1:]))]
        yield queries


def _ranker(weighted: Broadcast, n: int, total: int, k: int):
    """A function that ranks the documents of one shard for every query."""

    def best(table: pa.Table) -> pa.Table:
        norm = lambda lengths: 25 + 75 * lengths * n // total
        is_term = pc.is_valid(table.column("term"))
        (documents,) = table.filter(pc.invert(is_term)).select(["doc_ids", "lengths"]).to_pandas().to_dict("records")
        table, norms = table.filter(is_term), norm(documents["lengths"].astype(np.int64))
        rows = table.drop_columns(["doc_ids", "lengths"]).to_pandas().to_dict("records")
        lists = {row["term"]: Postings(row, norms, norm) for row in rows}
        out = []
        for i, item, query in weighted.value:
            docs, scores = search_shard(lists, len(norms), query, k)
            ids = documents["doc_ids"][docs]
            first = np.lexsort((ids, -scores))[:k]
            out += [(i, item, int(ids[j]), int(scores[j])) for j in first]
        return pa.table([pa.array(c, pa.int64()) for c in zip(*out)] or [pa.array([], pa.int64())] * 4, names=["query", "item_id", "doc_id", "score"])

    return best


def search(spark: SparkSession, path: str, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of the index at ``path`` for every item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    A term weighs more the fewer documents hold it; its count in a document
    saturates, sooner in short documents. Only documents with a score above 0
    are ranked, equal scores by ``doc_id``. Items without terms find nothing and
    repeated item rows count once; different texts with one ``item_id`` are
    ranked apart. Other columns of ``items`` are not read.
    """
    ship_package(spark)
    index = spark.read.parquet(path)
    n, total = index.where("term is null").agg(F.sum("n_docs"), F.sum("n_terms")).first()
    n, total = n or 0, max(total or 0, 1)
    result = None
    for queries in _queries(items):
        wanted = F.broadcast(spark.createDataFrame([(t,) for t in set().union(*[q for _, q in queries])], "term long"))
        held = index.join(wanted, "term", "left_semi")
        weights = {r.term: math.floor(1000 * math.log((2 * n + 2) / (2 * r.n + 1))) for r in held.groupBy("term").agg(F.sum("n_docs").alias("n")).collect()}
        weighted = spark.sparkContext.broadcast(
            [(i, item, {t: c * weights[t] for t, c in query.items() if t in weights}) for i, (item, query) in enumerate(queries)]
        )
        documents = index.where("term is null")
        part = held.select(index.columns).unionByName(documents).groupBy("shard").applyInArrow(_ranker(weighted, n, total, k), "query long, item_id long, doc_id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        part = part.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
            "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"
        )
        result = part if result is None else result.unionByName(part)
    return result
