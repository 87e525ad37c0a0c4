"""Near-duplicate documents: a MinHash forest proposes neighbours, full shingle sets confirm them.

Every document gets a long MinHash signature. The forest sorts documents by
several parts of it: documents that share a prefix of one such order form a
region, and the region's smallest id is its centre. Regions with very many
documents are also cut at a greater depth, which gives their documents closer
centres. Documents are compared with their centres on full shingle sets, and
those that differ from a centre are compared with its other documents too, so
that no link is lost however large a group is. Linked documents form a class.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banklap.llm.components import connected_components
from banklap.llm.stored import written
from banklap.llm.word_hashes import mix, shingle_sets
from banklap.session import ship_package

#: Sorted orders, and the number of MinHashes at which a region begins in each. Two sets with a similarity of
#: 0.8 share no region with a probability of (1 - 0.8 ** 6) ** 40, or 5 in a million.
ORDERS, DEPTH = 40, 6
#: Documents in a region beyond which it is also cut at double depth.
CROWDED = 1_000
#: Bytes of text that one task compares around a centre.
GROUP_BYTES = 32_000_000

_FACTORS = np.random.default_rng(7).integers(0, 2**32, ORDERS * DEPTH, dtype=np.uint32) | np.uint32(1)


def signature_keys(hashes: np.ndarray) -> np.ndarray:
    """For each sorted order, one 64-bit key of the first ``DEPTH`` MinHashes."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 2**32 - 1, np.uint32)
    for i in range(0, len(low), 4096):
        np.minimum(least, (low[i : i + 4096, None] * _FACTORS).min(axis=0), out=least)
    keys = np.zeros(ORDERS, np.uint64)
    for column in least.reshape(ORDERS, DEPTH).T.astype(np.uint64):
        keys = mix(keys + column + np.uint64(1))
    return mix(keys + np.arange(ORDERS, dtype=np.uint64))


def _sign(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, same, keys = [], [], []
        n_bytes = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
        for s in shingle_sets(batch.column("text"), size):
            counts.append(len(s))
            same.append((mix(s).sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(s + np.uint64(1))) if len(s) else np.uint64(0)))
            keys.append(signature_keys(s) if len(s) else np.zeros(0, np.uint64))
        ends = np.cumsum([0, *map(len, keys)])
        flat = np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)
        pair = np.array(same, np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), n_bytes, pa.array(counts, pa.int64()), pa.array(pair[:, 0]), pa.array(pair[:, 1]),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))],
            names=["doc_id", "n_bytes", "n_shingles", "set_a", "set_b", "keys"],
        )


def _overlaps(table: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray, object]:
    """Ids and set sizes of the documents, and a function that counts what each shares with the i-th."""
    ids, rows = np.unique(table.column("doc_id").to_numpy(), return_index=True)
    sets = list(shingle_sets(table.column("text").combine_chunks().take(pa.array(rows)), size))
    sizes = np.array([len(s) for s in sets], np.int64)
    starts = np.cumsum(sizes) - sizes
    known, numbers = np.unique(np.concatenate(sets), return_inverse=True)

    def shared(i: int) -> np.ndarray:
        mark = np.zeros(len(known), np.int64)
        mark[numbers[starts[i] : starts[i] + sizes[i]]] = 1
        return np.add.reduceat(mark[numbers], starts)

    return ids, sizes, shared


def _compare(key: tuple, table: pa.Table, size: int, percent: int) -> pa.Table:
    """Links among the documents around one centre, as few as join all that are linked.

    Documents that match the centre are linked with it. Each document that
    does not is compared with all documents at hand, and reported in a row
    without ``b``. Where documents are marked ``far``, only these are compared.
    """
    centre = key[0].as_py()
    ids, sizes, shared = _overlaps(table, size)
    root = np.arange(len(ids))
    links: list[tuple[int, int | None]] = []

    def link(i: int) -> np.ndarray:
        both = shared(i)
        linked = np.flatnonzero(100 * both >= percent * (sizes + sizes[i] - both))
        roots, firsts = np.unique(root[linked], return_index=True)
        links.extend((int(ids[i]), int(ids[j])) for j in linked[firsts[roots != root[i]]])
        root[np.isin(root, roots)] = root[i]
        return linked

    far = np.flatnonzero(np.isin(ids, table.column("doc_id").filter(table.column("far")).to_numpy()))
    if not len(far):
        far = np.setdiff1d(np.arange(len(ids)), link(int(np.searchsorted(ids, centre))))
        links.extend((int(ids[i]), None) for i in far)
    for i in far:
        link(i)
    a, b = zip(*links) if links else ((), ())
    return pa.table({"centre": pa.array([centre] * len(a), pa.int64()), "a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links(texts: DataFrame, members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links among the members (``doc_id``, ``n_bytes``) of every ``centre``.

    A centre with much text is split into blocks that all hold the centre.
    The documents far from such a centre then visit all of its blocks, in
    portions of bounded size too.
    """

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        return _compare(key, table, shingle_words, percent)

    blocks = F.ceil(F.sum("n_bytes") / GROUP_BYTES).cast("int")
    centres = written(members.groupBy("centre").agg(F.greatest(blocks, F.lit(1)).alias("blocks")), "centres")
    own = F.array(F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    dealt = members.join(centres, "centre").select(
        "doc_id", "centre", F.explode(F.when(F.col("doc_id") == F.col("centre"), everywhere).otherwise(own)).alias("block"),
        F.lit(0).alias("portion"), F.lit(False).alias("far"),
    )

    def compared(dealt: DataFrame) -> DataFrame:
        grouped = texts.join(dealt, "doc_id").groupBy("centre", "block", "portion")
        return written(grouped.applyInArrow(compare, "centre long, a long, b long"), "links")

    links = compared(dealt)
    split = centres.where("blocks > 1")
    if not split.isEmpty():
        far = links.where("b is null").select(F.col("a").alias("doc_id"), "centre").distinct().join(split, "centre")
        far = far.join(members, ["doc_id", "centre"])
        portions = far.groupBy("centre").agg(F.ceil(F.sum("n_bytes") / GROUP_BYTES).cast("int").alias("portions"))
        visits = far.join(portions, "centre").select(
            "doc_id", "centre", F.explode(everywhere).alias("block"),
            F.pmod(F.xxhash64("doc_id"), "portions").cast("int").alias("portion"), F.lit(True).alias("far"),
        )
        hosts = dealt.drop("portion").join(portions, "centre").select(
            "doc_id", "centre", "block", F.explode(F.sequence(F.lit(0), F.col("portions") - 1)).alias("portion"), "far"
        )
        links = links.unionByName(compared(hosts.unionByName(visits)))
    return links.where("b is not null").select("a", "b")


def _signed(docs: DataFrame, size: int) -> DataFrame:
    """Text length, set size, set digest and forest keys of every document, written once."""
    ship_package(docs.sparkSession)
    schema = "doc_id long, n_bytes long, n_shingles long, set_a long, set_b long, keys array<long>"
    return written(docs.select("doc_id", "text").mapInArrow(partial(_sign, size=size), schema), "signatures")


def _centres(firsts: DataFrame) -> DataFrame:
    """Pairs of a document and the centre of a region that it lies in."""
    places = firsts.select("doc_id", F.posexplode("keys").alias("order", "key"), "keys").select(
        "doc_id", "key", F.xxhash64("key", F.get("keys", (F.col("order") + 1) % ORDERS)).alias("deeper")
    )

    def around(places: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        regions = places.groupBy(key).agg(F.min("doc_id").alias("centre"), F.count("*").alias("n")).where("n > 1")
        inside = places.join(regions, key)
        return inside, inside.where("doc_id <> centre").select("doc_id", "centre")

    inside, pairs = around(places, "key")
    crowded = inside.where(F.col("n") > CROWDED).select("doc_id", "deeper")
    return pairs.unionByName(around(crowded, "deeper")[1]).distinct()


def near_duplicate_classes(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of word shingles have a Jaccard
    similarity of ``percent`` or more; ``component_id`` is the smallest id that
    links reach, and that document is kept. Null texts and texts without
    words have no shingles and are linked with nothing; shorter texts have
    their whole word sequence as one shingle. Repeated rows stay repeated and
    share a class; rows without an id are left out. Other columns of ``docs``
    are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    signed = _signed(docs, shingle_words)
    same_set = ["set_a", "set_b", "n_shingles"]
    sets = signed.where("n_shingles > 0").groupBy(*same_set)
    leaders = sets.agg(F.min(F.struct("doc_id", "n_bytes", "keys")).alias("d")).select("d.*")
    pairs = written(_centres(leaders.select("doc_id", "keys")), "neighbours")
    members = pairs.unionByName(pairs.select(F.col("centre").alias("doc_id"), "centre").distinct())
    members = members.join(leaders.select("doc_id", "n_bytes"), "doc_id")
    classes = connected_components(_links(docs, members, shingle_words, percent))
    firsts = sets.agg(F.min("doc_id").alias("first"))
    by_set = firsts.join(classes, F.col("first") == F.col("node"), "left").select(
        *same_set, F.coalesce("component", "first").alias("component")
    )
    result = signed.select("doc_id", *same_set).join(by_set, same_set, "left")
    component = F.coalesce("component", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def keep_one_of_each(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents that are the first of their near-duplicate class, with all their columns.

    Rows that repeat an id and its text count once; different texts with one id
    stay or go together. Rows without an id can't be linked, and all stay.
    """
    kept = near_duplicate_classes(docs, shingle_words, percent).where("kept").select("doc_id").distinct()
    first = docs.join(kept, "doc_id", "left_semi").withColumn("__text", F.xxhash64("text")).dropDuplicates(["doc_id", "__text"])
    return first.select(docs.columns).unionByName(docs.where("doc_id is null"))
