"""Proportional stratified interleaving of documents into shards.

Rows of every source are put into a seeded random order; the fraction of its
source that precedes a row places it between 0 and 1, and the rows sorted by
that fraction are cut into shards of equal count. Each shard then holds every
source in the proportion of the whole, to within a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Rows that one window of a ranking holds on average.
ROWS_PER_BIN = 20_000


def _ranked(rows: DataFrame, groups: list[str], place: Column, order: list[Column], bins: int, name: str) -> DataFrame:
    """``rows`` with ``name``: the rank (from 0) in each group by ``order``, and ``{name}_of``: the group's size.

    ``place`` grows with the order and spreads rows over 0 to 1 evenly, so it
    cuts even the largest group into small bins. Bins are counted first; the
    rank is the count of all earlier bins plus the place within the bin, and
    no task sorts a whole group.
    """
    binned = rows.withColumn("__bin", F.least((place * bins).cast("long"), F.lit(bins - 1)))
    counts = binned.groupBy(*groups, "__bin").agg(F.count("*").alias("__n"))
    by_group = W.partitionBy(*groups) if groups else W.partitionBy(F.lit(0))
    counts = counts.select(
        *[F.col(g).alias(f"__{g}") for g in groups],
        F.col("__bin").alias("__b"),
        F.coalesce(F.sum("__n").over(by_group.orderBy("__bin").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("__before"),
        F.sum("__n").over(by_group).alias(f"{name}_of"),
    )
    same = F.col("__bin") == F.col("__b")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"__{g}"))
    inside = F.row_number().over(W.partitionBy(*groups, "__bin").orderBy(*order)) - 1
    placed = binned.withColumn("__in", inside).join(counts, same)
    return placed.withColumn(name, F.col("__before") + F.col("__in")).drop("__bin", "__b", "__before", "__in", *[f"__{g}" for g in groups])


def _measured(docs: DataFrame, seed: int, stratum: str) -> DataFrame:
    """Size, checksum and stratum of every document, with its seeded place ``u`` between 0 and 1."""
    text = F.coalesce(F.col("text"), F.lit(""))
    checksum = F.crc32(text.cast("binary"))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        checksum.alias("text_crc32"),
        F.col(stratum).cast("string").alias("stratum"),
        (F.xxhash64(F.lit(seed), F.col("doc_id"), checksum) / F.lit(2.0**64) + 0.5).alias("u"),
    )


def _placed(rows: DataFrame, shards: int) -> DataFrame:
    total = rows.count()
    bins = max(1, total // ROWS_PER_BIN)
    order = [F.col("u"), F.col("doc_id")]
    ranked = _ranked(rows, ["stratum"], F.col("u"), order, bins, "rank")
    spread = ranked.withColumn("f", (F.col("rank") + 0.5) / F.col("rank_of"))
    placed = _ranked(spread, [], F.col("f"), [F.col("f"), *order], bins, "at")
    cut = placed.withColumn("shard", F.expr(f"cast((at * {shards}) div {max(total, 1)} as int)"))
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return cut.select("doc_id", "size", "text_crc32", "shard", (F.col("at") - first).alias("slot"))


def interleave(docs: DataFrame, shards: int = 16, seed: int = 17, stratum: str = "source") -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Shard counts differ by one row at most and slots run from 0 without gaps.
    ``size`` is the UTF-8 length plus one. A null text counts as empty, null
    sources form a stratum of their own, and repeated rows each get a slot.
    """
    return _placed(_measured(docs, seed, stratum), shards)


def shard_documents(docs: DataFrame, shards: int = 16, seed: int = 17, stratum: str = "source") -> DataFrame:
    """``docs`` with ``shard`` and ``slot``; rows that repeat an id (or have none) and its text count once."""
    docs = docs.drop("shard", "slot")
    text = F.coalesce("text", F.lit(""))
    keys = {"__size": (F.octet_length(text) + 1).cast("long"), "__crc32": F.crc32(text.cast("binary"))}
    plan = _placed(_measured(docs, seed, stratum).dropDuplicates(["doc_id", "size", "text_crc32"]), shards)
    plan = plan.select(F.col("doc_id").alias("__id"), "size", "text_crc32", "shard", "slot")
    rows = docs.withColumns(keys).dropDuplicates(["doc_id", *keys])
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__size") == F.col("size")) & (F.col("__crc32") == F.col("text_crc32"))
    return rows.join(plan, same).select(*[rows[c] for c in docs.columns], "shard", "slot")
