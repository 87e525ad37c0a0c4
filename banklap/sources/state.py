"""Keyed state tables on Parquet: merge a batch so that the newest row per key wins.

Parquet has no atomic merge, so a merge rewrites only the partitions the
batch touches: those partitions of the stored table are united with the
batch, reduced to the newest row per key, staged in a new folder (a plan
never overwrites a path it is reading) and swapped in with a dynamic
partition overwrite. Replaying a batch writes the same rows again, so
merges are idempotent, which is what makes streaming ``foreachBatch``
sinks safe to re-run after a failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from banklap.operators.history import keep_latest
from banklap.session import work_path
from banklap.sources import fs

PART = "_part"


def hash_partition(keys: list[str], buckets: int = 64) -> Column:
    """A partition value that is a function of the key: a hash bucket."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def in_partitions(rows: DataFrame) -> Column:
    """A filter on the partition values of ``rows``: a few values, so the scan skips all other partitions."""
    return F.col(PART).isin([r[0] for r in rows.select(PART).distinct().collect()])


def merge_latest(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    keys: list[str],
    order: list[Column],
    partition: Column | None = None,
) -> DataFrame:
    """Merge ``batch`` into the table at ``path``; per key the first row by ``order`` wins.

    ``partition`` must be a function of the key (default: a hash bucket of
    it). Returns a read of the stored table without the partition column.
    """
    part = partition if partition is not None else hash_partition(keys)
    rows = batch.withColumn(PART, part)
    if rows.isEmpty():
        return read_state(spark, path)
    if read_state(spark, path) is None:
        keep_latest(rows, keys, order).write.mode("append").partitionBy(PART).parquet(path)
        return spark.read.parquet(path).drop(PART)
    stored = spark.read.parquet(path)
    cols = [c for c in stored.columns if c != PART]
    merged = keep_latest(
        stored.filter(in_partitions(rows)).select(*cols, PART).unionByName(rows.select(*cols, PART)),
        keys,
        order,
    )
    staging = work_path(spark, "merge-staging")
    merged.write.partitionBy(PART).parquet(staging)
    (
        spark.read.parquet(staging)
        .select(*cols, PART)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PART)
        .parquet(path)
    )
    fs.delete(spark, staging)
    return spark.read.parquet(path).drop(PART)


def read_state(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table without its partition column; None before anything was stored."""
    from pyspark.errors import AnalysisException

    if not fs.exists(spark, path):
        return None
    try:
        return spark.read.parquet(path).drop(PART)
    except AnalysisException:
        return None


def replace_groups(
    spark: SparkSession, path: str, rows: DataFrame, groups: DataFrame, group: str, partition: Column
) -> DataFrame:
    """Replace every stored row of the given groups by the rows given for them.

    Used where a group (all riders of one race) is replaced as a whole by a
    newer version: rows missing from the newer version disappear, and a group
    with no new rows is emptied. ``groups`` lists the groups to replace with
    the columns ``partition`` needs; ``partition`` must be a function of the
    group. Only the partitions the groups live in are read and rewritten.
    Returns a read of the stored table, or None when nothing was ever stored.
    """
    touched = groups.select(group, partition.alias(PART)).distinct()
    if touched.isEmpty():
        return read_state(spark, path)
    new = rows.withColumn(PART, partition)
    if read_state(spark, path) is None:
        new.write.mode("append").partitionBy(PART).parquet(path)
        return read_state(spark, path)
    stored = spark.read.parquet(path)
    cols = [c for c in stored.columns if c != PART]
    kept = stored.filter(in_partitions(touched)).join(
        touched.select(group), group, "left_anti"
    )
    staging = work_path(spark, "replace-staging")
    kept.select(*cols, PART).unionByName(new.select(*cols, PART)).write.partitionBy(PART).parquet(staging)
    (
        spark.read.parquet(staging)
        .select(*cols, PART)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PART)
        .parquet(path)
    )
    fs.delete(spark, staging)
    return spark.read.parquet(path).drop(PART)
