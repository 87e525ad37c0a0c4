"""Partition counts for CPU-bound stages."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """``df`` split over at least one partition per core before a CPU-bound Python stage.

    Large inputs already arrive in many scan splits and are left as they are
    (no shuffle); only an input with fewer partitions than cores is
    redistributed round-robin.
    """
    n = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n) if df.rdd.getNumPartitions() < n else df
