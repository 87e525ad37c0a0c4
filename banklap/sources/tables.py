"""Scans of the stored tables.

Tables are Parquet, one folder or file per table under a base path. Reads are
lazy; projections and filters applied later reach the scan as ReadSchema and
PushedFilters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("race_log", "rider_entries", "web_pages", "forecasts", "ledger", "venues", "banks", "bet_rules")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table by name from a base folder."""
    return spark.read.parquet(table_path(base, name))


class Tables:
    """Lazy accessors for the stored tables under one base folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
