"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from banklap.session import work_path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new shared folder as Parquet and read from there.

    Later plans start from the files: they read only the columns they need,
    and a lost executor costs a read instead of the work before it.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
