"""How far the distribution of model inputs moves from month to month.

Each month and feature is kept as a small quantile sketch. Sketches merge, so
a new month is compared with all earlier ones without reading their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from banklap.sources.state import read_state

#: Size of a sketch; ranks are right to about half a percent, and exact for up to so many values.
SKETCH_SIZE = 800
#: Steps between 0 and 1 at which two distributions are compared.
STEPS = 400


def month_summaries(values: DataFrame, features: list[str]) -> DataFrame:
    """``feature``, ``month``, ``riders`` (number of values) and ``sketch`` from one pass over ``values`` (with ``race_date``)."""
    month = F.trunc("race_date", "month").alias("month")
    sums = values.groupBy(month).agg(*[
        F.struct(F.lit(f).alias("feature"), F.count(f).alias("riders"), F.kll_sketch_agg_double(F.col(f).cast("double"), F.lit(SKETCH_SIZE)).alias("sketch")).alias(f)
        for f in features
    ])
    return sums.select("month", F.inline(F.array(*features))).filter("riders > 0").select("feature", "month", "riders", "sketch")


def store_summaries(spark: SparkSession, summaries: DataFrame, path: str) -> DataFrame:
    """Add monthly summaries to the table at ``path``; months that are stored already are replaced. Returns the table."""
    rows = summaries.withColumn("_part", F.date_format("month", "yyyy-MM"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_part").parquet(path)
    return read_state(spark, path)


def monthly_drift(summaries: DataFrame) -> DataFrame:
    """Per feature and month: three quantiles, and ``drift``, the largest gap between the month's distribution and that of all earlier months.

    Evenly spaced quantiles stand for a distribution. In the order of their
    values, each of the month's adds one step and each of the past takes one
    away; the running sum is the gap.
    """
    before = summaries.select(F.col("feature").alias("_feature"), F.col("month").alias("_month"), F.col("sketch").alias("_sketch"))
    earlier = summaries.join(before, (F.col("feature") == F.col("_feature")) & (F.col("_month") < F.col("month")))
    earlier = earlier.groupBy("feature", "month").agg(F.any_value("sketch").alias("sketch"), F.kll_merge_agg_double("_sketch").alias("past"))
    grid = F.array(*[F.lit(i / STEPS) for i in range(1, STEPS + 1)])
    steps = lambda sketch, size: F.transform(F.kll_sketch_get_quantile_double(sketch, grid), lambda v: F.struct(v.alias("value"), F.lit(size).alias("step")))
    points = earlier.select("feature", "month", F.inline(F.concat(steps("sketch", 1), steps("past", -1))))
    points = points.groupBy("feature", "month", "value").agg(F.sum("step").alias("step"))
    gap = F.sum("step").over(Window.partitionBy("feature", "month").orderBy("value"))
    drift = points.withColumn("gap", gap).groupBy("feature", "month").agg((F.max(F.abs("gap")) / STEPS).alias("drift"))
    quantile = lambda q: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
    return summaries.join(drift, ["feature", "month"], "left").select(
        "feature", "month", "riders", quantile(0.1).alias("p10"), quantile(0.5).alias("p50"), quantile(0.9).alias("p90"), "drift"
    )
