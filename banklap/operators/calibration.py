"""Chances corrected by how often such tickets really won, with a curve that never falls.

The curve comes from pooling: neighbouring levels whose win rates fall are
merged until none does. Pools of separate ranges can be pooled again without
changing the result, so ranges are pooled apart first.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Decimals to which chances are rounded; bounds the levels of a curve.
DECIMALS = 6
#: Ranges of chances that are pooled apart, and in which a curve is looked up.
RANGES = 1_000

_KINDS = ["segment", "bet_type"]
_CURVE = "segment string, bet_type string, from double, won double, n double"


def chance_level(probability: Column) -> Column:
    return F.round(probability, DECIMALS)


def _range_of(level: Column) -> Column:
    return F.floor(level * RANGES).cast("long")


def _pool(levels: pd.DataFrame) -> pd.DataFrame:
    """Levels (``from``, ``won`` of ``n``) merged until the win rate never falls."""
    pools: list[list[float]] = []
    for start, won, n in levels.sort_values("from")[["from", "won", "n"]].itertuples(index=False):
        pools.append([start, won, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            _, won, n = pools.pop()
            pools[-1][1] += won
            pools[-1][2] += n
    first = levels.iloc[0]
    return pd.DataFrame([(first["segment"], first["bet_type"], *p) for p in pools], columns=["segment", "bet_type", "from", "won", "n"])


def fit_curves(tickets: DataFrame) -> DataFrame:
    """One row per step of each curve: ``segment``, ``bet_type``, ``from``, ``to`` (null: no end) and ``value``.

    ``tickets`` has ``probability`` and ``won`` (1 or 0). Tickets are counted per level first.
    """
    levels = tickets.groupBy(*_KINDS, chance_level(F.col("probability")).alias("from")).agg(
        F.sum("won").cast("double").alias("won"), F.count(F.lit(1)).cast("double").alias("n")
    )
    pools = levels.groupBy(*_KINDS, _range_of(F.col("from"))).applyInPandas(_pool, _CURVE).groupBy(*_KINDS).applyInPandas(_pool, _CURVE)
    after = F.lead("from").over(Window.partitionBy(*_KINDS).orderBy("from"))
    return pools.select(*_KINDS, "from", after.alias("to"), (F.col("won") / F.col("n")).alias("value"))


def calibrate(tickets: DataFrame, curves: DataFrame) -> DataFrame:
    """``tickets`` with ``calibrated``: the value of their curve's step, the first one's below the curve, null without a curve.

    Steps are listed under each range of chances that they touch, so a ticket meets only the few steps of its range.
    """
    first = F.col("from") == F.min("from").over(Window.partitionBy(*_KINDS))
    last = F.coalesce(_range_of(F.col("to")), F.greatest(_range_of(F.col("from")), F.lit(RANGES).cast("long")))
    steps = curves.withColumn("from", F.when(~first, F.col("from")).otherwise(0.0))
    steps = steps.select(*[F.col(c).alias(f"_{c}") for c in [*_KINDS, "from", "to", "value"]], F.explode(F.sequence(_range_of(F.col("from")), last)).alias("_range"))
    level = chance_level(F.col("probability"))
    same = (F.col("segment") == F.col("_segment")) & (F.col("bet_type") == F.col("_bet_type")) & (F.least(_range_of(level), F.lit(RANGES)) == F.col("_range"))
    inside = (level >= F.col("_from")) & (F.col("_to").isNull() | (level < F.col("_to")))
    joined = tickets.join(steps, same & inside, "left")
    return joined.select(*tickets.columns, F.col("_value").alias("calibrated"))


def squared_errors(calibrated: DataFrame) -> DataFrame:
    """Mean squared error of the chances before and after, per segment and bet type, over tickets of races with a result."""
    missed = lambda chance: F.avg(F.pow(F.col(chance) - F.col("won"), 2))
    return calibrated.filter("won is not null").groupBy(*_KINDS).agg(
        F.count(F.lit(1)).alias("tickets"), missed("probability").alias("error_before"), missed("calibrated").alias("error_after")
    )
