"""How much of a rule's return may be luck: an interval from redrawn race days."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banklap.session import materialize

REDRAWS = 2_000
#: Chances that a day is drawn at most 0, 1, 2, ... times when as many days are drawn as there are.
_AT_MOST = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))


def return_intervals(tickets: DataFrame, redraws: int = REDRAWS) -> DataFrame:
    """Per rule: ``race_days``, ``tickets``, ``roi``, and the returns below which 5 % and 95 % of redrawn histories lie.

    ``tickets`` are settled. A redraw takes each race day, with all its tickets,
    a random number of times. That number follows from a hash of rule, day and
    redraw, so all redraws come from one pass over the days' sums, and the same
    tickets always give the same interval.
    """
    days = materialize(tickets.filter(F.col("is_hit").isNotNull()).groupBy("rule_id", "race_date").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("actual_stake").cast("double").alias("stake"), F.sum("payout").cast("double").alias("payout")
    ))
    rules = days.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("race_days"), F.sum("tickets").alias("tickets"), F.try_divide(F.sum("payout"), F.sum("stake")).alias("roi")
    )
    drawn = days.withColumn("redraw", F.explode(F.sequence(F.lit(1), F.lit(redraws))))
    chance = F.xxhash64("rule_id", "race_date", "redraw") / F.lit(2.0**64) + 0.5
    times = sum(((F.col("chance") > c).cast("int") for c in _AT_MOST), F.lit(0))
    drawn = drawn.withColumn("chance", chance).withColumn("times", times).groupBy("rule_id", "redraw").agg(
        F.try_divide(F.sum(F.col("times") * F.col("payout")), F.sum(F.col("times") * F.col("stake"))).alias("roi")
    )
    edges = drawn.groupBy("rule_id").agg(F.percentile("roi", F.array(F.lit(0.05), F.lit(0.95))).alias("edges"))
    return rules.join(edges, "rule_id").select(
        "rule_id", "race_days", "tickets", "roi", F.get("edges", F.lit(0)).alias("roi_low"), F.get("edges", F.lit(1)).alias("roi_high")
    )
