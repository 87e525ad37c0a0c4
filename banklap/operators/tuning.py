"""Ticket rules tuned on past races: the band of odds and expected value with the largest gain.

A rule takes the tickets with ``odds_min <= pred_odds < odds_max`` and
``ev >= ev_min``. Tickets are first summed into cells of one whole odds value
and one step of expected value. Running sums over the cells then give the gain
of every rule: no rule is ever joined to tickets, and the work after the first
aggregate does not grow with them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rules have whole odds limits from 1 to this value.
TOP_ODDS = 100
#: Least expected values of the rules: 1.0, 1.1, ... 5.0.
EV_STEPS = tuple(i / 10 for i in range(10, 51))
BETS = ["segment", "bet_type"]
SUMS = ["train_gain", "train_tickets", "test_gain", "test_tickets"]


def best_bands(tickets: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per segment and bet type: the rule that gained most before ``cutoff``, and what it gained from then on.

    ``tickets`` has segment, bet_type, race_date, pred_odds, ev and gain (whole
    yen). Among equal gains the lowest odds_min, then odds_max, then ev_min
    counts; a rule that takes no ticket gains 0 and may win. Segments and bet
    types without a ticket before the cutoff have no row.
    """
    early, late = F.col("race_date") < F.lit(cutoff), F.col("race_date") >= F.lit(cutoff)
    steps = F.array(*map(F.lit, EV_STEPS))
    cells = tickets.groupBy(
        *BETS,
        F.when(F.col("pred_odds").between(1, TOP_ODDS), F.floor("pred_odds").cast("int")).alias("odds"),
        F.size(F.filter(steps, lambda least: least <= F.col("ev"))).alias("step"),
    ).agg(
        F.sum(F.when(early, F.col("gain"))).alias("train_gain"), F.count(F.when(early, 1)).alias("train_tickets"),
        F.sum(F.when(late, F.col("gain"))).alias("test_gain"), F.count(F.when(late, 1)).alias("test_tickets"),
    )
    known = cells.groupBy(*BETS).agg(F.sum("train_tickets").alias("n")).filter("n > 0")
    grid = known.select(*BETS, F.explode(F.sequence(F.lit(1), F.lit(TOP_ODDS))).alias("odds")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(EV_STEPS)))).alias("step")
    )
    filled = grid.join(cells, [*BETS, "odds", "step"], "left").fillna(0, SUMS)

    # Tickets of this expected value or more, then those of lower odds.
    as_good = Window.partitionBy(*BETS, "odds").orderBy(F.desc("step"))
    filled = filled.withColumns({c: F.sum(c).over(as_good) for c in SUMS})
    lower = Window.partitionBy(*BETS, "step").orderBy("odds").rowsBetween(Window.unboundedPreceding, -1)
    below = filled.select(*BETS, "odds", "step", *[F.coalesce(F.sum(c).over(lower), F.lit(0)).alias(c) for c in SUMS])

    # A band's gain is the sum below its upper limit less that below its lower one: the best lower limit has the least.
    start = F.min(F.struct("train_gain", "odds", *SUMS[1:])).over(lower)
    bands = below.withColumn("from", start).filter(F.col("from").isNotNull()).select(
        *BETS, F.col("from.odds").alias("odds_min"), F.col("odds").alias("odds_max"), F.get(steps, F.col("step") - 1).alias("ev_min"),
        *[(F.col(c) - F.col(f"from.{c}")).alias(c) for c in SUMS],
    )
    rule = ["odds_min", "odds_max", "ev_min", "train_tickets", "train_gain", "test_tickets", "test_gain"]
    order = F.struct((-F.col("train_gain")).alias("loss"), "odds_min", "odds_max", "ev_min")
    return bands.groupBy(*BETS).agg(F.min_by(F.struct(*rule), order).alias("rule")).select(*BETS, "rule.*")
