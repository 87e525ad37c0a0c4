"""Rider strengths from results: who beat whom, over all races at once.

A rider of strength s beats one of strength t with probability s / (s + t).
The most likely strengths are found in log form by repeated corrections: wins
per pair of names are counted once, each round joins them with the current
strengths, and a correction is a name's surplus of wins over what its strength
predicts, divided by how fast that prediction moves. Combining the last few
corrections makes distant parts of the graph of duels agree in few rounds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banklap.functions.columns import rank_place
from banklap.operators.tickets import ordered_pairs
from banklap.session import materialize

#: Earlier corrections that a new one is combined with.
MEMORY = 5


def duels(riders: DataFrame) -> DataFrame:
    """``winner``, ``loser`` and ``n``: how often a name finished before another one in the same race."""
    placed = riders.withColumn("place", rank_place("rank")).filter("place is not null")
    pairs = ordered_pairs(placed, ["name", "place"]).filter("place_a < place_b and name_a <> name_b")
    return pairs.groupBy(F.col("name_a").alias("winner"), F.col("name_b").alias("loser")).agg(F.count(F.lit(1)).alias("n"))


def _by_name(rows: DataFrame, winner: dict[str, Column], loser: dict[str, Column]) -> DataFrame:
    """Values of both names of every row, summed per ``name``."""
    sides = [
        F.struct(F.col(name).alias("name"), *[value.alias(c) for c, value in values.items()])
        for name, values in (("winner", winner), ("loser", loser))
    ]
    return rows.select(F.inline(F.array(*sides))).groupBy("name").agg(*[F.sum(c).alias(c) for c in winner])


def _chance(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _corrected(names: DataFrame, wins: DataFrame) -> DataFrame:
    """``names`` (``name``, ``x``: log-strength) with ``slope`` and ``bend`` of the log-likelihood in each ``x``."""
    known = names.select("name", "x")
    rated = wins.join(known.toDF("winner", "x_winner"), "winner").join(known.toDF("loser", "x_loser"), "loser")
    upset = _chance(F.col("x_loser") - F.col("x_winner"))
    slope, bend = F.col("n") * upset, F.col("n") * upset * (1 - upset)
    sums = _by_name(rated, {"slope": slope, "bend": bend}, {"slope": -slope, "bend": bend})
    # One win and one loss against a fixed rider of strength 1 keep the strengths of unbeaten names finite.
    par = _chance(F.col("x"))
    return names.join(sums, "name", "left").withColumns({
        "slope": F.coalesce("slope", F.lit(0.0)) + 1 - 2 * par, "bend": F.coalesce("bend", F.lit(0.0)) + 2 * par * (1 - par),
    })


def most_likely_strengths(names: DataFrame, wins: DataFrame, tolerance: float = 1e-9, rounds: int = 1_000) -> DataFrame:
    """``name`` and ``strength`` of every row of ``names``, given ``wins`` as :func:`duels` counts them.

    Rounds end once no correction changes a strength by more than the share ``tolerance``.
    """
    none = F.array().cast("array<double>")
    state = names.select("name", F.lit(0.0).alias("x"), F.lit(None).cast("double").alias("old_x"), F.lit(None).cast("double").alias("old_step"),
                         none.alias("dx"), none.alias("dstep"))
    for _ in range(rounds):
        # All strengths together are held by the fixed rider alone: their common level is corrected at once.
        par = _chance(F.col("x"))
        level = state.agg(F.try_divide(F.sum(1 - 2 * par), F.sum(2 * par * (1 - par)))).first()[0] or 0.0
        state = _corrected(state, wins).withColumn("step", F.col("slope") / F.col("bend") + level).drop("slope", "bend")
        keep = lambda column, change: F.when(F.col("old_x").isNull(), F.col(column)).otherwise(
            F.slice(F.array_prepend(column, change), 1, MEMORY)
        )
        state = materialize(state.withColumns({
            "dx": keep("dx", F.col("x") - F.col("old_x")), "dstep": keep("dstep", F.col("step") - F.col("old_step")),
        }))
        products = [F.coalesce(F.sum(F.get("dstep", F.lit(i)) * other), F.lit(0.0)) for i in range(MEMORY)
                    for other in [*[F.get("dstep", F.lit(j)) for j in range(MEMORY)], F.col("step")]]
        largest, *sums = state.agg(F.max(F.abs("step")), *products).first()
        if largest is None or largest <= tolerance:
            break
        table = np.array(sums).reshape(MEMORY, MEMORY + 1)
        weights = np.linalg.lstsq(table[:, :-1], table[:, -1], rcond=1e-12)[0]
        past = sum((F.coalesce(F.get("dx", F.lit(i)) + F.get("dstep", F.lit(i)), F.lit(0.0)) * float(w) for i, w in enumerate(weights)), F.lit(0.0))
        state = state.select(
            "name", (F.col("x") + F.col("step") - past).alias("x"), F.col("x").alias("old_x"), F.col("step").alias("old_step"), "dx", "dstep"
        )
    return state.select("name", F.exp("x").alias("strength"))


def strength_ratings(riders: DataFrame) -> DataFrame:
    """``name``, ``duels``, ``duels_won`` and ``strength`` of every name that was ever placed.

    ``riders`` are current riders. Equal places and races between two riders of
    one name are no duels; names without a duel have strength 1.
    """
    wins = materialize(duels(riders))
    names = riders.filter(rank_place("rank").isNotNull()).select("name").distinct()
    n = F.col("n")
    counts = _by_name(wins, {"duels": n, "duels_won": n}, {"duels": n, "duels_won": F.lit(0).cast("long")})
    counted = names.join(counts, "name", "left").fillna(0, ["duels", "duels_won"])
    return counted.join(most_likely_strengths(names, wins), "name")
