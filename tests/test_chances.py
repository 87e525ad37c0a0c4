"""Fair chances, stakes and corrected chances against plain restatements."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from banklap import jobs
from banklap.operators import calibration as B
from banklap.operators.intervals import return_intervals
from conftest import data_dir

SF = str(data_dir() / "sf0.01")


def growth(p, odds, f):
    kept = 1 - sum(f)
    out = [(1 - sum(p), kept)] + [(x, kept + o * y) for x, o, y in zip(p, odds, f)]
    return sum(x * math.log(max(left, 1e-300)) for x, left in out if x > 1e-12)


def test_stakes_of_stored_cards(spark):
    rows = jobs.growth_optimal_stakes(spark, SF, 1_000)
    days = rows.groupBy("race_date").agg(F.sum("stake").alias("staked"), F.sum("fraction").alias("f")).collect()
    assert days and all(r.staked <= 1_000 + 1e-6 for r in days) and any(r.staked > 0 for r in days)
    chances = jobs.market_implied_chances(spark, SF)
    assert chances.count() == jobs.extract_odds_tables(spark, SF).count()
    sums = chances.groupBy("race_code", "bet_type").agg(F.sum("market_chance").alias("s")).filter("s is not null")
    assert sums.count() > 0 and sums.filter("abs(s - 1) > 1e-9").isEmpty() and not chances.filter("model_chance > 0").isEmpty()


def never_falling(points: dict[float, list[int]]) -> dict[float, float]:
    """For each level the largest, over starts at or below it, of the smallest mean up to any end at or above it."""
    xs = sorted(points)
    won, n = ([0, *itertools.accumulate(f(points[x]) for x in xs)] for f in (sum, len))
    mean = lambda i, j: (won[j + 1] - won[i]) / (n[j + 1] - n[i])
    return {x: max(min(mean(i, j) for j in range(k, len(xs))) for i in range(k + 1)) for k, x in enumerate(xs)}


def test_curves_never_fall(spark):
    rng = random.Random(1)
    rows = [("P1", "2T", p := round(rng.random() ** 4, 2), int(rng.random() < 0.6 * p)) for _ in range(500)]
    rows += [("P3", "2F", 0.5, 1), ("P3", "2F", 0.9, 0), ("P3", "2F", 1.0, 1)]
    curves = B.fit_curves(spark.createDataFrame(rows, "segment string, bet_type string, probability double, won int"))
    asked = [("P1", "2T", x / 997) for x in range(998)] + [("P3", "2F", x) for x in (0.1, 0.5, 0.95, 1.0)] + [("P2-S", "2T", 0.5)]
    got = B.calibrate(spark.createDataFrame(asked, "segment string, bet_type string, probability double"), curves).collect()
    assert len(got) == len(asked)
    learned = defaultdict(lambda: defaultdict(list))
    for segment, bet, p, won in rows:
        learned[segment, bet][p].append(won)
    values = {k: never_falling(points) for k, points in learned.items()}
    for r in got:
        curve = values.get((r.segment, r.bet_type))
        if curve is None:
            assert r.calibrated is None
        else:
            below = [x for x in curve if x <= round(r.probability, 6)]
            assert r.calibrated == pytest.approx(curve[max(below) if below else min(curve)], abs=1e-12)


def test_calibration_lowers_the_error_on_later_races(spark, scratch):
    root = str(scratch / "calibration")
    got = jobs.calibrated_chances(spark, str(data_dir() / "sf0.1"), dt.date(2023, 6, 1), root)
    assert got.count() > 0 and got.filter("calibrated is null or calibrated not between 0 and 1").isEmpty()
    errors = spark.read.parquet(f"{root}/errors").collect()
    total = lambda c: sum(r[c] * r.tickets for r in errors)
    assert total("error_after") < 1.01 * total("error_before")


def test_return_intervals_agree_with_plain_redraws(spark):
    """Rules of 40 and 300 race days; one whose stakes are all blank; one with an open ticket only."""
    rng = np.random.default_rng(2)
    rows = []
    for rule, n in ((1, 40), (2, 300)):
        for day in range(n):
            for _ in range(rng.integers(1, 4)):
                hit = int(rng.random() < 0.2)
                rows.append((rule, dt.date(2024, 1, 1) + dt.timedelta(day), hit, 1000.0 * rule, 1000.0 * rule * hit * float(rng.integers(2, 9))))
    rows += [(3, dt.date(2024, 1, 1), 0, 0.0, 0.0), (4, dt.date(2024, 1, 1), None, None, None)]
    frame = spark.createDataFrame(rows, "rule_id int, race_date date, is_hit int, actual_stake double, payout double")
    got = {r.rule_id: r for r in return_intervals(frame).collect()}
    assert set(got) == {1, 2, 3} and got[3].roi is None and got[3].roi_low is None
    for rule in (1, 2):
        days = defaultdict(lambda: np.zeros(2))
        for _, day, _, stake, payout in (r for r in rows if r[0] == rule):
            days[day] += (stake, payout)
        sums = np.array(list(days.values()))
        drawn = sums[rng.integers(0, len(sums), (20_000, len(sums)))].sum(axis=1)
        low, high = np.quantile(drawn[:, 1] / drawn[:, 0], (0.05, 0.95))
        r = got[rule]
        assert (r.race_days, r.tickets) == (len(sums), sum(x[0] == rule for x in rows)) and r.roi == pytest.approx(sums[:, 1].sum() / sums[:, 0].sum())
        assert abs(r.roi_low - low) < 0.1 * (high - low) and abs(r.roi_high - high) < 0.1 * (high - low)
