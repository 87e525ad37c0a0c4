"""Jobs without SQL of their own, checked against brute-force answers computed here."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from banklap import jobs
from banklap.operators import history as H
from banklap.plans.views import RaceViews
from conftest import data_dir

SF = str(data_dir() / "sf0.1")


def _current(spark):
    race_log = spark.read.parquet(f"{SF}/race_log.parquet")
    races = H.current_races(race_log)
    return races, H.current_riders(race_log, spark.read.parquet(f"{SF}/rider_entries.parquet"), races)


def test_approx_payout_quantiles_within_rank_tolerance(spark):
    v = RaceViews.of(spark, SF)
    payouts = defaultdict(list)
    for r in v.races.filter(F.col("win_combo_2tan") != "-").select("segment", "payout_2tan_yen").collect():
        payouts[r.segment].append(r.payout_2tan_yen)
    for r in jobs.approx_payout_quantiles(spark, SF).collect():
        values = sorted(payouts[r.segment])
        n = len(values)
        assert r.races == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            exact = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == got]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(1, 0.01 * n)


def test_approx_distinct_riders_within_five_percent(spark):
    _, riders = _current(spark)
    exact = {
        (r.place_code, r.year): r.n
        for r in riders.groupBy("place_code", F.year("race_date").alias("year")).agg(F.countDistinct("name").alias("n")).collect()
    }
    got = {(r.place_code, r.year): r.riders for r in jobs.approx_distinct_riders(spark, SF).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_ticket_digest_counts_and_fixed_message(spark):
    digest = {r.race_date: r for r in jobs.ticket_digest(spark, SF).collect()}
    tickets = defaultdict(int)
    for r in jobs.select_tickets(spark, SF).join(RaceViews.of(spark, SF).races.select("race_id", "race_date"), "race_id").collect():
        tickets[r.race_date] += 1
    assert set(digest) == {r.race_date for r in _current(spark)[0].collect()}
    for day, row in digest.items():
        assert row.tickets == tickets.get(day, 0)
        if row.tickets == 0:
            assert row.message.endswith("No race met the ticket rules today.")
        else:
            assert row.message.count("\n  ") == row.tickets


def test_features_hide_results_of_the_same_day(spark):
    starts = jobs.build_features(spark, SF).filter(F.col("prev_date") == F.col("race_date"))
    assert starts.count() > 0 and starts.filter((F.col("prev_rank") != 0) | ~F.col("series_prev_rank").isin(0, 99)).count() == 0


def test_model_matrix_shape(spark):
    m = jobs.model_matrix(spark, SF)
    # One row per race that has riders; a race without riders has nothing to score.
    races = RaceViews.of(spark, SF).riders.select("race_id").distinct().count()
    assert m.count() == races and m.select("race_id").distinct().count() == races
    assert m.columns[:4] == ["race_id", "bank_length", "distance", "weather_code"]
    assert dict(m.dtypes)["c1_class_code"] == "int" and dict(m.dtypes)["c1_score"] == "double"
    assert m.filter(F.col("c9_score").isNull()).count() == 0


def test_stand_in_entrant_scores_match_native(spark):
    from banklap.operators import tickets as T

    got = {(r.race_id, r.car_num): (r.p_first, r.p_second) for r in jobs.score_entrants(spark, SF).collect()}
    _, riders = _current(spark)
    keep = spark.createDataFrame([(k[0],) for k in {k[0] for k in got}], "race_id string")
    native = T.standin_placing(riders.join(keep, "race_id"))
    for r in native.collect():
        pf, ps = got[(r.race_id, r.car_num)]
        assert math.isclose(pf, r.p_first, rel_tol=1e-12)
        assert ps is None or math.isclose(ps, r.p_second, rel_tol=1e-12)
    sums = defaultdict(float)
    for (race, _), (pf, _) in got.items():
        sums[race] += pf
    assert all(math.isclose(s, 1.0, rel_tol=1e-9) for s in sums.values())
