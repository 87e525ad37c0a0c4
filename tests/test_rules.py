"""Hand-computed cases for the race rules, thresholds and defaults, and laws of the storage jobs.

Race rows below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from banklap import jobs
from banklap.functions import columns as C
from banklap.operators import history as H
from banklap.operators import riders as RD
from banklap.operators import settle as S
from banklap.operators import tickets as T
from banklap.operators import weather as W
from conftest import data_dir
from compare import diff

SF = data_dir() / "sf0.01"


@pytest.mark.parametrize(
    "title,start,segment",
    [
        ("夕川競輪 5R ガールズ 予選", "21:00", "P3"),
        ("夕川競輪 5R S級 ミッドナイト", "22:00", "P1"),
        ("夕川競輪 5R S級 特選", "20:30", "P1"),
        ("夕川競輪 5R S級 特選", "20:29", "P2-S"),
        ("夕川競輪 5R Ｓ級 決勝", "-", "P2-S"),
        ("夕川競輪 5R チャレンジ 予選", "10:00", "P2-Chal"),
        ("夕川競輪 5R Ａ級 一般", "10:00", "P2-A12"),
        ("夕川競輪 5R 一般", "10:00", "P2"),
    ],
)
def test_segment_rules(spark, title, start, segment):
    row = spark.createDataFrame([(title, start)], "t string, s string").select(C.segment("t", "s")).first()
    assert row[0] == segment


def test_semi_final_is_shadowed_by_final(spark):
    row = spark.createDataFrame([("準決勝",)], "t string").select(C.race_round("t")).first()
    assert row[0] == "決勝"


@pytest.mark.parametrize(
    "bank,segment,distance",
    [(333, "P2", 1662), (335, "P3", 1662), (400, "P1", 1625), (400, "P2-S", 2025), (500, "P3", 1525),
     (500, "P1", 2025), (450, "P2", 1625)],
)
def test_distance_defaults(spark, bank, segment, distance):
    df = spark.createDataFrame([(None, bank, segment)], "d int, b int, s string")
    assert df.select(C.imputed_distance("d", "b", "s")).first()[0] == distance


def test_weather_gate_threshold(spark):
    races = spark.createDataFrame(
        [("r1", "V", dt.date(2024, 1, 1), "10:05", 1.5), ("r2", "V", dt.date(2024, 1, 1), "11:00", 1.5),
         ("r3", "V", dt.date(2024, 1, 1), "-", 1.5), ("r4", "X", dt.date(2024, 1, 1), "10:00", 1.5)],
        "race_id string, place_name string, race_date date, start_time string, wind_speed double",
    )
    hourly = spark.createDataFrame(
        [("V", dt.date(2024, 1, 1), 10, 5.0, 2.0, 2), ("V", dt.date(2024, 1, 1), 11, 5.01, 2.0, 0),
         ("V", dt.date(2024, 1, 1), 15, 1.0, None, 1)],
        "place_name string, race_date date, hour int, wind_jma double, wind_best double, weather_class int",
    )
    got = {r.race_id: r for r in W.gate_weather(races, hourly).collect()}
    assert (got["r1"].is_weather_stable, got["r1"].wind_speed, got["r1"].weather_code) == (True, 5.0, 2)
    assert (got["r2"].is_weather_stable, got["r2"].wind_speed, got["r2"].weather_code) == (False, 1.5, 0)
    # Unparsable start time reads hour 15, where one value is null: no forecast.
    assert (got["r3"].has_forecast, got["r3"].wind_speed, got["r3"].weather_code) == (False, 0.0, 1)
    assert (got["r4"].has_forecast, got["r4"].is_weather_stable) == (False, True)


def test_formation_positions(spark):
    riders = spark.createDataFrame(
        [("r", c, "← 1 3 | 2") for c in (1, 2, 3, 4)] + [("s", 1, "← 1|2 0 1"), ("s", 2, "← 1|2 0 1"), ("t", 1, "-")],
        "race_id string, car_num int, line_prediction string",
    )
    got = {(r.race_id, r.car_num): (r.line_group, r.line_pos, r.is_leader) for r in RD.explode_formations(riders).collect()}
    assert got[("r", 1)] == (1, 1, 1) and got[("r", 3)] == (1, 2, 0) and got[("r", 2)] == (2, 1, 1)
    assert got[("r", 4)] == (99, 99, 0) and got[("s", 1)] == (2, 3, 0) and got[("s", 2)] == (2, 1, 1)
    assert got[("t", 1)] == (99, 99, 0)


def test_series_form_example(spark):
    riders = spark.createDataFrame(
        [("a", 1, "x", dt.date(2024, 1, 1), 22, "2"), ("b", 1, "x", dt.date(2024, 1, 4), 22, "1"),
         ("c", 1, "x", dt.date(2024, 1, 8), 22, "3")],
        "race_id string, car_num int, name string, race_date date, place_code int, rank string",
    )
    got = {r.race_id: r.series_prev_rank for r in RD.series_form(RD.previous_start(riders)).collect()}
    assert got == {"a": 99, "b": 2, "c": 99}


def test_zscore_equal_scores_are_zero(spark):
    riders = spark.createDataFrame([("r", c, 100.1) for c in range(1, 8)] + [("s", 1, 90.0), ("s", 2, 110.0)],
                                   "race_id string, car_num int, score double")
    got = {(r.race_id, r.car_num): r.score_z for r in RD.score_zscore(riders).collect()}
    assert all(got[("r", c)] == 0.0 for c in range(1, 8))
    assert (got[("s", 1)], got[("s", 2)]) == (-1.0, 1.0)


def test_harville_and_placing_examples(spark):
    df = spark.createDataFrame([(0.5, 0.2), (1.0, 0.2), (0.9, 0.5)], "a double, b double")
    got = [r[0] for r in df.select(T.harville_exacta(F.col("a"), F.col("b"))).collect()]
    assert got == pytest.approx([0.2, 0.0, 4.5])


def test_rule_band_edges(spark):
    cands = spark.createDataFrame(
        [("r", "2T", 1, 2, 29.9, 3.0, "P1"), ("r", "2T", 1, 3, 29.95, 3.0, "P1"), ("r", "2T", 1, 4, 30.0, 3.0, "P1")],
        "race_id string, bet_type string, car_a int, car_b int, pred_odds double, ev double, segment string",
    )
    rules = spark.read.parquet(str(SF / "bet_rules.parquet"))
    got = {(r.car_b, r.rule_id) for r in T.select_tickets(cands, rules).collect()}
    assert got == {(2, 3), (4, 2)}


def test_settlement_example(spark):
    tickets = spark.createDataFrame(
        [("r", 1, "2T", "3-1", 3000), ("r", 1, "2T", "1-3", 3000), ("r", 1, "2T", "1-2", None), ("q", 1, "2T", "1-2", 100)],
        "race_id string, rule_id int, bet_type string, combo string, stake bigint",
    )
    races = spark.createDataFrame(
        [("r", "3-1", "1=3", 1250, 500), ("q", "-", "-", 0, 0)],
        "race_id string, win_combo_2tan string, win_combo_2fuku string, payout_2tan_yen bigint, payout_2fuku_yen bigint",
    )
    got = {r.combo + r.race_id: r for r in S.settle(tickets, races).collect()}
    assert (float(got["3-1r"].payout), float(got["3-1r"].net_profit), got["3-1r"].is_hit) == (37500.0, 34500.0, 1)
    assert (float(got["1-3r"].net_profit), got["1-3r"].is_hit) == (-3000.0, 0)
    assert (float(got["1-2r"].actual_stake), float(got["1-2r"].net_profit)) == (0.0, 0.0)
    assert got["1-2q"].is_hit is None and got["1-2q"].payout is None


def test_pending_dates_examples(spark):
    def run(latest):
        rows = [(latest,)] if latest else []
        df = spark.createDataFrame(rows, "race_date date")
        return [r[0] for r in H.pending_dates(df, dt.date(2024, 1, 10)).collect()]

    assert run(dt.date(2024, 1, 7)) == [dt.date(2024, 1, 8), dt.date(2024, 1, 9), dt.date(2024, 1, 10)]
    assert run(None) == [dt.date(2024, 1, 9), dt.date(2024, 1, 10)]
    assert run(dt.date(2024, 1, 12)) == [dt.date(2024, 1, 10)]


def test_pairs_per_race(spark):
    pairs = jobs.ordered_pairs(spark, str(SF))
    eligible = jobs.eligible_races(spark, str(SF))
    n = {r.race_id: r.car_count for r in eligible.collect()}
    counts = {r.race_id: r["count"] for r in pairs.groupBy("race_id").count().collect()}
    assert counts == {k: v * (v - 1) for k, v in n.items()}


def test_upsert_is_idempotent(spark, scratch):
    from banklap.sources.history_io import upsert_history_table

    race_log = spark.read.parquet(str(SF / "race_log.parquet"))
    path = str(scratch / "history")
    first = upsert_history_table(spark, race_log, path, dt.date(2026, 6, 30)).collect()
    again = upsert_history_table(spark, race_log, path, dt.date(2026, 6, 30)).collect()
    assert not diff(first, again)
    # Upserting the output into an empty table gives the output.
    out = H.upsert_history(None, spark.createDataFrame(first, race_log.schema), dt.date(2026, 6, 30))
    assert not diff(out.collect(), first)


def test_upsert_again_rewrites_no_month(spark, scratch):
    """The batch holds superseded ingests too; they are no news."""
    from banklap.sources.history_io import upsert_history_table

    log = spark.read.parquet(str(data_dir() / "sf0.01" / "race_log.parquet"))
    assert log.count() > log.select("race_id").distinct().count()
    path = scratch / "history-again"
    first = upsert_history_table(spark, log, str(path)).count()
    files = sorted(path.rglob("*.parquet"))
    assert upsert_history_table(spark, log, str(path)).count() == first and sorted(path.rglob("*.parquet")) == files


def test_append_tickets_once(spark, scratch):
    from banklap.sources.ledger_io import append_tickets_once

    ledger = spark.read.parquet(str(data_dir() / "odd" / "ledger.parquet"))
    path = str(scratch / "ledger_once")
    once = append_tickets_once(spark, ledger, path).count()
    twice = append_tickets_once(spark, ledger, path).count()
    assert once == twice == ledger.dropDuplicates(["race_id", "bet_type", "combo", "rule_id"]).count()


def test_publish_guard_keeps_previous_version(spark, scratch):
    from banklap.sources.history_io import latest_published, publish_history

    races = H.current_races(spark.read.parquet(str(SF / "race_log.parquet")))
    root = str(scratch / "published")
    ok = publish_history(spark, races, root, min_rows=1).first()
    refused = publish_history(spark, races.limit(1), root, min_rows=10).first()
    assert ok.published and not refused.published
    assert latest_published(spark, root).count() == ok.rows


def test_wide_export_round_trip(spark):
    riders = jobs.read_history_csv(spark, str(SF))
    want = H.current_riders(
        spark.read.parquet(str(SF / "race_log.parquet")), spark.read.parquet(str(SF / "rider_entries.parquet"))
    )
    cols = ["race_id", "car_num", "name", "area", "class", "leg", "score", "kimari_nige", "rank", "prev_results"]
    assert not diff(riders.select(*cols).collect(), want.select(*cols).collect())


def test_quarantine_splits_all_rows(spark):
    entries = spark.read.parquet(str(data_dir() / "odd" / "rider_entries.parquet"))
    bad, clean = H.quarantine_riders(entries)
    keys = ["race_id", "car_num", "ingest_seq"]
    real = entries.filter("existence = 1")
    assert clean.join(bad.select(*keys).distinct(), keys, "left_anti").count() == clean.count()
    assert clean.count() + real.join(bad.select(*keys).distinct(), keys, "left_semi").count() == real.count()


def test_coerce_and_conform(spark):
    from pyspark.sql import types as TT

    from banklap.operators.schema import FEATURE_DEFAULTS, coerce_columns, conform_schema

    # Made-up wide-file text: a bad date, a float-looking integer, 'nan' and a missing distance.
    df = spark.createDataFrame([("2024-01-05", "3.0", "nan", "", "x")], "date string, place_code string, wind_speed string, distance string, extra string")
    typed = coerce_columns(
        df,
        {"date": TT.DateType(), "place_code": TT.IntegerType(), "wind_speed": TT.DoubleType(), "distance": TT.IntegerType()},
        FEATURE_DEFAULTS,
    ).first()
    assert (typed.date, typed.place_code, typed.wind_speed, typed.distance) == (dt.date(2024, 1, 5), 3, 0.0, 2025)
    bad = coerce_columns(spark.createDataFrame([("2024-13-40",)], "date string"), {"date": TT.DateType()}).first()
    assert bad.date is None

    target = TT.StructType([TT.StructField("race_id", TT.StringType()), TT.StructField("race_num", TT.IntegerType())])
    aligned = conform_schema(spark.createDataFrame([("12", "a")], "race_num string, other string"), target)
    assert aligned.columns == ["race_id", "race_num"] and aligned.first() == (None, 12)


def test_missing_history_file_reads_empty(spark, scratch):
    from banklap.sources.history_io import read_history_csv

    races, riders = read_history_csv(spark, str(scratch / "no-such-history"))
    assert races.count() == 0 and riders.count() == 0
    assert "race_id" in races.columns and "car_num" in riders.columns


def test_features_for_some_days_equal_full_table(spark):
    from banklap.plans.features import build_features

    t = {n: spark.read.parquet(str(SF / f"{n}.parquet")) for n in ("race_log", "rider_entries", "forecasts", "venues", "banks")}
    args = (t["race_log"], t["rider_entries"], t["forecasts"], t["venues"], t["banks"])
    full = build_features(*args)
    days = full.riders.select("race_date").distinct().orderBy("race_date").limit(3)
    some = build_features(*args, scoring_dates=days, dictionary=full.dictionary).riders
    want = full.riders.join(days, "race_date", "left_semi")
    assert some.count() > 0
    assert not diff(some.select(*want.columns).collect(), want.collect())


def test_results_do_not_depend_on_partitioning(spark):
    odd = data_dir() / "odd"

    def run(parts):
        race_log = spark.read.parquet(str(odd / "race_log.parquet")).repartition(parts)
        entries = spark.read.parquet(str(odd / "rider_entries.parquet")).repartition(parts)
        races = H.current_races(race_log)
        riders = H.current_riders(race_log, entries, races)
        prev = RD.series_form(RD.previous_start(riders)).select(
            "race_id", "car_num", "prev_date", "prev_rank", "days_since_last", "series_prev_rank"
        )
        ledger = spark.read.parquet(str(odd / "ledger.parquet")).repartition(parts)
        settled = S.settle_ledger(ledger, races).select("race_id", "rule_id", "combo", "is_hit", "net_profit")
        return races.collect(), prev.collect(), settled.collect()

    one, many = run(1), run(7)
    for a, b in zip(one, many):
        assert not diff(a, b)


def test_later_days_do_not_change_earlier_features(spark):
    from banklap.plans.features import build_features

    t = {n: spark.read.parquet(str(SF / f"{n}.parquet")) for n in ("race_log", "rider_entries", "forecasts", "venues", "banks")}
    full = build_features(t["race_log"], t["rider_entries"], t["forecasts"], t["venues"], t["banks"])
    dates = sorted(r.race_date for r in full.riders.select("race_date").distinct().collect())
    cut = dates[len(dates) // 2]
    early_log = t["race_log"].filter(F.col("race_date") <= F.lit(cut))
    early_riders = t["rider_entries"].filter(F.col("race_date") <= F.lit(cut))
    early = build_features(early_log, early_riders, t["forecasts"], t["venues"], t["banks"], dictionary=full.dictionary)
    want = full.riders.filter(F.col("race_date") <= F.lit(cut))
    assert early.riders.count() > 0
    assert not diff(early.riders.select(*want.columns).collect(), want.collect())


def test_harville_probabilities_sum_to_one(spark):
    sums = jobs.harville_exacta(spark, str(SF)).groupBy("race_id").agg(F.sum("probability").alias("s")).collect()
    assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)
