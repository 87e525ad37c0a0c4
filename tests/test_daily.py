"""The daily run end to end on stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from banklap.operators import history as H
from banklap.operators import settle as S
from banklap.plans.daily import daily_run
from banklap.plans.ledger_replay import daily_accounts, ledger_changes, record_changes
from banklap.sources.tables import Tables
from conftest import data_dir
from compare import diff


def test_daily_run(spark, scratch):
    tables = Tables(spark, str(data_dir() / "sf0.01"))
    run = daily_run(spark, tables, str(scratch / "daily"))
    latest = tables.race_log.agg(F.max("race_date")).first()[0]
    pending = [r.pending_date for r in run.pending.collect()]
    assert pending and min(pending) > latest

    batch = spark.read.parquet(str(scratch / "daily" / "batch_races"))
    assert batch.filter(~F.col("race_date").isin(pending)).count() == 0

    # History is the stored log united with the batch, newest ingest per race.
    want = H.current_races(tables.race_log.unionByName(batch.select(*H.RACE_COLUMNS)))
    assert not diff(run.history.select(*H.RACE_COLUMNS).collect(), want.select(*H.RACE_COLUMNS).collect())

    cols = ["race_id", "rule_id", "combo", "is_hit", "payout", "net_profit"]
    settled = S.settle_ledger(tables.ledger, want).select(*cols)
    assert not diff(run.settled.select(*cols).collect(), settled.collect())

    ledger = run.ledger
    assert ledger.count() == ledger.dropDuplicates(["race_id", "bet_type", "combo", "rule_id"]).count()
    assert run.recommendation.ledger.filter(~F.col("race_date").isin(pending)).count() == 0

    # Every pending day has a message, every race of those days a verdict.
    report = run.report.collect()
    assert {r.race_date for r in report} == set(pending) and len(report) == len(pending)
    assert all(r.message for r in report)
    races = batch.select("race_id").distinct()
    assert {r.race_id for r in run.recommendation.verdicts.select("race_id").collect()} >= {r.race_id for r in races.collect()}


def test_one_ledger_lasts_over_several_days(spark, scratch):
    tables = Tables(spark, str(data_dir() / "sf0.01"))
    days = sorted(r[0] for r in tables.web_pages.select("race_date").distinct().collect())
    ledger = str(scratch / "lasting")
    key = ["race_id", "bet_type", "combo", "rule_id"]
    first = daily_run(spark, tables, str(scratch / "day1"), days[len(days) // 2], ledger_path=ledger).ledger.select(*key, "is_hit").collect()
    assert all(r.is_hit is None for r in first if r.race_id in {t.race_id for t in first} - {t.race_id for t in tables.ledger.collect()})
    again = None
    for name in ("day2", "day2-repeated"):
        run = daily_run(spark, tables, str(scratch / name), days[-1], ledger_path=ledger)
        settled = {tuple(r[:4]): r.is_hit for r in run.settled.select(*key, "is_hit").collect()}
        results = {r.race_id for r in run.history.filter("win_combo_2tan <> '-' and win_combo_2fuku <> '-'").collect()}
        assert all(settled[tuple(r[:4])] is not None for r in first if r.race_id in results)
        stored = run.ledger.select(*key).collect()
        assert len(stored) == len(set(stored)) and set(map(tuple, stored)) >= {tuple(r[:4]) for r in first}
        assert again in (None, len(stored))
        again = len(stored)


def test_daily_run_on_stored_tables_matches(spark, scratch):
    from banklap.plans.daily import bootstrap_history

    tables = Tables(spark, str(data_dir() / "sf0.01"))
    run_date = tables.web_pages.agg(F.max("race_date")).first()[0]
    hist, riders = str(scratch / "stored_history"), str(scratch / "stored_riders")
    bootstrap_history(spark, tables.race_log, tables.rider_entries, hist, riders, run_date)
    stored = daily_run(spark, tables, str(scratch / "daily_stored"), run_date, hist, riders)
    logs = daily_run(spark, tables, str(scratch / "daily_logs"), run_date)
    assert not diff(stored.report.collect(), logs.report.collect())
    cols = ["race_id", "bet_type", "combo", "rule_id", "probability", "ev"]
    assert not diff(stored.ledger.select(*cols).collect(), logs.ledger.select(*cols).collect())

    # The stored riders equal the current riders of the merged logs for the stored races.
    from banklap.operators import history as H

    batch = spark.read.parquet(str(scratch / "daily_stored" / "batch_races"))
    batch_riders = spark.read.parquet(str(scratch / "daily_stored" / "batch_riders"))
    log = tables.race_log.unionByName(batch.select(*H.RACE_COLUMNS))
    want = H.current_riders(log, tables.rider_entries.unionByName(batch_riders.select(*tables.rider_entries.columns)))
    want = want.join(spark.read.parquet(hist).select("race_id"), "race_id", "left_semi")
    got = spark.read.parquet(riders).select(*want.columns)
    assert not diff(got.collect(), want.collect())


def test_replaying_days_again_leaves_the_ledger_as_it_is(spark, scratch):
    from banklap import jobs

    sf, path = str(data_dir() / "sf0.01"), str(scratch / "replayed")
    first = jobs.replay_daily_ledger(spark, sf, path).collect()
    stored = spark.read.parquet(path).count()
    assert jobs.replay_daily_ledger(spark, sf, path).collect() == first
    assert spark.read.parquet(path).count() == stored
    entries = spark.read.parquet(path).filter("is_entry")
    assert entries.filter("is_hit is not null or net_profit is not null").count() == 0
    assert entries.count() == entries.dropDuplicates(["race_id", "rule_id", "combo"]).count()


def test_a_second_correction_on_one_day_reaches_the_stored_ledger(spark, scratch):
    """A made-up ticket hits in a result of 3:00, and loses in the correction of 9:00 on the same day."""
    ledger = spark.createDataFrame(
        [("r1", 1, "1-2", dt.date(2024, 5, 1), "2T", 1000, dt.datetime(2024, 5, 1, 1))],
        "race_id string, rule_id int, combo string, race_date date, bet_type string, stake long, logged_at timestamp",
    )
    results = [("r1", 1, "1-2", "1=2", 1500, 700, dt.datetime(2024, 5, 2, 3)), ("r1", 2, "2-1", "1=2", 1500, 700, dt.datetime(2024, 5, 2, 9))]
    log = spark.createDataFrame(
        results, "race_id string, ingest_seq long, win_combo_2tan string, win_combo_2fuku string, payout_2tan_yen long, payout_2fuku_yen long, ingested_at timestamp"
    )
    path, balances = str(scratch / "corrected-ledger"), []
    for known in (log.filter("ingest_seq = 1"), log, log):
        accounts = daily_accounts(record_changes(spark, ledger_changes(ledger, known), path))
        balances.append(accounts.orderBy("run_date").collect()[-1].balance)
    assert balances == [14_000, -1_000, -1_000]
