"""Streams equal batch answers over any batch split, restarts and replays."""

from __future__ import annotations


from pyspark.sql import functions as F

from banklap.operators import history as H
from banklap.operators import settle as S
from banklap.operators.weather import forecast_hourly
from banklap.streaming import ingest_results, latest_forecasts_stream, read_settled
from conftest import data_dir
from compare import diff

TABLES = data_dir() / "odd"


def _split(df, folder, parts: int):
    """Write ``df`` as ``parts`` files, one append each, and return the folder."""
    rows = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        rows.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(str(folder))
    return str(folder)


def test_results_stream_restart_equals_batch(spark, scratch):
    race_log = spark.read.parquet(str(TABLES / "race_log.parquet"))
    ledger = spark.read.parquet(str(TABLES / "ledger.parquet"))
    src, out = scratch / "rl_src", scratch / "rl_out"
    rows = race_log.withColumn("_half", F.pmod(F.xxhash64("race_id", "ingest_seq"), F.lit(2)))
    _split(rows.filter("_half = 0").drop("_half"), src, 3)
    kw = dict(ledger=ledger, settled_path=str(out / "settled"), max_files_per_trigger=1)
    ingest_results(spark, str(src), str(out / "history"), str(out / "ck"), **kw)
    # Later files arrive, including corrections of races stored in the first run; restart.
    _split(rows.filter("_half = 1").drop("_half"), src, 3)
    ingest_results(spark, str(src), str(out / "history"), str(out / "ck"), **kw)
    history = spark.read.parquet(str(out / "history")).select(*H.RACE_COLUMNS)
    expected = H.current_races(race_log).select(*H.RACE_COLUMNS)
    assert not diff(history.collect(), expected.collect())

    settled = read_settled(spark, str(out / "settled"))
    cols = ["race_id", "rule_id", "combo", "is_hit", "payout", "net_profit"]
    want = S.settle_ledger(ledger, H.current_races(race_log)).filter(F.col("is_hit").isNotNull()).select(*cols)
    got = settled.filter(F.col("is_hit").isNotNull()).select(*cols)
    assert not diff(got.collect(), want.collect())

    # Running again over the same files processes nothing and changes nothing.
    before = history.collect()
    ingest_results(spark, str(src), str(out / "history"), str(out / "ck"), **kw)
    assert not diff(spark.read.parquet(str(out / "history")).select(*H.RACE_COLUMNS).collect(), before)


def test_replayed_batch_changes_nothing(spark, scratch):
    race_log = spark.read.parquet(str(TABLES / "race_log.parquet"))
    src = _split(race_log, scratch / "replay_src", 2)
    out = scratch / "replay_out"
    ingest_results(spark, src, str(out / "h"), str(out / "ck1"))
    first = spark.read.parquet(str(out / "h")).select(*H.RACE_COLUMNS).collect()
    # A fresh checkpoint replays every batch into the same table.
    ingest_results(spark, src, str(out / "h"), str(out / "ck2"))
    again = spark.read.parquet(str(out / "h")).select(*H.RACE_COLUMNS).collect()
    assert not diff(first, again)


def test_forecast_stream_keeps_newest_fetch(spark, scratch):
    forecasts = spark.read.parquet(str(TABLES / "forecasts.parquet"))
    src = scratch / "fc_src"
    newest = forecasts.orderBy(F.col("fetched_at").desc())
    # Newer fetches arrive first; older copies of the same venue-day arrive later, shifted back an hour.
    older = newest.withColumn("fetched_at", F.col("fetched_at") - F.expr("INTERVAL 1 HOUR")).withColumn(
        "hourly", F.lit(None).cast(forecasts.schema["hourly"].dataType)
    )
    newest.coalesce(1).write.mode("append").parquet(str(src))
    older.coalesce(1).write.mode("append").parquet(str(src))
    got = latest_forecasts_stream(spark, str(src), str(scratch / "fc_state"), str(scratch / "fc_ck"), 1)
    assert not diff(got.collect(), forecast_hourly(forecasts).collect())


def test_stream_of_single_file_table(spark, scratch):
    from banklap import jobs

    got = jobs.ingest_results_stream(spark, str(TABLES))
    want = H.current_races(spark.read.parquet(str(TABLES / "race_log.parquet"))).select(*got.columns)
    assert not diff(got.collect(), want.collect())


def test_correction_after_a_new_checkpoint_settles_its_ticket_again(spark, scratch):
    race_log = spark.read.parquet(str(TABLES / "race_log.parquet")).filter("win_combo_2tan <> '-'").limit(1)
    race = race_log.first()
    correction = race_log.withColumns({"win_combo_2tan": F.lit("9-8"), "ingest_seq": F.col("ingest_seq") + 1})
    ticket = spark.read.parquet(str(TABLES / "ledger.parquet")).limit(1).withColumns(
        {"race_id": F.lit(race.race_id), "race_date": F.lit(race.race_date), "bet_type": F.lit("2T"), "combo": F.lit(race.win_combo_2tan)}
    )
    out = scratch / "corrected"
    hits = []
    for i, rows in enumerate((race_log, correction, race_log)):
        rows.write.parquet(str(out / f"in{i}"))
        ingest_results(spark, str(out / f"in{i}"), str(out / "h"), str(out / f"ck{i}"), ledger=ticket, settled_path=str(out / "s"))
        hits.append([r.is_hit for r in read_settled(spark, str(out / "s")).collect()])
    assert hits == [[1], [0], [0]]


def test_discovery_over_several_batches_and_a_restart(spark, scratch):
    from banklap import jobs
    from banklap.streaming import discover_races_stream

    pages = spark.read.parquet(str(TABLES / "web_pages.parquet")).filter("kind = 'index'")
    src = _split(pages.filter("pmod(hash(url, fetched_at), 2) = 0"), scratch / "ix_src", 2)
    discover_races_stream(spark, src, str(scratch / "ix"), str(scratch / "ix_ck"), 1)
    _split(pages.filter("pmod(hash(url, fetched_at), 2) = 1"), scratch / "ix_src", 2)
    got = discover_races_stream(spark, src, str(scratch / "ix"), str(scratch / "ix_ck"), 1)
    assert not diff(got.collect(), jobs.discover_races(spark, str(TABLES)).collect())
