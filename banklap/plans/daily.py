"""The daily run: ingest pending race days from archived pages, update history,
settle the ledger, build features, score, select and report.

Every step is a DataFrame plan over whole tables; the only values brought to
the driver are the run date (one aggregate) and the audit counts of writes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banklap.functions.joins import bounded_broadcast
from banklap.operators import history as H
from banklap.plans.features import build_features
from banklap.plans.ingest import ingest_race_pages
from banklap.plans.recommend import Recommendation, recommend
from banklap.session import materialize
from banklap.sources.history_io import upsert_current_riders, upsert_history_table
from banklap.sources.ledger_io import LEDGER_KEY, append_tickets_once, settle_stored_ledger
from banklap.sources.state import read_state
from banklap.sources.tables import Tables


@dataclass
class DailyRun:
    pending: DataFrame
    history: DataFrame
    settled: DataFrame
    recommendation: Recommendation
    ledger: DataFrame
    report: DataFrame


def latest_page_date(web_pages: DataFrame):
    """The newest race date among the archived pages: the default run date."""
    return web_pages.agg(F.max("race_date")).first()[0]


def bootstrap_history(
    spark: SparkSession, race_log: DataFrame, rider_entries: DataFrame, history_path: str, riders_path: str,
    run_date=None,
) -> tuple[DataFrame, DataFrame]:
    """Create the stored history and current-riders tables from the logs (first run only)."""
    history = upsert_history_table(spark, race_log, history_path, run_date)
    riders = upsert_current_riders(spark, history, race_log, rider_entries, riders_path)
    return history, riders


def daily_run(
    spark: SparkSession,
    tables: Tables,
    out_root: str,
    run_date=None,
    history_path: str | None = None,
    riders_path: str | None = None,
    slot_models: dict | None = None,
    odds_models: dict | None = None,
    ledger_path: str | None = None,
    models: str | None = None,
) -> DailyRun:
    """Run one day end to end; tables written go under ``out_root``.

    ``models`` names a folder of trained models that price the tickets (see
    :func:`banklap.plans.recommend.recommend`).

    ``ledger_path`` names the lasting ledger that all runs share (default: a
    new one under ``out_root``): stored tickets are settled first, then this
    run's tickets are added, each once, so repeating a run changes nothing.

    ``history_path`` and ``riders_path`` name the stored current-history and
    current-riders tables (see :func:`bootstrap_history`): the new past days
    are upserted into them (only the months with changed races are
    rewritten) and features are built from them, so the run's cost follows
    the new days. Without them, history is the stored race log united with
    the new races, and only the ingested batch, the settled ledger and the
    appended tickets are written.
    """
    if run_date is None:
        run_date = latest_page_date(tables.web_pages)
    race_log, rider_entries = tables.race_log, tables.rider_entries
    stored = read_state(spark, history_path) if history_path is not None else None
    pending = H.pending_dates((stored if stored is not None else race_log).select("race_date"), run_date)
    days = bounded_broadcast(pending.select(F.col("pending_date").alias("race_date")))
    pages = tables.web_pages.join(days, "race_date", "left_semi")
    races, riders, rejects = ingest_race_pages(pages)
    races.select(*H.RACE_COLUMNS).write.parquet(f"{out_root}/batch_races")
    riders.write.parquet(f"{out_root}/batch_riders")
    rejects.write.parquet(f"{out_root}/rejects")
    batch_races = spark.read.parquet(f"{out_root}/batch_races")
    batch_riders = spark.read.parquet(f"{out_root}/batch_riders")
    scoring_dates = pending.select(F.col("pending_date").alias("race_date"))

    if history_path is not None:
        # Past days go into the stored tables; the run date's races are still open.
        history = upsert_history_table(spark, batch_races, history_path, run_date)
        stored_riders = upsert_current_riders(
            spark, history, batch_races, batch_riders, riders_path or history_path.rstrip("/") + "_riders"
        )
        open_log = batch_races.filter(F.col("race_date") >= F.lit(run_date).cast("date"))
        open_races = H.current_races(open_log)
        open_riders = H.current_riders(open_log, batch_riders, open_races)
        current = (
            history.unionByName(open_races.select(*history.columns)),
            stored_riders.unionByName(open_riders.select(*stored_riders.columns)),
        )
        settled_against = history
        features = build_features(
            race_log, rider_entries, tables.forecasts, tables.venues, tables.banks,
            scoring_dates=scoring_dates, current=current,
        )
    else:
        history = H.upsert_history(race_log, batch_races, None)
        settled_against = history
        features = build_features(
            race_log, rider_entries, tables.forecasts, tables.venues, tables.banks,
            cards=(batch_races, batch_riders), scoring_dates=scoring_dates,
        )

    ledger_path = ledger_path or f"{out_root}/ledger"
    append_tickets_once(spark, tables.ledger, ledger_path)
    settled = materialize(settle_stored_ledger(spark, ledger_path, settled_against))
    rec = recommend(
        features.riders, tables.bet_rules, slot_models, odds_models, races=features.races, days=scoring_dates, models=models
    )
    ledger = append_tickets_once(
        spark, rec.ledger.drop("car_a", "car_b", "date_text", "bet_label", "prob_text", "odds_text", "ev_text"),
        ledger_path,
    )
    report = rec.messages.join(rec.summary.drop("tickets"), "race_date", "left").select(
        "race_date", "tickets", F.coalesce("max_ev", F.lit(0.0)).alias("max_ev"), "message"
    )
    return DailyRun(pending, history, settled, rec, ledger, report)


__all__ = ["DailyRun", "bootstrap_history", "daily_run", "latest_page_date", "LEDGER_KEY"]
