"""Current history: newest ingest per race, its riders, upserts and date bookkeeping.

The race log is append-only: a race can be ingested again with a corrected
result (a larger ``ingest_seq``) and an ingest can be replayed as an exact
copy. Every read of "history" goes through :func:`current_races`, which keeps
the newest ingest of each race.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from banklap.functions.columns import rank_code

RACE_COLUMNS = [
    "race_id", "race_date", "url", "place_code", "place_name", "race_num", "race_title_full",
    "distance", "start_time", "payout_3tan_yen", "payout_3tan_pop", "payout_2tan_yen",
    "payout_2fuku_yen", "line_prediction", "weather", "wind_speed", "win_combo_2tan",
    "win_combo_2fuku", "ingest_seq", "ingested_at",
]

RIDER_COLUMNS = [
    "race_id", "race_date", "place_code", "car_num", "existence", "name", "area", "age", "grad",
    "class", "leg", "gear", "score", "s", "b", "win", "ren2", "ren3", "kimari_nige",
    "kimari_makuri", "kimari_sashi", "kimari_mark", "prev_results", "prev2_results", "rank",
    "ingest_seq",
]


def keep_latest(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first row by ``order`` (pass descending columns).

    ``row_number() == 1`` lets Spark add a partial group limit before the
    shuffle, so at most one row per key and map task crosses the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def current_races(race_log: DataFrame) -> DataFrame:
    """Per race_id the race_log row with the largest ingest_seq; exact copies once."""
    return keep_latest(race_log, ["race_id"], [F.col("ingest_seq").desc(), F.col("ingested_at").desc()])


def current_riders(race_log: DataFrame, rider_entries: DataFrame, races: DataFrame | None = None) -> DataFrame:
    """Real riders (existence 1) of each race's newest ingest, one row per car.

    ``races`` may be passed when the current races are already computed, so
    the race log is not planned twice.

    The rider rows are joined to the current ingest of their race on race_id
    alone and filtered on ingest_seq afterwards: the join then shuffles the
    riders by race_id, which is also the clustering the per-car dedupe and
    every later per-race window, aggregate and pair self-join need, so the
    largest table crosses the network once.
    """
    keys = (races if races is not None else current_races(race_log)).select(
        "race_id", F.col("ingest_seq").alias("_current_seq")
    )
    # Written as a difference so the optimizer keeps it as a residual condition
    # instead of adding ingest_seq to the join keys (which would partition the
    # riders by both columns and force a second shuffle for the dedupe).
    same_ingest = (F.col("ingest_seq") - F.col("_current_seq")) == 0
    riders = (
        rider_entries.filter(F.col("existence") == 1)
        .join(keys, "race_id")
        .filter(same_ingest)
        .drop("_current_seq")
    )
    return keep_latest(riders, ["race_id", "car_num"], [F.col("ingest_seq").desc()])


def current_rider_entries(race_log: DataFrame, rider_entries: DataFrame) -> DataFrame:
    """Long table of current rider starts with a numeric rank (1-9, 0 no result, 99 other)."""
    riders = current_riders(race_log, rider_entries)
    return riders.select(
        "race_id", "car_num", "race_date", "place_code", "name", "area", "class", "leg", "score", "rank",
        rank_code("rank").alias("rank_num"),
    )


def upsert_history(history: DataFrame | None, batch: DataFrame, run_date: dt.date | str | None = None) -> DataFrame:
    """Merge a batch of race rows into history: newest ingest per race wins.

    Races dated on or after ``run_date`` are held back, because their results
    may still change. Idempotent: upserting the output again changes nothing.
    """
    merged = batch if history is None else history.unionByName(batch, allowMissingColumns=True)
    if run_date is not None:
        merged = merged.filter(F.col("race_date") < F.lit(run_date).cast("date"))
    return current_races(merged)


def pending_dates(race_log: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Race dates still to ingest: from the day after the latest stored date through the run date.

    With no history the run starts the day before ``run_date``; a latest date
    on or after ``run_date`` gives ``run_date`` alone. Gaps before the latest
    stored date are not listed again.
    """
    run = F.lit(run_date).cast("date")
    latest = race_log.agg(F.max("race_date").alias("latest"))
    start = F.when(F.col("latest").isNull(), F.date_sub(run, 1)).otherwise(F.least(F.date_add("latest", 1), run))
    return latest.select(F.explode(F.sequence(start, run)).alias("pending_date"))


def quarantine_riders(rider_entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split real rider rows into (bad, clean) by schema rules.

    Reasons: car outside 1-9, empty name, null score, null age, or a rank that
    is neither 1-9, '0' nor a status mark. ``bad`` has one row per distinct row
    key and reason; ``clean`` passes the remaining rows unchanged.
    """
    riders = rider_entries.filter(F.col("existence") == 1)
    checks = [
        ("car", ~F.coalesce(F.col("car_num").between(1, 9), F.lit(False))),
        ("name", F.coalesce(F.trim(F.regexp_replace("name", r"(?U)\s+", " ")) == "", F.lit(True))),
        ("score", F.col("score").isNull()),
        ("age", F.col("age").isNull()),
        ("rank", ~F.coalesce(F.col("rank").rlike("^([0-9]|失|欠|落|故)$"), F.lit(False))),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    tagged = riders.withColumn("_reasons", reasons)
    bad = (
        tagged.filter(F.size("_reasons") > 0)
        .select("race_id", "car_num", "ingest_seq", F.explode("_reasons").alias("reason"))
        .dropDuplicates(["race_id", "car_num", "ingest_seq", "reason"])
    )
    clean = tagged.filter(F.size("_reasons") == 0).drop("_reasons")
    return bad, clean
