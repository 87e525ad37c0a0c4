"""Race-level attributes: segment and round from the title, venue lookups, distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banklap.functions import columns as C
from banklap.functions.joins import bounded_broadcast


def classify_races(races: DataFrame) -> DataFrame:
    """Add round, race_type and segment from the title and start time (ordered keyword rules)."""
    seg = C.segment("race_title_full", "start_time")
    return races.withColumns(
        {"round": C.race_round("race_title_full"), "segment": seg, "race_type": F.substring(seg, 1, 2)}
    )


def enrich_races(races: DataFrame, venues: DataFrame, banks: DataFrame) -> DataFrame:
    """Add bank length (by venue code, default 400), straight length and prefecture
    (by venue name, defaults 50.0 and 不明) and the imputed distance.

    ``races`` must carry ``segment`` (see :func:`classify_races`). The venue
    dimensions are small fixed tables, broadcast after a row-count check: a
    shuffle join keyed by venue would put every race of a busy venue in one
    task.
    """
    v = bounded_broadcast(venues.select("place_name", "straight_length", "prefecture", "lat", "lon"))
    b = bounded_broadcast(banks.select("place_code", "bank_length"))
    out = races.join(b, "place_code", "left").join(v, "place_name", "left")
    return out.withColumns(
        {
            "bank_length": F.coalesce(F.col("bank_length"), F.lit(C.DEFAULT_BANK_LENGTH)).cast("int"),
            "straight_length": F.coalesce(F.col("straight_length"), F.lit(C.UNKNOWN_STRAIGHT)),
            "prefecture": F.coalesce(F.col("prefecture"), F.lit(C.UNKNOWN_PREFECTURE)),
        }
    ).withColumn("distance", C.imputed_distance("distance", "bank_length", "segment"))


def meeting_calendar(races: DataFrame) -> DataFrame:
    """Meetings rebuilt from race codes: venue and meeting start from the URL's code.

    A race whose URL has no valid code stays visible under a null meeting
    start rather than being dropped.
    """
    code = C.race_code_from_url("url")
    with_code = races.select(
        F.substring(code, 1, 2).cast("int").alias("place_code"),
        F.try_to_date(F.substring(code, 3, 8), "yyyyMMdd").alias("meeting_start"),
        "race_date", "race_id",
    )
    return with_code.groupBy("place_code", "meeting_start").agg(
        F.countDistinct("race_date").alias("days"),
        F.countDistinct("race_id").alias("races"),
        F.min("race_date").alias("first_date"),
        F.max("race_date").alias("last_date"),
    )
