"""Races whose result is still missing some hours after the start, reported once each.

Every batch of pages adds a few narrow rows to a table of sightings: races
linked from index pages, start times on cards, and results. Sightings only
ever add up (the earliest of each kind counts), so a batch that is read again
changes nothing. A race is reported when the newest page is younger than its
deadline, and the report itself is the record of what was reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from banklap.functions import columns as C
from banklap.functions.partitions import spread
from banklap.operators import extract as X
from banklap.sources.html_reduce import reduce_pages
from banklap.sources.state import read_state
from banklap.streaming import file_stream, run_available

#: Start of a race whose cards name none.
USUAL_START = "15:00"


def _sightings(pages: DataFrame) -> DataFrame:
    """What a batch of pages shows, one row per race; one more row, without a race, holds the time of its newest page.

    Index pages and race pages are parsed apart, so each page is parsed once
    and no parsed pages have to be kept for a second reader.
    """
    usable = pages.filter(F.col("status") == 200).withColumn("kind_from_url", X.kind_from_url("url"))

    def reduced(kinds: tuple[str, ...], columns: list[str]) -> DataFrame:
        of_kinds = usable.filter(F.col("kind_from_url").isin(*kinds))
        return reduce_pages(spread(of_kinds), ["url", "race_date", "fetched_at", "kind_from_url"], columns)

    linked = X.discover_races(reduced(("index",), ["hrefs"])).select("race_code", "race_date")
    card = F.struct(F.col("fetched_at").alias("at"), X.start_time_text("text").alias("start_time"))
    has_start = (F.col("kind_from_url") == "card") & (card["start_time"] != "-")
    has_result = (F.col("kind_from_url") == "result") & F.col("parsed") & X.has_exacta_result("refunds")
    # Page texts end here: only times are grouped.
    shown = reduced(("card", "result"), ["parsed", "text", "refunds"]).select(
        C.race_code_from_url("url").alias("race_code"),
        F.when(has_start, card).alias("card"), F.when(has_result, F.col("fetched_at")).alias("result_at"),
    )
    fetched = shown.groupBy("race_code").agg(F.min("card").alias("card"), F.min("result_at").alias("result_at"))
    fetched = fetched.filter("card is not null or result_at is not null")
    newest = pages.agg(F.max("fetched_at").alias("newest_page"))
    return linked.join(fetched, "race_code", "full").unionByName(newest, allowMissingColumns=True)


def _japan_time(day: Column, time_of_day: Column) -> Column:
    """The instant of a day and time of day in Japan, null when it is no time of day."""
    return F.try_to_timestamp(F.concat(day.cast("string"), F.lit(" "), time_of_day, F.lit(" +09:00")), F.lit("yyyy-MM-dd H:mm XXX"))


def overdue_races(sightings: DataFrame, hours: int) -> DataFrame:
    """``race_code``, ``race_date`` and ``due_at`` of linked races without a result by ``due_at``, once newer pages exist."""
    newest = sightings.agg(F.max("newest_page")).first()[0]
    races = sightings.filter("race_code is not null").groupBy("race_code").agg(
        F.max("race_date").alias("race_date"), F.min("card").alias("card"), F.min("result_at").alias("result_at")
    ).filter("race_date is not null")
    # A card fetched after the race day says nothing about the start that day.
    in_time = F.col("card.at") < _japan_time(F.date_add("race_date", 1), F.lit("0:00"))
    start = F.coalesce(
        F.when(in_time, _japan_time(F.col("race_date"), F.col("card.start_time"))), _japan_time(F.col("race_date"), F.lit(USUAL_START))
    )
    due = races.withColumn("due_at", start + F.make_interval(hours=F.lit(hours)))
    missing = F.col("result_at").isNull() | (F.col("result_at") > F.col("due_at"))
    return due.filter(missing & (F.col("due_at") < F.lit(newest))).select("race_code", "race_date", "due_at")


def overdue_results(
    spark: SparkSession, web_pages_path: str, root: str, hours: int = 48, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream archived pages, in the order they were fetched, and report overdue races; returns all reported so far.

    ``root`` keeps the sightings, the report and the stream's checkpoint, so a
    later call goes on where this one ended. ``hours`` must reach past the end
    of the race day, for cards fetched on that day still set the start.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        _sightings(batch).write.mode("append").parquet(f"{root}/sightings")
        overdue = overdue_races(batch.sparkSession.read.parquet(f"{root}/sightings"), hours)
        reported = read_state(batch.sparkSession, f"{root}/report")
        if reported is not None:
            overdue = overdue.join(reported.select("race_code"), "race_code", "left_anti")
        overdue.write.mode("append").parquet(f"{root}/report")

    run_available(file_stream(spark, web_pages_path, max_files_per_trigger), handle, f"{root}/checkpoint")
    reported = read_state(spark, f"{root}/report")
    return reported if reported is not None else spark.createDataFrame([], "race_code string, race_date date, due_at timestamp")
