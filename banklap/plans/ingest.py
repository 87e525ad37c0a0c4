"""Page ingest: archived responses to race and rider rows in the history schema.

One pass parses every usable page (see :mod:`banklap.sources.html_reduce`);
the reduced pages are checkpointed because headers, formations, entrants, times,
conditions, payouts and finish order all read them. Cards and results are
joined by race code, races get their race_id, and riders missing a finish row
get rank '0'. Pages that cannot be used go to a rejects table with a reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banklap.functions.partitions import spread
from banklap.operators import extract as X
from banklap.operators.history import keep_latest
from banklap.operators.history import RACE_COLUMNS, RIDER_COLUMNS
from banklap.session import arrow_batches, materialize
from banklap.sources.html_reduce import reduce_pages

#: Reduced page columns that races and riders are read from.
RACE_PAGE_COLUMNS = ("title", "text", "formation", "tables", "weather_text", "refunds")

#: Pages that a task passes to Python at a time; with their HTML they are wide rows.
PAGES_PER_BATCH = 100


@dataclass
class PageSet:
    """Usable pages of one crawl, reduced once and split by kind."""

    reduced: DataFrame

    @classmethod
    def from_web_pages(cls, web_pages: DataFrame, kinds=("index", "card", "result"), columns=None) -> "PageSet":
        """Parse successful fetches where they are scanned, then keep the newest per URL.

        Parsing before the per-URL dedupe means the shuffle moves the small
        reduced structures rather than raw HTML; the few older fetches parsed
        in vain cost less than shuffling every page body. Each task first keeps
        its own newest fetch per URL, so a page polled all day is not gathered.
        ``kinds`` limits parsing to the page kinds a job reads, and ``columns``
        the reduced columns to those it reads (default: all).
        """
        ok = web_pages.filter(F.col("status") == 200).withColumn("kind_from_url", X.kind_from_url("url"))
        ok = ok.filter(F.col("kind_from_url").isin(*kinds))
        wanted = None if columns is None else ("parsed", *columns)
        parsed = reduce_pages(spread(ok), ["url", "race_date", "fetched_at", "kind_from_url"], wanted)
        reduced = keep_latest(parsed, ["url"], [F.col("fetched_at").desc()])
        with arrow_batches(web_pages.sparkSession, PAGES_PER_BATCH):
            return cls(materialize(reduced))

    @property
    def cards(self) -> DataFrame:
        return X.card_pages(self.reduced)

    @property
    def results(self) -> DataFrame:
        return X.result_pages(self.reduced.filter("parsed"))

    @property
    def index(self) -> DataFrame:
        return X.index_pages(self.reduced)


def assemble_races(pages: PageSet) -> tuple[DataFrame, DataFrame]:
    """(races, riders) in the history schema, keyed by race_code as well.

    race_id = card date (yyyy-MM-dd) + '_' + venue + '_' + race number.
    Missing results give payouts 0, combinations '-', empty weather and rank '0'.
    """
    headers = X.extract_headers(pages.cards)
    formations = X.extract_formations(pages.cards)
    # Rider rows feed the rider count, the recent times and the rider table.
    entrants = materialize(X.extract_entrants(pages.cards))
    times = X.extract_recent_times(pages.cards, entrants)
    results = pages.results.select("race_code", F.col("fetched_at").alias("_result_at"))
    conditions = X.extract_conditions(pages.results)
    payouts = X.extract_payouts(pages.results)
    finish = X.extract_finish_order(pages.results)

    cards_at = pages.cards.select("race_code", F.col("fetched_at").alias("_card_at"))
    counts = entrants.groupBy("race_code").agg(F.count(F.lit(1)).cast("int").alias("car_count"))
    race = (
        headers.join(formations, "race_code", "left")
        .join(cards_at, "race_code", "left")
        .join(results, "race_code", "left")
        .join(conditions, "race_code", "left")
        .join(payouts, "race_code", "left")
        .join(counts, "race_code", "left")
    )
    # A race is ingested when its last page was fetched; ingest_seq counts
    # 10-nanosecond steps since the epoch, the unit of the stored history.
    ingested_at = F.greatest(F.col("_card_at"), F.coalesce(F.col("_result_at"), F.col("_card_at")))
    race = race.select(
        "race_code",
        F.concat_ws("_", F.date_format("race_date", "yyyy-MM-dd"), F.col("place_name"), F.col("race_num").cast("string")).alias("race_id"),
        "race_date", "url", "place_code", "place_name", "race_num", "race_title_full", "distance", "start_time",
        F.coalesce("payout_3tan_yen", F.lit(0)).cast("long").alias("payout_3tan_yen"),
        F.coalesce("payout_3tan_pop", F.lit(0)).cast("int").alias("payout_3tan_pop"),
        F.coalesce("payout_2tan_yen", F.lit(0)).cast("long").alias("payout_2tan_yen"),
        F.coalesce("payout_2fuku_yen", F.lit(0)).cast("long").alias("payout_2fuku_yen"),
        F.coalesce("line_prediction", F.lit("-")).alias("line_prediction"),
        F.coalesce("weather", F.lit("")).alias("weather"),
        F.coalesce("wind_speed", F.lit(0.0)).alias("wind_speed"),
        F.coalesce("win_combo_2tan", F.lit("-")).alias("win_combo_2tan"),
        F.coalesce("win_combo_2fuku", F.lit("-")).alias("win_combo_2fuku"),
        (F.unix_micros(ingested_at) * F.lit(100)).alias("ingest_seq"),
        ingested_at.alias("ingested_at"),
        F.coalesce("car_count", F.lit(0)).alias("car_count"),
        F.col("_result_at").isNotNull().alias("has_result"),
    )
    race = materialize(race)
    keys = race.select("race_code", "race_id", "race_date", "place_code", "ingest_seq")
    riders = (
        entrants.join(times, ["race_code", "car_num"], "left")
        .join(finish, ["race_code", "car_num"], "left")
        .join(keys, "race_code")
        .select(
            "race_code", "race_id", "race_date", "place_code", "car_num", F.lit(1).alias("existence"),
            "name", "area", "age", "grad", "class", "leg", "gear", "score", "s", "b", "win", "ren2", "ren3",
            "kimari_nige", "kimari_makuri", "kimari_sashi", "kimari_mark",
            F.coalesce("prev_results", F.lit("")).alias("prev_results"),
            F.lit("").alias("prev2_results"),
            F.coalesce("rank", F.lit("0")).alias("rank"),
            "ingest_seq",
        )
    )
    return race, riders


def ingest_race_pages(web_pages: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Archived pages to (races, riders, rejects), ready to upsert into history.

    Rejects: failed fetches ('status'), pages that cannot be parsed
    ('unparsed'), card pages without a title ('no_title') or without rider
    rows ('no_riders'). An unparsed result page counts as no result.
    """
    pages = PageSet.from_web_pages(web_pages, ("card", "result"), RACE_PAGE_COLUMNS)
    races, riders = assemble_races(pages)
    failed = web_pages.filter(F.col("status") != 200).select(
        "url", "race_date", "fetched_at", F.lit("status").alias("reason")
    )
    unparsed = pages.reduced.filter(~F.col("parsed") & (F.col("kind_from_url") == "result")).select(
        "url", "race_date", "fetched_at", F.lit("unparsed").alias("reason")
    )
    bad_cards = races.filter((F.col("race_title_full") == "") | (F.col("car_count") == 0)).select(
        "url", "race_date", F.col("ingested_at").alias("fetched_at"),
        F.when(F.col("race_title_full") == "", F.lit("no_title")).otherwise(F.lit("no_riders")).alias("reason"),
    )
    good = races.filter((F.col("race_title_full") != "") & (F.col("car_count") > 0))
    return (
        good.select(*RACE_COLUMNS, "car_count", "has_result"),
        riders.join(good.select("race_id", "ingest_seq"), ["race_id", "ingest_seq"], "left_semi").select(*RIDER_COLUMNS),
        failed.unionByName(bad_cards).unionByName(unparsed),
    )
