"""History analytics: rider careers, favourites, lines, rest, payouts, data audits.

All are grouped aggregates with map-side partial aggregation; none collects a
group into one task. Top-k uses a filtered row_number, which Spark turns into
a partial per-partition limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from banklap.functions import columns as C
from banklap.operators.tickets import unordered_pairs


def _has_result(races: DataFrame) -> DataFrame:
    return races.filter(F.col("win_combo_2tan").isNotNull() & (F.col("win_combo_2tan") != "-"))


def rider_career_stats(riders: DataFrame) -> DataFrame:
    """Per rider name and year: starts, wins, top-two, top-three, finished, mean score."""
    place = C.rank_place("rank")
    return riders.groupBy("name", C.year_of("race_date").alias("year")).agg(
        F.count(F.lit(1)).alias("starts"),
        F.count(F.when(place == 1, 1)).alias("wins"),
        F.count(F.when(place <= 2, 1)).alias("top2"),
        F.count(F.when(place <= 3, 1)).alias("top3"),
        F.count(place).alias("finished"),
        F.avg("score").alias("mean_score"),
    )


def favourite_win_rate(races: DataFrame, riders: DataFrame) -> DataFrame:
    """How often the highest-scored rider wins, per segment and field size.

    Only races with a result and at least two riders count. Ties in score go to
    the lower car. ``races`` carries segment.
    """
    per_race = riders.groupBy("race_id").agg(
        F.count(F.lit(1)).cast("int").alias("car_count"),
        F.max_by(
            C.rank_place("rank"),
            F.when(F.col("score").isNotNull(), F.struct(F.col("score"), (-F.col("car_num")).alias("c"))),
        ).alias("fav_place"),
    )
    r = _has_result(races).select("race_id", "segment")
    return (
        r.join(per_race, "race_id")
        .filter(F.col("car_count") >= 2)
        .groupBy("segment", "car_count")
        .agg(F.count(F.lit(1)).alias("races"), F.count(F.when(F.col("fav_place") == 1, 1)).alias("favourite_wins"))
        .withColumn("win_rate", F.col("favourite_wins") / F.col("races"))
    )


def line_position_win_rate(riders_with_lines: DataFrame, races: DataFrame) -> DataFrame:
    """Starts, wins and top-two finishes by predicted position in line (99 = no line)."""
    place = C.rank_place("rank")
    r = _has_result(races).select("race_id")
    return (
        riders_with_lines.join(r, "race_id", "left_semi")
        .groupBy("line_pos")
        .agg(
            F.count(F.lit(1)).alias("starts"),
            F.count(F.when(place == 1, 1)).alias("wins"),
            F.count(F.when(place <= 2, 1)).alias("top2"),
        )
        .withColumn("win_rate", F.col("wins") / F.col("starts"))
    )


def venue_payout_stats(races: DataFrame) -> DataFrame:
    """Per venue and year: races with results, exacta mean and maximum, quinella mean, upsets."""
    return (
        _has_result(races)
        .groupBy("place_code", C.year_of("race_date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("races"),
            F.avg("payout_2tan_yen").alias("mean_2tan"),
            F.max("payout_2tan_yen").cast("long").alias("max_2tan"),
            F.avg("payout_2fuku_yen").alias("mean_2fuku"),
            F.count(F.when(F.col("payout_2tan_yen") >= 10000, 1)).alias("upsets"),
        )
    )


def top_payouts_per_venue(races: DataFrame, k: int = 3) -> DataFrame:
    """The k highest exacta payouts per venue and year, ties by race_id."""
    w = Window.partitionBy("place_code", "year").orderBy(F.col("payout_2tan_yen").desc(), F.col("race_id"))
    return (
        _has_result(races)
        .select("place_code", C.year_of("race_date").alias("year"), "race_id", "payout_2tan_yen", "win_combo_2tan")
        .withColumn("pos", F.row_number().over(w))
        .filter(F.col("pos") <= k)
        .select("place_code", "year", F.col("pos").cast("int"), "race_id", "payout_2tan_yen", "win_combo_2tan")
    )


REST_BUCKETS = ("0", "1-3", "4-7", "8-14", "15-30", "31+")


def rest_day_profile(starts_with_previous: DataFrame, races: DataFrame) -> DataFrame:
    """Starts, wins and win rate by days of rest (a first start counts as 30)."""
    d = F.col("days_since_last")
    bucket = (
        F.when(d <= 0, "0").when(d <= 3, "1-3").when(d <= 7, "4-7").when(d <= 14, "8-14").when(d <= 30, "15-30").otherwise("31+")
    )
    r = _has_result(races).select("race_id")
    return (
        starts_with_previous.join(r, "race_id", "left_semi")
        .groupBy(bucket.alias("rest_bucket"))
        .agg(F.count(F.lit(1)).alias("starts"), F.count(F.when(C.rank_place("rank") == 1, 1)).alias("wins"))
        .withColumn("win_rate", F.col("wins") / F.col("starts"))
    )


def status_mark_counts(riders: DataFrame) -> DataFrame:
    """Per rider name with any status mark: counts of 失, 欠, 落, 故 and all starts."""
    marks = {"n_shi": "失", "n_ketsu": "欠", "n_raku": "落", "n_ko": "故"}
    out = riders.groupBy("name").agg(
        *[F.count(F.when(F.col("rank") == m, 1)).alias(k) for k, m in marks.items()],
        F.count(F.lit(1)).alias("starts"),
    )
    return out.filter(sum((F.col(k) for k in marks), F.lit(0)) > 0)


LAG_BUCKETS = ("0-1", "2-7", "8-30", "31+")


def late_ingest_report(race_log: DataFrame) -> DataFrame:
    """Data-arrival audit per lag bucket: rows, races, corrected races and replayed rows.

    lag_days is from race_date to the UTC date of ingested_at. A race is
    corrected when it has more than one distinct ingest_seq; replayed counts
    rows that exactly repeat an earlier row.
    """
    cols = race_log.columns
    # The UTC calendar date of the ingest, whatever the session time zone.
    utc_date = F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / F.lit(86400)).cast("int"))
    lag = F.datediff(utc_date, F.col("race_date"))
    bucket = F.when(lag <= 1, "0-1").when(lag <= 7, "2-7").when(lag <= 30, "8-30").otherwise("31+")
    copies = race_log.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    corrected = race_log.groupBy("race_id").agg((F.countDistinct("ingest_seq") > 1).alias("_corrected"))
    rows = copies.withColumn("lag_bucket", bucket).join(corrected, "race_id", "left")
    per_race = rows.groupBy("lag_bucket", "race_id").agg(
        F.sum("_n").alias("_rows"), F.sum(F.col("_n") - 1).alias("_replayed"), F.max("_corrected").alias("_corrected")
    )
    return per_race.groupBy("lag_bucket").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("races"),
        F.count(F.when(F.col("_corrected"), 1)).alias("corrected"),
        F.sum("_replayed").cast("long").alias("replayed"),
    )


def page_fetch_health(web_pages: DataFrame) -> DataFrame:
    """Crawl health per race day and page kind: fetches, errors, urls, refetched urls, empty bodies."""
    per_url = web_pages.groupBy("race_date", "kind", "url").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("status") != 200, 1)).alias("_err"),
        F.count(F.when(F.col("html") == "", 1)).alias("_empty"),
    )
    return per_url.groupBy("race_date", "kind").agg(
        F.sum("_n").cast("long").alias("fetches"),
        F.sum("_err").cast("long").alias("errors"),
        F.count(F.lit(1)).alias("urls"),
        F.count(F.when(F.col("_n") > 1, 1)).alias("refetched"),
        F.sum("_empty").cast("long").alias("empty_bodies"),
    )


def approx_payout_quantiles(races: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of exacta payouts per segment.

    ``percentile_approx`` keeps a mergeable sketch per partition; its rank
    error is at most 1/accuracy of the group's size.
    """
    q = F.percentile_approx("payout_2tan_yen", [0.5, 0.9], accuracy)
    return (
        _has_result(races)
        .groupBy("segment")
        .agg(F.count(F.lit(1)).alias("races"), q.alias("_q"))
        .select("segment", "races", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90"))
    )


def approx_distinct_riders(riders: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate number of distinct rider names per venue and year (HyperLogLog++)."""
    return riders.groupBy("place_code", C.year_of("race_date").alias("year")).agg(
        F.approx_count_distinct("name", rsd).alias("riders")
    )


def wind_band(wind) -> F.Column:
    """Observed wind in bands: below 2 m/s, below 4 m/s, 4 m/s and above; null is 'unknown'."""
    w = F.col(wind) if isinstance(wind, str) else wind
    return F.when(w.isNull(), F.lit("unknown")).when(w < 2, F.lit("0-2")).when(w < 4, F.lit("2-4")).otherwise(F.lit("4+"))


def leader_win_rate_by_weather(riders_with_lines: DataFrame, races: DataFrame) -> DataFrame:
    """Starts, wins and win rate of line leaders and other riders by observed weather and wind band.

    Races with a result only; weather is the observed text of the result page
    ('' when none was reported).
    """
    place = C.rank_place("rank")
    r = _has_result(races).select("race_id", F.col("weather").alias("_w"), wind_band("wind_speed").alias("wind_band"))
    return (
        riders_with_lines.join(r, "race_id")
        .groupBy(F.col("_w").alias("weather"), "wind_band", "is_leader")
        .agg(F.count(F.lit(1)).alias("starts"), F.count(F.when(place == 1, 1)).alias("wins"))
        .withColumn("win_rate", F.col("wins") / F.col("starts"))
    )


def rider_pair_history(riders_with_lines: DataFrame, races: DataFrame) -> DataFrame:
    """Per pair of names and year: races in one predicted line, and how often the two finished first and second.

    Races with a result only; namesakes merge, and the lower name comes first.
    """
    pairs = unordered_pairs(riders_with_lines, ["name", "line_group", "rank"]).filter(
        (F.col("line_group_a") == F.col("line_group_b")) & (F.col("line_group_a") != C.NO_LINE)
    )
    ranks = F.array_sort(F.array("rank_a", "rank_b"))
    return (
        pairs.join(_has_result(races).select("race_id", "race_date"), "race_id")
        .groupBy(
            F.least("name_a", "name_b").alias("name_a"), F.greatest("name_a", "name_b").alias("name_b"),
            C.year_of("race_date").alias("year"),
        )
        .agg(F.count(F.lit(1)).alias("races"), F.count(F.when(ranks == F.array(F.lit("1"), F.lit("2")), 1)).alias("one_two"))
        .withColumn("one_two_rate", F.col("one_two") / F.col("races"))
    )
