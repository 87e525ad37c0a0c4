"""Rider-level features: rider history windows, formations, within-race statistics, codes.

Rider history is keyed by name, and one name can hold a large share of all
starts (namesakes merge). The previous-start lookup is therefore computed in
two bounded steps: a window inside each (name, day), whose size is limited by
the races of one day, and a window over one summary row per (name, day),
whose size is limited by the number of race days. No task ever holds all
starts of a name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from banklap.functions import columns as C

SERIES_MAX_GAP_DAYS = 3


def previous_start(
    riders: DataFrame, rider_key: str = "name", history: DataFrame | None = None, mask_same_day: bool = False,
    name_start: bool = False,
) -> DataFrame:
    """Add the same rider's previous start: prev_date, prev_place_code, prev_rank, days_since_last.

    Starts of a rider are ordered by race_date, car_num, race_id. A first start
    gets null date and venue, prev_rank 99 and 30 days. Ranks are coded 1-9,
    0 for no result, 99 otherwise.

    Plan: the riders are shuffled once, by (rider, day), for the window inside
    each day. The last start of each rider-day comes from an aggregate with
    map-side combine, and the previous day's last start from a window over
    those summary rows (one per rider and day), which is then joined back.

    ``history`` (default: ``riders``) holds the starts whose earlier days are
    looked up. Passing all starts as ``history`` and only some days' starts as
    ``riders`` (every start of those days) scores just those days: the wide
    rows of the other days are never shuffled, only five narrow columns of
    them are summarised per rider and day.

    With ``mask_same_day`` the rank of an earlier start of the same day is 0,
    no result yet, as it is when a card is scored before the day's racing.
    ``name_start`` adds prev_start, the race_id and car_num of that start.
    """
    start = [F.struct("race_id", "car_num").alias("s")] if name_start else []
    info = F.struct(
        F.col("race_date").alias("d"), F.col("place_code").alias("p"), F.col("_rank_code").alias("r"), *start
    )
    day = Window.partitionBy(rider_key, "race_date").orderBy("car_num", "race_id")
    in_day = riders.withColumn("_rank_code", C.rank_code("rank")).withColumn("_prev_in_day", F.lag(info).over(day))
    source = (riders if history is None else history).select(
        rider_key, "race_date", "place_code", "car_num", "race_id", C.rank_code("rank").alias("_rank_code")
    )
    days = source.groupBy(F.col(rider_key).alias("_k"), F.col("race_date").alias("_d")).agg(
        F.max_by(info, F.struct("car_num", "race_id")).alias("_day_last")
    )
    prev_day = days.select(
        "_k", "_d", F.lag("_day_last").over(Window.partitionBy("_k").orderBy("_d")).alias("_prev_day")
    )
    # Plain equality keeps the join keys equal to the window's partitioning
    # keys, so at scale only the small summary side is shuffled for the join.
    joined = in_day.join(prev_day, (F.col(rider_key) == F.col("_k")) & (F.col("race_date") == F.col("_d")), "left")
    prev = F.coalesce(F.col("_prev_in_day"), F.col("_prev_day"))
    rank = F.col("_prev.r")
    if mask_same_day:
        rank = F.when(F.col("_prev_in_day").isNotNull(), F.lit(0)).otherwise(rank)
    return joined.withColumn("_prev", prev).withColumns(
        {
            "prev_date": F.col("_prev.d"),
            "prev_place_code": F.col("_prev.p"),
            "prev_rank": F.coalesce(rank, F.lit(C.NO_RANK)).cast("int"),
            "days_since_last": F.coalesce(
                F.datediff("race_date", F.col("_prev.d")), F.lit(C.FIRST_START_DAYS)
            ).cast("int"),
            **({"prev_start": F.col("_prev.s")} if name_start else {}),
        }
    ).drop("_rank_code", "_prev_in_day", "_k", "_d", "_prev_day", "_prev")


def namesake_audit(riders: DataFrame) -> DataFrame:
    """Names that hide several people or spellings, with the starts whose previous start is somebody else's.

    A person is a name without white space plus the term (``grad``). One row
    per such name with more than one term or more than one stored spelling.
    ``wrong_links`` counts the starts for which the lookup by stored name finds
    another start than the lookup by person.
    """
    clean = F.regexp_replace("name", r"(?U)\s+", "")
    people = riders.select(
        "race_id", "race_date", "place_code", "car_num", "rank", "name", "grad", clean.alias("clean_name"),
        F.struct(clean.alias("name"), "grad").alias("person"),
    )
    by_name = previous_start(people, "name", name_start=True).withColumnRenamed("prev_start", "_named")
    by_name = by_name.drop("prev_date", "prev_place_code", "prev_rank", "days_since_last")
    both = previous_start(by_name, "person", name_start=True)
    return (
        both.groupBy("clean_name")
        .agg(
            F.countDistinct("grad").alias("riders"), F.countDistinct("name").alias("spellings"), F.count(F.lit(1)).alias("starts"),
            F.count(F.when(~F.col("_named").eqNullSafe(F.col("prev_start")), 1)).alias("wrong_links"),
        )
        .filter((F.col("riders") > 1) | (F.col("spellings") > 1))
    )


def series_form(with_previous: DataFrame, mask_same_day: bool = False) -> DataFrame:
    """Add series_prev_rank: the previous start's rank when it was at the same venue
    at most three days earlier, else 99.

    With ``mask_same_day`` a same-series start on the same day gives 0, as it
    would when a card is scored before the day's racing.
    """
    same = (
        F.col("prev_date").isNotNull()
        & (F.col("prev_place_code") == F.col("place_code"))
        & (F.col("days_since_last") <= SERIES_MAX_GAP_DAYS)
    )
    rank = F.col("prev_rank")
    if mask_same_day:
        rank = F.when(F.col("days_since_last") == 0, F.lit(0)).otherwise(rank)
    return with_previous.withColumn(
        "series_prev_rank", F.when(F.coalesce(same, F.lit(False)), rank).otherwise(F.lit(C.NO_RANK)).cast("int")
    )


def score_zscore(riders: DataFrame) -> DataFrame:
    """Add score_z: score standardised within the race by the population deviation.

    A null score counts as 0.0. Equal scores (or a single rider) give exactly 0.
    A race has at most nine riders, so the window partitions stay small.
    """
    s = F.coalesce(F.col("score").cast("double"), F.lit(0.0))
    w = Window.partitionBy("race_id")
    mean, sd = F.avg(s).over(w), F.stddev_pop(s).over(w)
    lo, hi = F.min(s).over(w), F.max(s).over(w)
    return riders.withColumn("score_z", F.when(hi == lo, F.lit(0.0)).otherwise((s - mean) / sd))


def formation_mentions(line_prediction) -> "F.Column":
    """Cars named by a formation text, as an array of (car, group, pos) in text order.

    '←' and whitespace are removed and the text is split on '|'. Groups are
    numbered from 1 (an empty group still counts) and each digit is one car,
    numbered from 1 within its group. A '0' uses a position but names no car.
    """
    text = F.regexp_replace(C.col_or(line_prediction), r"(?U)[←\s]", "")
    groups = F.split(text, r"\|")
    nested = F.transform(
        groups,
        lambda g, gi: F.transform(
            F.regexp_extract_all(g, F.lit("([0-9])"), 1),
            lambda d, pi: F.struct(d.cast("int").alias("car"), (gi + 1).alias("grp"), (pi + 1).alias("pos")),
        ),
    )
    return F.filter(F.flatten(nested), lambda m: m["car"] != 0)


def explode_formations(riders_with_formation: DataFrame) -> DataFrame:
    """Add line_group, line_pos and is_leader from the race's ``line_prediction``.

    A car's last mention wins; cars not mentioned get 99, 99, 0. Evaluated per
    row with array functions, so it needs no shuffle of its own.
    """
    mine = F.filter(formation_mentions("line_prediction"), lambda m: m["car"] == F.col("car_num"))
    last = F.try_element_at(mine, F.lit(-1))
    return riders_with_formation.withColumn("_m", last).withColumns(
        {
            "line_group": F.coalesce(F.col("_m.grp"), F.lit(C.NO_LINE)).cast("int"),
            "line_pos": F.coalesce(F.col("_m.pos"), F.lit(C.NO_LINE)).cast("int"),
            "is_leader": F.when(F.col("_m.pos") == 1, F.lit(1)).otherwise(F.lit(0)),
        }
    ).drop("_m")


def line_strength(riders: DataFrame) -> DataFrame:
    """Add line_score_mean: mean score of the rider's line; riders outside a line keep their score."""
    s = F.coalesce(F.col("score").cast("double"), F.lit(0.0))
    w = Window.partitionBy("race_id", "line_group")
    return riders.withColumn(
        "line_score_mean", F.when(F.col("line_group") == C.NO_LINE, s).otherwise(F.avg(s).over(w))
    )


def mean_recent_time(riders: DataFrame) -> DataFrame:
    """Add avg_3furlong: mean of the decimals listed in prev_results, 11.8 when none."""
    times = F.transform(
        F.regexp_extract_all(F.coalesce(F.col("prev_results"), F.lit("")), F.lit(r"([0-9]+\.[0-9]+)"), 1),
        lambda t: t.cast("double"),
    )
    total = F.aggregate(times, F.lit(0.0), lambda acc, t: acc + t)
    return riders.withColumn(
        "avg_3furlong", F.when(F.size(times) > 0, total / F.size(times)).otherwise(F.lit(C.DEFAULT_RECENT_TIME))
    )


def rider_interactions(riders_with_race: DataFrame) -> DataFrame:
    """Add car_count, is_9car_race, bank_nige_cross and is_home.

    Expects ``bank_length`` and the venue ``prefecture`` on each row (see
    :func:`banklap.operators.races.enrich_races`).
    """
    w = Window.partitionBy("race_id")
    return riders_with_race.withColumn("car_count", F.count(F.lit(1)).over(w).cast("int")).withColumns(
        {
            "is_9car_race": F.when(F.col("car_count") == 9, F.lit(1)).otherwise(F.lit(0)),
            "bank_nige_cross": (F.col("bank_length").cast("long") * F.col("kimari_nige").cast("long")),
            "is_home": F.when(F.col("area") == F.col("prefecture"), F.lit(1)).otherwise(F.lit(0)),
        }
    )


CATEGORY_COLUMNS = ("class", "leg", "area")


def fit_category_dictionary(riders: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """Per slot and column, the distinct non-empty values coded 0, 1, ... in code-point order.

    Returns (car_num, column, value, code). The dictionary holds one row per
    distinct value, so it stays small whatever the number of starts.
    """
    stacked = riders.select(
        "car_num",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])).alias("kv"),
    ).select("car_num", "kv.column", "kv.value")
    distinct = stacked.filter(F.col("value").isNotNull() & (F.col("value") != "")).distinct()
    w = Window.partitionBy("car_num", "column").orderBy("value")
    return distinct.withColumn("code", (F.dense_rank().over(w) - 1).cast("int"))


def encode_categories(riders: DataFrame, columns=CATEGORY_COLUMNS, dictionary: DataFrame | None = None):
    """Add ``{column}_code`` for each column from per-slot dictionaries; null or empty is -1.

    Returns (encoded, dictionary); pass the dictionary back to encode later
    days with the same codes.
    """
    if dictionary is None:
        dictionary = fit_category_dictionary(riders, columns)
    out = riders
    for c in columns:
        d = dictionary.filter(F.col("column") == c).select(
            F.col("car_num").alias("_dc"), F.col("value").alias("_dv"), F.col("code").alias(f"{c}_code")
        )
        out = out.join(d, (F.col("car_num") == F.col("_dc")) & (F.col(c).cast("string") == F.col("_dv")), "left")
        out = out.withColumn(f"{c}_code", F.coalesce(F.col(f"{c}_code"), F.lit(-1))).drop("_dc", "_dv")
    return out, dictionary
