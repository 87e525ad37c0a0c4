"""The feature table: history and new cards united, weather gated, rider windows,
formations, interactions, category codes and within-race statistics.

Plan shape, chosen for scale:

1. The raw race and rider logs of history and of the new cards are united
   and reduced to the newest ingest per race (one window over race_id).
2. Current riders are hash-partitioned by race_id once; every per-race
   window (car count, z-score, line strength) and the join with the
   race-level columns reuse that partitioning.
3. The rider-history windows (previous start, series form) shuffle by rider
   name in two bounded steps (see :mod:`banklap.operators.riders`).
4. Category dictionaries are fitted on every current rider before the date
   cut, so codes do not depend on which days are scored, and joined by
   broadcast: their size is bounded by the distinct values per slot.
5. With scoring dates, only the races and riders of those days get race
   and per-race features; earlier days are read only as a narrow per-rider,
   per-day summary for the previous-start lookup, so a daily run does not
   shuffle the wide rows of the whole history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banklap.functions import columns as C
from banklap.functions.joins import bounded_broadcast
from banklap.operators import history as H
from banklap.operators import races as R
from banklap.operators import riders as RD
from banklap.operators import weather as W
from banklap.operators.schema import conform_schema
from banklap.session import materialize

RACE_FEATURES = [
    "race_id", "race_date", "place_code", "place_name", "race_num", "start_time", "round", "race_type", "segment",
    "bank_length", "straight_length", "prefecture", "distance", "has_forecast", "is_weather_stable",
    "wind_speed", "weather_code", "line_prediction",
]
RIDER_FEATURES = [
    "car_num", "name", "area", "age", "class", "leg", "gear", "score", "s", "b", "win", "ren2", "ren3",
    "kimari_nige", "kimari_makuri", "kimari_sashi", "kimari_mark", "rank", "prev_results",
]
DERIVED_FEATURES = [
    "car_count", "is_9car_race", "bank_nige_cross", "is_home", "prev_date", "prev_place_code", "prev_rank",
    "days_since_last", "series_prev_rank", "line_group", "line_pos", "is_leader", "line_score_mean",
    "avg_3furlong", "score_z", "class_code", "leg_code", "area_code",
]


@dataclass
class Features:
    """The feature table (one row per current rider), the category dictionary used, and all races, also those without riders."""

    riders: DataFrame
    dictionary: DataFrame
    races: DataFrame


def unite_logs(race_log: DataFrame, rider_entries: DataFrame, cards: tuple[DataFrame, DataFrame] | None):
    """Stored logs plus newly ingested cards, the cards aligned to the stored schemas
    (missing columns null, extra columns dropped, stored types and order)."""
    if cards is None:
        return race_log, rider_entries
    card_races, card_riders = cards
    races = race_log.unionByName(conform_schema(card_races, race_log.schema))
    riders = rider_entries.unionByName(conform_schema(card_riders, rider_entries.schema))
    return races, riders


def race_features(races: DataFrame, forecasts: DataFrame, venues: DataFrame, banks: DataFrame) -> DataFrame:
    """Current races with segment, venue lookups, imputed distance and the weather gate."""
    classified = R.classify_races(races)
    enriched = R.enrich_races(classified, venues, banks)
    return W.gate_weather(enriched, W.forecast_hourly(forecasts))


def build_features(
    race_log: DataFrame,
    rider_entries: DataFrame,
    forecasts: DataFrame,
    venues: DataFrame,
    banks: DataFrame,
    cards: tuple[DataFrame, DataFrame] | None = None,
    from_date=None,
    scoring_dates: DataFrame | None = None,
    dictionary: DataFrame | None = None,
    mask_same_day: bool = True,
    current: tuple[DataFrame, DataFrame] | None = None,
) -> Features:
    """Build the feature table and cut it to the scoring dates.

    ``cards`` are (races, riders) from page ingest, united with history;
    a card replaces a stored race of the same race_id when it is newer.
    ``from_date`` keeps races on or after a date; ``scoring_dates`` (a table
    with a ``race_date`` column) keeps races of those dates. ``dictionary``
    reuses category codes fitted earlier. ``mask_same_day`` hides the rank of
    a same-day earlier start, as a card scored before racing would see it.
    ``current`` gives (races, riders) already reduced to the newest ingest,
    such as stored history tables; the logs and cards are then not read.
    """
    if current is not None:
        races, riders = current
    else:
        race_rows, rider_rows = unite_logs(race_log, rider_entries, cards)
        races = materialize(H.current_races(race_rows))
        riders = materialize(H.current_riders(race_rows, rider_rows, races))

    # With scoring dates, race and per-race features are built for those days
    # only; other days enter only through the narrow previous-start summary.
    scored_races, scored_riders = races, riders
    if scoring_dates is not None:
        days = bounded_broadcast(scoring_dates.select("race_date").distinct())
        scored_races = races.join(days, "race_date", "left_semi")
        scored_riders = riders.join(days, "race_date", "left_semi")
    race_cols = race_features(scored_races, forecasts, venues, banks).select(*RACE_FEATURES)

    # Per-race windows while riders are partitioned by race_id.
    joined = scored_riders.select("race_id", "race_date", "place_code", *[c for c in RIDER_FEATURES]).join(
        race_cols.drop("race_date", "place_code"), "race_id"
    )
    per_race = RD.rider_interactions(joined)
    per_race = RD.line_strength(RD.explode_formations(per_race))
    per_race = RD.score_zscore(RD.mean_recent_time(per_race))

    # Rider history by name.
    history = riders if scoring_dates is not None else None
    with_prev = RD.series_form(RD.previous_start(per_race, history=history, mask_same_day=mask_same_day), mask_same_day=mask_same_day)

    if dictionary is None:
        dictionary = materialize(RD.fit_category_dictionary(riders))
    encoded, dictionary = RD.encode_categories(with_prev, dictionary=bounded_broadcast(dictionary))

    cut = encoded
    if from_date is not None:
        cut = cut.filter(F.col("race_date") >= F.lit(from_date).cast("date"))
    cols = [c for c in RACE_FEATURES if c != "race_id"] + [c for c in RIDER_FEATURES if c != "car_num"]
    out = cut.select("race_id", "car_num", *cols, *DERIVED_FEATURES).withColumn("family", C.family("segment"))
    if from_date is not None:
        race_cols = race_cols.filter(F.col("race_date") >= F.lit(from_date).cast("date"))
    return Features(materialize(out), dictionary, race_cols)
