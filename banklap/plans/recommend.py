"""Scoring and ticket selection for every race day in a feature table.

Flow: eligible races -> race matrix -> per-slot placing models -> ticket
candidates (ordered pairs, and quinella pairs for women's races) -> odds-model
inputs -> odds regressors -> expected value -> rule band join -> ledger rows,
verdicts, daily summary and messages.

Riders are scored once per race and then paired (a race has at most nine
riders, so at most 72 ordered pairs): the self-join on race_id has a bounded
fan-out. The scored riders and the candidate table are checkpointed: both
come out of Python stages, and selection, the summary and the verdicts all
read the candidates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banklap.functions import columns as C
from banklap.functions.joins import bounded_broadcast
from banklap.operators import reports as P
from banklap.operators import scoring as M
from banklap.operators import tickets as T
from banklap.plans import training as L
from banklap.session import materialize

PAIR_RIDER_COLUMNS = [
    "p_first", "p_second", "score", "avg_3furlong", "kimari_nige", "kimari_sashi", "is_leader", "line_group",
    "days_since_last", "series_prev_rank",
]
RACE_COLUMNS = [
    "race_id", "race_date", "place_name", "race_num", "start_time", "segment", "family", "car_count",
    "bank_length", "straight_length", "weather_code", "wind_speed",
]


@dataclass
class Recommendation:
    candidates: DataFrame
    tickets: DataFrame
    ledger: DataFrame
    verdicts: DataFrame
    summary: DataFrame
    messages: DataFrame


def eligible_feature_races(features: DataFrame, gate: bool = True) -> DataFrame:
    """Race-level rows of the feature table that can be scored (see eligible_races)."""
    races = features.groupBy("race_id").agg(
        *[F.first(c).alias(c) for c in RACE_COLUMNS if c not in ("race_id", "car_count", "family")],
        F.first("is_weather_stable").alias("is_weather_stable"),
        F.count(F.lit(1)).cast("int").alias("car_count"),
    )
    if not gate:
        races = races.withColumn("is_weather_stable", F.lit(True))
    return T.eligible_races(races)


def score_riders(features: DataFrame, eligible: DataFrame, slot_models: dict) -> DataFrame:
    """Per-rider placing probabilities of eligible races from the per-slot models."""
    needed = sorted({f for fam in slot_models.values() for outs in fam.values() for m in outs.values() for f in m.features})
    per_rider = M.slot_features(needed)
    riders = features.join(eligible.select("race_id"), "race_id", "left_semi")
    wide = M.wide_riders(riders, per_rider).join(eligible.select("race_id", "family"), "race_id")
    slot_cols = [f for f in needed if not f.endswith("_existence")]
    matrix = M.model_matrix(wide, slot_cols, keep=("race_id", "family", *[f"c{n}_existence" for n in M.SLOTS]))
    return M.score_entrants(matrix, slot_models)


def pair_features(riders_scored: DataFrame, races: DataFrame) -> DataFrame:
    """Ticket candidates with probability and the ordered odds-model inputs.

    V13 races give exacta pairs with Harville probabilities; V15 races give
    exacta and quinella pairs from first- and second-place probabilities.
    Inputs are null-filled with 0.0; is_same_line is 0 for V15.
    """
    fam = riders_scored.join(races.select("race_id", "family"), "race_id")
    v13 = T.ordered_pairs(fam.filter(F.col("family") == "V13"), PAIR_RIDER_COLUMNS).select(
        "*", F.lit("2T").alias("bet_type"), F.lit(0).alias("is_2F"),
        T.harville_exacta(F.col("p_first_a"), F.col("p_first_b")).alias("probability"),
    )
    v15_rows = fam.filter(F.col("family") == "V15")
    v15x = T.ordered_pairs(v15_rows, PAIR_RIDER_COLUMNS).select(
        "*", F.lit("2T").alias("bet_type"), F.lit(0).alias("is_2F"),
        F.least(F.lit(1.0), F.col("p_first_a") * F.col("p_second_b")).alias("probability"),
    )
    v15q = T.unordered_pairs(v15_rows, PAIR_RIDER_COLUMNS).drop("is_2f").select(
        "*", F.lit("2F").alias("bet_type"), F.lit(1).alias("is_2F"),
        F.least(
            F.lit(1.0), F.col("p_first_a") * F.col("p_second_b") + F.col("p_first_b") * F.col("p_second_a")
        ).alias("probability"),
    )
    pairs = v13.unionByName(v15x).unionByName(v15q)
    race_cols = races.select(*RACE_COLUMNS)
    pairs = pairs.join(race_cols, "race_id")

    def z(c):
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))

    is_v15 = F.col("family") == "V15"
    same_line = (F.col("line_group_a") == F.col("line_group_b")) & (F.col("line_group_a") != C.NO_LINE)
    inputs = {
        "Ticket_True_Prob": z("probability"),
        "is_2F": z("is_2F"),
        "c1_c_score": z("score_a"),
        "c2_c_score": z("score_b"),
        "score_diff_1_2": z("score_a") - z("score_b"),
        "c1_avg_3furlong": z("avg_3furlong_a"),
        "c2_avg_3furlong": z("avg_3furlong_b"),
        "c1_kimari_nige": z("kimari_nige_a"),
        "c2_kimari_sashi": z("kimari_sashi_b"),
        "c1_is_leader": z("is_leader_a"),
        "c2_is_leader": z("is_leader_b"),
        "is_same_line": F.when(~is_v15 & F.coalesce(same_line, F.lit(False)), F.lit(1.0)).otherwise(F.lit(0.0)),
        "c1_bank_length": z("bank_length"),
        "straight_length": z("straight_length"),
        "weather_code": F.coalesce(F.col("weather_code").cast("int"), F.lit(-1)),
        "wind_speed": z("wind_speed"),
        "c1_days_since_last": z("days_since_last_a"),
        "c2_days_since_last": z("days_since_last_b"),
        "c1_series_prev_rank": F.coalesce(F.col("series_prev_rank_a").cast("int"), F.lit(-1)),
        "c2_series_prev_rank": F.coalesce(F.col("series_prev_rank_b").cast("int"), F.lit(-1)),
    }
    passthrough = [c for c in RACE_COLUMNS if c != "race_id" and c not in inputs]
    return pairs.select(
        "race_id", "bet_type", "car_a", "car_b", "probability", *passthrough,
        *[v.alias(k) for k, v in inputs.items()],
        M.odds_route(F.col("segment"), F.col("car_count")).alias("route"),
    )


def rate_riders(features: DataFrame, eligible: DataFrame, models: str) -> DataFrame:
    """Per-rider placing probabilities of eligible races from the placing model stored under ``models``."""
    riders = L.rider_inputs(features.join(eligible.select("race_id"), "race_id", "left_semi"))
    return L.score_placing(riders, f"{models}/placing").select("race_id", "car_num", "p_first", "p_second")


def _rated_pairs(features: DataFrame, races: DataFrame, scored: DataFrame) -> DataFrame:
    riders = features.select("race_id", "car_num", *[c for c in PAIR_RIDER_COLUMNS if c not in ("p_first", "p_second")])
    return pair_features(riders.join(scored, ["race_id", "car_num"]), races)


def train_ticket_models(features: DataFrame, market_odds: DataFrame, models: str) -> None:
    """Store the models that :func:`recommend` prices tickets with in the new folder ``models``.

    ``features`` are feature-table rows of races to learn from, with the riders'
    ranks; ``market_odds`` has the odds of two-rider tickets (``race_id``,
    ``bet_type``, ``car_a``, ``car_b``, ``market_odds``) for some of them. The odds
    models learn from the chances that the placing model gives.
    """
    L.train_placing(L.rider_inputs(features), f"{models}/placing", L.RIDER_INPUTS, penalty=0.001)
    races = materialize(eligible_feature_races(features.join(market_odds, "race_id", "left_semi"), gate=False))
    pairs = _rated_pairs(features, races, rate_riders(features, races, models))
    known = pairs.join(market_odds, ["race_id", "bet_type", "car_a", "car_b"])
    L.train_odds(materialize(known.withColumn("label", F.log1p("market_odds"))), f"{models}/odds", M.V15_PAIR_FEATURES)


def price_pairs(pairs: DataFrame, models: str) -> DataFrame:
    """Ticket candidates with log_odds from the odds models stored under ``models``; odds are never below 0."""
    standin = T.standin_log_odds(F.col("probability"), F.col("c1_c_score"), F.col("c2_c_score"))
    return L.predict_log_odds(pairs, f"{models}/odds", standin).withColumn("log_odds", F.greatest("log_odds", F.lit(0.0)))


def expected_value(scored_pairs: DataFrame) -> DataFrame:
    """pred_odds = exp(log_odds) - 1 and ev = probability x pred_odds; non-finite rows dropped."""
    return T.expected_value(scored_pairs, F.col("log_odds"))


def to_ledger(tickets: DataFrame, logged_at=None) -> DataFrame:
    """Ledger rows of selected tickets, with empty settlement columns."""
    shaped = T.ticket_export_format(tickets)
    ts = F.current_timestamp() if logged_at is None else F.lit(logged_at).cast("timestamp")
    money = "decimal(18,2)"
    return shaped.select(
        "race_id", F.col("rule_id").cast("int"), "race_date", "start_time", "family", "place_name",
        F.col("race_num").cast("int"), "segment", "bet_type", "combo", "probability", "pred_odds", "ev",
        F.col("weather_code").cast("int"), F.col("wind_speed").cast("double"), F.col("stake").cast("long"),
        F.lit(None).cast(money).alias("actual_stake"), F.lit(None).cast(money).alias("confirmed_odds"),
        F.lit(None).cast("int").alias("is_hit"), F.lit(None).cast(money).alias("payout"),
        F.lit(None).cast(money).alias("net_profit"), ts.alias("logged_at"),
        "car_a", "car_b", "date_text", "bet_label", "prob_text", "odds_text", "ev_text",
    )


def recommend(
    features: DataFrame,
    rules: DataFrame,
    slot_models: dict | None = None,
    odds_models: dict | None = None,
    gate: bool = True,
    races: DataFrame | None = None,
    days: DataFrame | None = None,
    models: str | None = None,
) -> Recommendation:
    """Score, select and report tickets for every day in ``features``.

    ``races`` lists all races that get a verdict, also those without riders,
    and ``days`` (``race_date``) all days that get a message; both default to
    those in ``features``.

    ``models`` names a folder of models stored by :func:`train_ticket_models`;
    they score natively. Without it, ``slot_models`` and ``odds_models`` are
    used, and missing ones default to the closed-form stand-ins of
    :mod:`banklap.operators.scoring`.
    """
    slot_models = slot_models or M.standin_slot_models()
    odds_models = odds_models or M.standin_odds_models()
    all_races = races if races is not None else features.groupBy("race_id").agg(
        *[F.first(c).alias(c) for c in ("race_date", "place_name", "race_num", "segment", "is_weather_stable")]
    )
    days = (days if days is not None else all_races).select("race_date").distinct()
    races = materialize(eligible_feature_races(features, gate))
    scored = materialize(rate_riders(features, races, models) if models else score_riders(features, races, slot_models))
    pairs = _rated_pairs(features, races, scored)
    candidates = materialize(expected_value(price_pairs(pairs, models) if models else M.score_odds(pairs, odds_models)))
    tickets = T.select_tickets(candidates, bounded_broadcast(rules))
    ledger = to_ledger(tickets)

    riders_all = features.select("race_id", "car_num")
    verdicts = P.race_verdicts(all_races, riders_all, tickets)
    summary = P.daily_summary(races, candidates, tickets)
    messages = P.ticket_digest(days, T.ticket_export_format(tickets))
    return Recommendation(candidates, tickets, ledger, verdicts, summary, messages)
