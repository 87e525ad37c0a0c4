"""Ticket candidates, probabilities, expected value and rule selection.

A race with n riders yields n(n-1) ordered exacta pairs and, for women's
races, n(n-1)/2 quinella pairs. Pairs are built with a self-join on race_id:
a race has at most nine riders, so the join fan-out is bounded (at most 72
pairs per race) and the riders are shuffled by race_id once for both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from banklap.functions import columns as C
from banklap.functions.joins import bounded_broadcast

# Coefficients of the closed-form stand-in odds model used when no trained
# regressor is supplied: log-odds = ln(1 + (a + b * |score gap|) / probability).
STANDIN_ODDS_INTERCEPT = 0.753719
STANDIN_ODDS_SLOPE = 0.071347


def eligible_races(races: DataFrame, riders: DataFrame | None = None, from_date=None) -> DataFrame:
    """Races that can be scored: on or after ``from_date``, stable weather,
    at least two riders and a modelled segment. Adds family and car_count.

    ``races`` carries segment and is_weather_stable. When ``riders`` (the
    current riders) is given, car_count is counted from it; otherwise
    ``races`` must already carry car_count. ``from_date=None`` keeps every date.
    """
    out = races
    if riders is not None:
        counts = riders.groupBy("race_id").agg(F.count(F.lit(1)).cast("int").alias("car_count"))
        out = races.drop("car_count").join(counts, "race_id", "left").withColumn(
            "car_count", F.coalesce(F.col("car_count"), F.lit(0))
        )
    cond = (
        F.coalesce(F.col("is_weather_stable"), F.lit(True))
        & (F.col("car_count") >= 2)
        & F.col("segment").isin(*C.MODELLED_SEGMENTS)
    )
    if from_date is not None:
        cond = cond & (F.col("race_date") >= F.lit(from_date).cast("date"))
    return out.filter(cond).withColumn("family", C.family("segment"))


def standin_placing(riders: DataFrame) -> DataFrame:
    """Closed-form stand-in placing probabilities per rider, used when no model is supplied.

    p_first = score / sum of the race's scores (null score as 0; 1/n when the
    sum is 0); p_second = (1 - p_first) / (n - 1).
    """
    s = F.coalesce(F.col("score").cast("double"), F.lit(0.0))
    w = Window.partitionBy("race_id")
    n, total = F.count(F.lit(1)).over(w), F.sum(s).over(w)
    p_first = F.when(total == 0, F.try_divide(F.lit(1.0), n)).otherwise(F.try_divide(s, total))
    return riders.withColumn("p_first", p_first).withColumn(
        "p_second", F.try_divide(F.lit(1.0) - F.col("p_first"), (n - 1).cast("double"))
    )


def _pair(riders: DataFrame, cols: list[str], wanted) -> DataFrame:
    """Pairs of riders within a race whose car numbers are ``wanted``.

    The riders of a race, one per car, are gathered once and paired in place:
    one shuffle by race and no self-join.
    """
    races = riders.groupBy("race_id").agg(F.collect_list(F.struct(*cols)).alias("_riders"))
    pairs = F.flatten(F.transform("_riders", lambda a: F.transform(
        F.filter("_riders", lambda b: wanted(a["car_num"], b["car_num"])), lambda b: F.struct(a.alias("a"), b.alias("b"))
    )))
    sides = [F.col(f"_pair.{side}.{c}").alias(f"{c}_{side}") for side in "ab" for c in cols]
    return races.select("race_id", F.explode(pairs).alias("_pair")).select("race_id", *sides)


def ordered_pairs(riders: DataFrame, cols=("car_num",)) -> DataFrame:
    """Every ordered pair of different riders of a race; columns get suffixes _a and _b."""
    cols = list(dict.fromkeys(["car_num", *cols]))
    return _pair(riders, cols, lambda x, y: x != y).withColumnsRenamed({"car_num_a": "car_a", "car_num_b": "car_b"})


def unordered_pairs(riders: DataFrame, cols=("car_num",)) -> DataFrame:
    """Every pair of different riders with the lower car first; is_2f = 1."""
    cols = list(dict.fromkeys(["car_num", *cols]))
    return (
        _pair(riders, cols, lambda x, y: x < y)
        .withColumnsRenamed({"car_num_a": "car_a", "car_num_b": "car_b"})
        .withColumn("is_2f", F.lit(1))
    )


def harville_exacta(p_a: Column, p_b: Column) -> Column:
    """Harville's exacta probability p_a * p_b / (1 - p_a); 0 when p_a >= 1. Not normalised."""
    return F.when(p_a >= 1, F.lit(0.0)).otherwise(F.try_divide(p_a * p_b, F.lit(1.0) - p_a))


def v13_candidates(riders_scored: DataFrame) -> DataFrame:
    """Exacta candidates of V13 races from per-rider win probabilities (``p_first``)."""
    pairs = ordered_pairs(riders_scored, ["p_first", "score"])
    return pairs.select(
        "race_id", F.lit("2T").alias("bet_type"), "car_a", "car_b",
        harville_exacta(F.col("p_first_a"), F.col("p_first_b")).alias("probability"),
        "score_a", "score_b",
    )


def v15_candidates(riders_scored: DataFrame) -> DataFrame:
    """Exacta and quinella candidates of V15 races from first- and second-place probabilities."""
    cols = ["p_first", "p_second", "score"]
    exacta = ordered_pairs(riders_scored, cols).select(
        "race_id", F.lit("2T").alias("bet_type"), "car_a", "car_b",
        F.least(F.lit(1.0), F.col("p_first_a") * F.col("p_second_b")).alias("probability"),
        "score_a", "score_b",
    )
    quinella = unordered_pairs(riders_scored, cols).select(
        "race_id", F.lit("2F").alias("bet_type"), "car_a", "car_b",
        F.least(
            F.lit(1.0), F.col("p_first_a") * F.col("p_second_b") + F.col("p_first_b") * F.col("p_second_a")
        ).alias("probability"),
        "score_a", "score_b",
    )
    return exacta.unionByName(quinella)


def standin_log_odds(probability: Column, score_a: Column, score_b: Column) -> Column:
    gap = F.abs(F.coalesce(score_a, F.lit(0.0)) - F.coalesce(score_b, F.lit(0.0)))
    return F.log(F.lit(1.0) + F.try_divide(F.lit(STANDIN_ODDS_INTERCEPT) + F.lit(STANDIN_ODDS_SLOPE) * gap, probability))


def priced(candidates: DataFrame, log_odds: Column) -> DataFrame:
    """Add pred_odds = exp(log_odds) - 1, ev = probability * pred_odds, and ``reason`` where there is no price.

    ``reason`` is 'no_probability' for a null or zero probability, else
    'not_finite' when any of the values is not a finite number. Each candidate
    is judged alone.
    """
    p = F.col("probability")
    finite = lambda name: F.coalesce(~F.isnan(name) & (F.abs(name) < F.lit(float("inf"))), F.lit(False))
    values = candidates.withColumn("_lo", log_odds).withColumn("pred_odds", F.exp("_lo") - F.lit(1.0)).withColumn(
        "ev", p * F.col("pred_odds")
    )
    reason = F.when(p.isNull() | (p == 0), "no_probability").when(
        ~(finite("probability") & finite("_lo") & finite("pred_odds") & finite("ev")), "not_finite"
    )
    return values.withColumn("reason", reason).drop("_lo")


def with_price(priced_pairs: DataFrame) -> DataFrame:
    """The candidates that have a price.

    Spark orders NaN above every number, so a failed prediction must never
    reach the rule thresholds.
    """
    return priced_pairs.filter(F.col("reason").isNull()).drop("reason")


def expected_value(candidates: DataFrame, log_odds: Column) -> DataFrame:
    """Candidates with pred_odds and ev; those without a price are left out (see :func:`priced`)."""
    return with_price(priced(candidates, log_odds))


def select_tickets(candidates: DataFrame, rules: DataFrame) -> DataFrame:
    """Band join of candidates to rules: same segment and bet type,
    odds_min <= pred_odds <= odds_max and ev >= ev_min, on unrounded values.

    One row per candidate and matching rule. The rule table is tiny and is
    broadcast after a row-count check, so the equi-keys plus range residual run
    as a broadcast hash join; a shuffle keyed by segment would send every
    candidate of a segment to one task.
    """
    r = bounded_broadcast(rules).select(
        F.col("rule_id").cast("int").alias("rule_id"), F.col("segment").alias("_rs"), F.col("bet_type").alias("_rb"),
        "odds_min", "odds_max", "ev_min", F.col("stake").cast("long").alias("stake"),
    )
    cond = (
        (F.col("segment") == F.col("_rs"))
        & (F.col("bet_type") == F.col("_rb"))
        & (F.col("pred_odds") >= F.col("odds_min"))
        & (F.col("pred_odds") <= F.col("odds_max"))
        & (F.col("ev") >= F.col("ev_min"))
    )
    return candidates.join(r, cond, "inner").drop("_rs", "_rb", "odds_min", "odds_max", "ev_min")


def ticket_export_format(tickets: DataFrame) -> DataFrame:
    """Add the ledger's display columns: combo, date_text, bet_label, prob_text, odds_text, ev_text."""
    return tickets.withColumns(
        {
            "combo": C.combo_text("bet_type", "car_a", "car_b"),
            "date_text": F.date_format("race_date", "yyyy/MM/dd"),
            "bet_label": F.when(F.col("bet_type") == "2F", F.lit("2複")).otherwise(F.lit("2単")),
            "prob_text": F.concat(F.format_string("%.1f", F.round(F.col("probability") * 100, 1)), F.lit("%")),
            "odds_text": F.format_string("%.1f", F.round("pred_odds", 1)),
            "ev_text": F.format_string("%.2f", F.round("ev", 2)),
        }
    )
