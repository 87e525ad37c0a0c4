"""Job entry points: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding the stored tables as ``{name}.parquet``.
Jobs that also write tables put them in a new folder under the session's
``spark.checkpoint.dir`` and return a read of what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banklap.functions import columns as C
from banklap.operators import analytics as A
from banklap.operators import history as H
from banklap.operators import races as R
from banklap.operators import reports as P
from banklap.operators import riders as RD
from banklap.operators import settle as S
from banklap.operators import tickets as T
from banklap.operators import weather as W
from banklap.plans.views import RaceViews

DEFAULT_FROM_DATE = dt.date(2020, 1, 1)
DEFAULT_RUN_DATE = dt.date(2026, 6, 30)
DEFAULT_PENDING_RUN_DATE = dt.date(2026, 7, 3)
DEFAULT_CUTOFF = dt.date(2025, 1, 1)
V13_RULES = (1, 2, 3)


# --- history -----------------------------------------------------------------

def current_rider_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real rider starts of the newest ingest of each race, with a numeric rank (1-9, 0 no result, 99 otherwise)."""
    v = RaceViews.of(spark, tables_dir)
    return H.current_rider_entries(v.t.race_log, v.t.rider_entries)


def classify_races(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round, race type and segment of each current race, by ordered keyword rules on the title and start time."""
    return RaceViews.of(spark, tables_dir).races.select("race_id", "round", "race_type", "segment")


def enrich_races(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bank length, straight length, prefecture and imputed distance of each current race."""
    v = RaceViews.of(spark, tables_dir)
    return R.enrich_races(v.races, v.t.venues, v.t.banks).select(
        "race_id", "bank_length", "straight_length", "prefecture", "distance"
    )


def meeting_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meetings rebuilt from race codes: venue, meeting start, days raced and races held."""
    return R.meeting_calendar(RaceViews.of(spark, tables_dir).races)


def pending_dates(spark: SparkSession, tables_dir: str, run_date=DEFAULT_PENDING_RUN_DATE) -> DataFrame:
    """Race dates still to ingest: the day after the latest stored date through ``run_date``."""
    v = RaceViews.of(spark, tables_dir)
    return H.pending_dates(v.t.race_log.select("race_date"), run_date)


# --- weather -----------------------------------------------------------------

def forecast_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest forecast per venue and race day, one row per hour, winds in m/s, weather in four classes."""
    return RaceViews.of(spark, tables_dir).hourly


def gate_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast found, stability and the gated wind speed and weather code of each current race."""
    return RaceViews.of(spark, tables_dir).gated.select(
        "race_id", "has_forecast", "is_weather_stable", "wind_speed", "weather_code"
    )


def forecast_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Races with a forecast per venue and month, and the share whose two wind forecasts disagree."""
    return W.forecast_disagreement(RaceViews.of(spark, tables_dir).gated)


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of both wind forecasts against the wind observed at the races, per venue."""
    v = RaceViews.of(spark, tables_dir)
    return W.forecast_accuracy(v.races, v.hourly)


# --- rider features ------------------------------------------------------------

def previous_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each start's previous start of the same rider name: date, venue, rank and days since."""
    return RaceViews.of(spark, tables_dir).starts_with_previous.select(
        "race_id", "car_num", "name", "prev_date", "prev_place_code", "prev_rank", "days_since_last"
    )


def series_form(spark: SparkSession, tables_dir: str, mask_same_day: bool = False) -> DataFrame:
    """Rank of the previous start when it was in the same series (same venue, at most three days back), else 99."""
    v = RaceViews.of(spark, tables_dir)
    return RD.series_form(v.starts_with_previous, mask_same_day).select("race_id", "car_num", "series_prev_rank")


def rider_strength_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strength of every rider name by whom it beat over the whole history."""
    from banklap.operators.ratings import strength_ratings

    return strength_ratings(RaceViews.of(spark, tables_dir).riders)


def feature_drift(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Quantiles of every model input per month, and how far each month departs from all earlier ones.

    The monthly summaries are stored at ``path`` (default: a new folder).
    """
    from banklap.operators import drift as D
    from banklap.session import work_path

    v = RaceViews.of(spark, tables_dir)
    numbers = coerce_columns(spark, tables_dir)
    derived = ["avg_3furlong", "score_z", "line_score_mean", "days_since_last"]
    starts = RD.previous_start(RD.score_zscore(RD.mean_recent_time(RD.line_strength(v.riders_with_lines))))
    values = starts.select("race_id", "car_num", "race_date", *derived).join(numbers, ["race_id", "car_num"])
    features = [c for c, kind in numbers.dtypes if kind == "double"] + derived
    return D.monthly_drift(D.store_summaries(spark, D.month_summaries(values, features), path or work_path(spark, "drift")))


def form_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each start's previous start as it was known on the race day: no same-day, late or corrected results."""
    from banklap.operators.known_form import form_as_known as known

    v = RaceViews.of(spark, tables_dir)
    return known(v.t.race_log, v.t.rider_entries, v.riders)


def namesake_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rider names that hide several people or spellings, and their starts linked to the wrong previous start."""
    return RD.namesake_audit(RaceViews.of(spark, tables_dir).riders)


def rider_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A lasting person id for every start: namesakes apart, spellings of one rider together."""
    from banklap.operators.identities import rider_identities

    return rider_identities(RaceViews.of(spark, tables_dir).riders).select("race_id", "car_num", "person_id")


def score_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score standardised within each race by the population deviation; equal scores give 0."""
    return RD.score_zscore(RaceViews.of(spark, tables_dir).riders).select("race_id", "car_num", "score_z")


def explode_formations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line number, position in line and leader flag of each rider from the race's formation text."""
    return RaceViews.of(spark, tables_dir).riders_with_lines.select(
        "race_id", "car_num", "line_group", "line_pos", "is_leader"
    )


def line_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score of each rider's predicted line; riders outside a line keep their own score."""
    return RD.line_strength(RaceViews.of(spark, tables_dir).riders_with_lines).select(
        "race_id", "car_num", "line_score_mean"
    )


def mean_recent_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the recent times listed for each rider, 11.8 when none."""
    return RD.mean_recent_time(RaceViews.of(spark, tables_dir).riders).select("race_id", "car_num", "avg_3furlong")


def rider_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine-rider race flag, bank length times escape count, and home-prefecture flag per rider."""
    v = RaceViews.of(spark, tables_dir)
    enriched = R.enrich_races(v.races, v.t.venues, v.t.banks).select("race_id", "bank_length", "prefecture")
    return RD.rider_interactions(v.riders.join(enriched, "race_id")).select(
        "race_id", "car_num", "is_9car_race", "bank_nige_cross", "is_home"
    )


def encode_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class, leg and prefecture codes from per-slot dictionaries sorted by code point; -1 when missing."""
    encoded, _ = RD.encode_categories(RaceViews.of(spark, tables_dir).riders)
    return encoded.select("race_id", "car_num", "class_code", "leg_code", "area_code")


def coerce_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race and rider values as the numbers that models read, defaults filled in."""
    from banklap.operators.schema import model_numbers

    v = RaceViews.of(spark, tables_dir)
    return model_numbers(v.riders, v.races)


# --- analytics -----------------------------------------------------------------

def rider_career_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Starts, wins, top-two and top-three finishes and mean score per rider name and year."""
    return A.rider_career_stats(RaceViews.of(spark, tables_dir).riders)


def favourite_win_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the highest-scored rider wins, per segment and field size."""
    v = RaceViews.of(spark, tables_dir)
    return A.favourite_win_rate(v.races, v.riders)


def line_position_win_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Starts, wins and top-two finishes by predicted position in line (99 = no line)."""
    v = RaceViews.of(spark, tables_dir)
    return A.line_position_win_rate(v.riders_with_lines, v.races)


def leader_win_rate_by_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win rate of line leaders and other riders by observed weather and wind band."""
    v = RaceViews.of(spark, tables_dir)
    return A.leader_win_rate_by_weather(v.riders_with_lines, v.races)


def venue_payout_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Races with results and exacta and quinella payout profile per venue and year."""
    return A.venue_payout_stats(RaceViews.of(spark, tables_dir).races)


def top_payouts_per_venue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three highest exacta payouts of each venue and year."""
    return A.top_payouts_per_venue(RaceViews.of(spark, tables_dir).races)


def rest_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Starts, wins and win rate by days of rest since the previous start."""
    v = RaceViews.of(spark, tables_dir)
    return A.rest_day_profile(v.starts_with_previous, v.races)


def status_mark_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Falls, withdrawals, disqualifications and accidents per rider name, with all starts."""
    return A.status_mark_counts(RaceViews.of(spark, tables_dir).riders)


def late_ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late race rows arrived, and how many races were corrected or rows replayed, per lag bucket."""
    return A.late_ingest_report(RaceViews.of(spark, tables_dir).t.race_log)


def page_fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches, errors, distinct and refetched URLs and empty bodies per race day and page kind."""
    return A.page_fetch_health(RaceViews.of(spark, tables_dir).t.web_pages)


def rider_pair_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often two riders of one predicted line finish first and second, per pair of names and year."""
    v = RaceViews.of(spark, tables_dir)
    return A.rider_pair_history(v.riders_with_lines, v.races)


def approx_payout_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of exacta payouts per segment."""
    return A.approx_payout_quantiles(RaceViews.of(spark, tables_dir).races)


def approx_distinct_riders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct rider names per venue and year."""
    return A.approx_distinct_riders(RaceViews.of(spark, tables_dir).riders)


# --- tickets -----------------------------------------------------------------------

def eligible_races(spark: SparkSession, tables_dir: str, from_date=DEFAULT_FROM_DATE) -> DataFrame:
    """Races that can be scored: on or after ``from_date``, stable weather, two riders, a modelled segment."""
    return RaceViews.of(spark, tables_dir).eligible(True, from_date).select("race_id", "segment", "family", "car_count")


def ordered_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ordered pair of different riders of each eligible race."""
    v = RaceViews.of(spark, tables_dir)
    riders = v.riders.join(v.eligible(True, DEFAULT_FROM_DATE).select("race_id"), "race_id", "left_semi")
    return T.ordered_pairs(riders).select("race_id", "car_a", "car_b")


def unordered_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quinella pairs (lower car first) of each eligible women's race."""
    v = RaceViews.of(spark, tables_dir)
    p3 = v.eligible(True, DEFAULT_FROM_DATE).filter(F.col("segment") == "P3").select("race_id")
    return T.unordered_pairs(v.riders.join(p3, "race_id", "left_semi")).select("race_id", "car_a", "car_b", "is_2f")


def harville_exacta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harville exacta probability of each ordered pair of V13 races from the stand-in win probabilities."""
    v = RaceViews.of(spark, tables_dir)
    scored = v.scored_riders(v.eligible(True, DEFAULT_FROM_DATE))
    return T.v13_candidates(scored.filter(F.col("family") == "V13")).select("race_id", "car_a", "car_b", "probability")


def placing_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exacta and quinella probabilities of V15 pairs from stand-in first- and second-place probabilities."""
    v = RaceViews.of(spark, tables_dir)
    scored = v.scored_riders(v.eligible(True, DEFAULT_FROM_DATE))
    return T.v15_candidates(scored.filter(F.col("family") == "V15")).select(
        "race_id", "bet_type", "car_a", "car_b", "probability"
    )


def expected_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted odds and expected value of every candidate ticket (stand-in models)."""
    return RaceViews.of(spark, tables_dir).candidates(True, DEFAULT_FROM_DATE).select(
        "race_id", "bet_type", "car_a", "car_b", "probability", "pred_odds", "ev"
    )


def prediction_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate ticket that could not be priced, with the reason."""
    v = RaceViews.of(spark, tables_dir)
    return v.priced_pairs(v.eligible(True, DEFAULT_FROM_DATE)).filter(F.col("reason").isNotNull()).select(
        "race_id", "bet_type", "car_a", "car_b", "probability", "reason"
    )


def select_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates matching a rule by segment, bet type, odds band and minimum expected value."""
    return RaceViews.of(spark, tables_dir).tickets(True, DEFAULT_FROM_DATE).select(
        "race_id", "bet_type", "car_a", "car_b", "rule_id", "stake", "pred_odds", "ev"
    )


def ticket_export_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected tickets as ledger rows with combination text and display strings."""
    tickets = RaceViews.of(spark, tables_dir).tickets(True, DEFAULT_FROM_DATE)
    return T.ticket_export_format(tickets).select(
        "race_id", "rule_id", "combo", "date_text", "bet_label", "prob_text", "odds_text", "ev_text"
    )


def _backtest_tickets(v: RaceViews, families=("V13", "V15")) -> DataFrame:
    """Tickets of all current history with no weather gate, settled against current history."""
    tickets = v.tickets(gate=False, families=families).withColumn("combo", C.combo_text("bet_type", "car_a", "car_b"))
    return S.settle(tickets, v.races)


def exacta_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """V13 exacta tickets of rules 1-3 over all history without the weather gate, settled against history."""
    v = RaceViews.of(spark, tables_dir)
    settled = _backtest_tickets(v, ("V13",)).filter(F.col("rule_id").isin(*V13_RULES) & (F.col("bet_type") == "2T"))
    return settled.select("race_id", "car_a", "car_b", "rule_id", "stake", "is_hit", "payout")


def ev_band_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtested tickets of all history: hit rate and return per segment, bet type and EV band."""
    return P.ev_band_calibration(_backtest_tickets(RaceViews.of(spark, tables_dir)))


def backtest_rule_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets, hits, stake, return and ROI per rule and year over all history, settled."""
    return P.backtest_rule_returns(_backtest_tickets(RaceViews.of(spark, tables_dir)))


def rule_return_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rule's backtested return over all history, with an interval from redrawn race days."""
    from banklap.operators.intervals import return_intervals

    return return_intervals(_backtest_tickets(RaceViews.of(spark, tables_dir)))


def tuned_ticket_rules(spark: SparkSession, tables_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """The odds and expected-value band that gained most before ``cutoff``, per segment and bet type, and its later gain.

    Every priced candidate of a race with a result counts as a ticket of 100 yen.
    """
    from banklap.operators.tuning import best_bands

    v = RaceViews.of(spark, tables_dir)
    candidates = v.candidates(False, DEFAULT_FROM_DATE).withColumns({"combo": C.combo_text("bet_type", "car_a", "car_b"), "stake": F.lit(100)})
    settled = S.settle(candidates, v.races).filter(F.col("is_hit").isNotNull())
    return best_bands(settled.withColumn("gain", F.coalesce("net_profit", F.lit(-100)).cast("long")), cutoff)


def calibrated_chances(spark: SparkSession, tables_dir: str, cutoff=DEFAULT_CUTOFF, root: str | None = None) -> DataFrame:
    """Ticket chances from ``cutoff`` on, corrected by how often tickets of earlier races won.

    The curves and the squared errors before and after are stored under ``root`` (default: a new folder).
    """
    from banklap.operators import calibration as B
    from banklap.session import materialize, work_path

    v, root = RaceViews.of(spark, tables_dir), root or work_path(spark, "calibration")
    candidates = v.candidates(gate=False).withColumns({"combo": C.combo_text("bet_type", "car_a", "car_b"), "stake": F.lit(0)})
    tickets = materialize(S.settle(candidates, v.races).select(
        "race_id", "race_date", "segment", "bet_type", "car_a", "car_b", "probability", F.col("is_hit").alias("won")
    ))
    earlier = F.col("race_date") < F.lit(cutoff)
    B.fit_curves(tickets.filter(earlier & F.col("won").isNotNull())).write.parquet(f"{root}/curves")
    later = materialize(B.calibrate(tickets.filter(~earlier), spark.read.parquet(f"{root}/curves")))
    B.squared_errors(later).write.parquet(f"{root}/errors")
    return later.select("race_id", "bet_type", "car_a", "car_b", "probability", "calibrated")


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected tickets and the highest expected value over all candidates per race day."""
    v = RaceViews.of(spark, tables_dir)
    eligible = v.eligible(True, DEFAULT_FROM_DATE)
    cands = v.candidates(True, DEFAULT_FROM_DATE)
    return P.daily_summary(eligible, cands, T.select_tickets(cands, v.t.bet_rules))


def race_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One verdict per race: unstable weather, too few riders, buy with its tickets, or not met."""
    v = RaceViews.of(spark, tables_dir)
    return P.race_verdicts(v.gated, v.riders, v.tickets(True, DEFAULT_FROM_DATE)).select(
        "race_id", "category", "is_modelled", "tickets"
    )


def verdict_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts ordered by date, venue and race number, with the venue's race count that day."""
    v = RaceViews.of(spark, tables_dir)
    verdicts = P.race_verdicts(v.gated, v.riders, v.tickets(True, DEFAULT_FROM_DATE))
    return P.verdict_report(verdicts).select("race_date", "place_name", "race_num", "category", "venue_races")


def ticket_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One message text per race day: tickets grouped by venue and race, or a fixed no-ticket text."""
    v = RaceViews.of(spark, tables_dir)
    days = v.races.filter(F.col("race_date") >= F.lit(DEFAULT_FROM_DATE)).select("race_date").distinct()
    tickets = T.ticket_export_format(v.tickets(True, DEFAULT_FROM_DATE))
    return P.ticket_digest(days, tickets)


# --- ledger --------------------------------------------------------------------------

def settle_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settle the ledger against current history and write it back as a new table.

    The written ledger is settled again and written once more: settling is
    idempotent, so the second table equals the first; the second is returned.
    """
    from banklap.session import work_path
    from banklap.sources.ledger_io import write_settled_ledger

    v = RaceViews.of(spark, tables_dir)
    root = work_path(spark, "ledger-settled")
    once = write_settled_ledger(spark, S.settle_ledger(v.t.ledger, v.races), f"{root}/v1")
    twice = write_settled_ledger(spark, S.settle_ledger(once, v.races), f"{root}/v2")
    return twice.select(
        "race_id", "rule_id", "combo", "bet_type", "stake", "actual_stake", "confirmed_odds", "is_hit", "payout",
        "net_profit",
    )


def ledger_returns_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets, open tickets, hits, stake and profit of the settled ledger per rule and month."""
    v = RaceViews.of(spark, tables_dir)
    return P.ledger_returns_by_month(S.settle_ledger(v.t.ledger, v.races))


def rule_drawdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep each rule's balance in the settled ledger has fallen, and how long it went without a hit."""
    v = RaceViews.of(spark, tables_dir)
    return P.rule_drawdowns(S.settle_ledger(v.t.ledger, v.races))


def read_ledger_dates(
    spark: SparkSession, tables_dir: str, from_date=DEFAULT_FROM_DATE, to_date=DEFAULT_RUN_DATE
) -> DataFrame:
    """Ledger rows of a date range as stored, repeated rows kept."""
    from banklap.sources.ledger_io import ledger_between

    ledger = RaceViews.of(spark, tables_dir).t.ledger
    return ledger_between(ledger, from_date, to_date).select(
        "race_id", "rule_id", "race_date", "bet_type", "combo", "stake", "is_hit"
    )


# --- page extraction ---------------------------------------------------------------------

def _pages(spark: SparkSession, tables_dir: str, kinds=("index", "card", "result"), columns=None):
    """Usable archived pages of the given kinds, reduced once to the given columns (default: all)."""
    from banklap.plans.ingest import PageSet

    return PageSet.from_web_pages(RaceViews.of(spark, tables_dir).t.web_pages, kinds, columns)


def archived_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean page table (newest successful fetch per URL); failed fetches are written to a rejects table."""
    from banklap.operators.extract import archived_responses as scan
    from banklap.session import work_path

    pages, rejects = scan(RaceViews.of(spark, tables_dir).t.web_pages)
    rejects.write.parquet(work_path(spark, "page-rejects"))
    return pages


def discover_races(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race codes linked from index pages whose date from the code equals the page's date."""
    from banklap.operators.extract import discover_races as discover

    return discover(_pages(spark, tables_dir, ("index",)).index)


def refetch_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known races whose card or result page has to be fetched again."""
    from banklap.operators.extract import discover_races as discover
    from banklap.operators.extract import refetch_list as missing

    v = RaceViews.of(spark, tables_dir)
    pages = _pages(spark, tables_dir, columns=("hrefs", "title", "refunds"))
    return missing(discover(pages.index), pages.cards, pages.results, v.races, v.t.web_pages)


def extract_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, venue, venue code, race number, distance and start time of each race card."""
    from banklap.operators.extract import extract_headers as headers

    return headers(_pages(spark, tables_dir, ("card",), ("title", "text")).cards).drop("url", "race_date")


def extract_formations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted line formation of each race card as text such as '← 1 3 | 2 4'."""
    from banklap.operators.extract import extract_formations as formations

    return formations(_pages(spark, tables_dir, ("card",), ("formation",)).cards)


def extract_entrants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rider rows of each race card: car, name, prefecture, age, term and card statistics."""
    from banklap.operators.extract import extract_entrants as entrants

    return entrants(_pages(spark, tables_dir, ("card",), ("tables",)).cards)


def extract_recent_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent race times of each carded rider as text '(11.5) (12.0)'."""
    from banklap.operators.extract import extract_entrants as entrants
    from banklap.operators.extract import extract_recent_times as times

    cards = _pages(spark, tables_dir, ("card",), ("tables",)).cards
    return times(cards, entrants(cards))


def extract_odds_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exacta and quinella market odds of each race card, one row per combination."""
    from banklap.operators.extract import extract_odds_tables as odds

    return odds(_pages(spark, tables_dir, ("card",), ("pair_odds",)).cards)


def market_odds_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets chosen by the market odds of archived cards, settled on the archived results."""
    from banklap.plans.market import CARD_COLUMNS, market_tickets

    pages = _pages(spark, tables_dir, ("card", "result"), (*CARD_COLUMNS, "refunds"))
    return market_tickets(pages.cards, pages.results, RaceViews.of(spark, tables_dir).t.bet_rules)


def market_implied_chances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fair chances behind the market odds of archived cards, beside the stand-in chance of each combination."""
    from banklap.plans.market import CARD_COLUMNS, market_chances

    return market_chances(_pages(spark, tables_dir, ("card",), CARD_COLUMNS).cards)


def growth_optimal_stakes(spark: SparkSession, tables_dir: str, budget: float = 100_000) -> DataFrame:
    """Each day's budget (yen) split over the exacta tickets of archived cards for the fastest growth of the bankroll."""
    from banklap.plans.market import CARD_COLUMNS, market_stakes

    return market_stakes(_pages(spark, tables_dir, ("card",), CARD_COLUMNS).cards, budget)


def extract_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed weather and wind speed of each result page."""
    from banklap.operators.extract import extract_conditions as conditions

    return conditions(_pages(spark, tables_dir, ("result",)).results)


def extract_payouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exacta, quinella and trifecta payouts, trifecta popularity and winning combinations per result page."""
    from banklap.operators.extract import extract_payouts as payouts

    return payouts(_pages(spark, tables_dir, ("result",)).results)


def extract_finish_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finishing rank or status mark per car from each result page."""
    from banklap.operators.extract import extract_finish_order as finish

    return finish(_pages(spark, tables_dir, ("result",)).results)


def assemble_races(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card and result data joined per race: race_id, rider count and whether a result exists."""
    from banklap.plans.ingest import RACE_PAGE_COLUMNS
    from banklap.plans.ingest import assemble_races as assemble

    races, _ = assemble(_pages(spark, tables_dir, ("card", "result"), RACE_PAGE_COLUMNS))
    return races.select("race_code", "race_id", "car_count", "has_result")


def ingest_race_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived pages to typed races (with rider count and result flag), ready to upsert into history.

    The rider rows and the rejects (failed fetches, cards without title or
    riders) are written next to each other in a new folder.
    """
    from banklap.session import work_path

    races, riders, rejects = RaceViews.of(spark, tables_dir).ingested
    root = work_path(spark, "ingest")
    riders.write.parquet(f"{root}/riders")
    rejects.write.parquet(f"{root}/rejects")
    return races


# --- history storage ---------------------------------------------------------------------------

def upsert_race_history(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Upsert the race log into a history table (newest ingest per race, run date held back)."""
    from banklap.session import work_path
    from banklap.sources.history_io import upsert_history_table

    race_log = RaceViews.of(spark, tables_dir).t.race_log
    return upsert_history_table(spark, race_log, work_path(spark, "history"), run_date).select(*H.RACE_COLUMNS)


def publish_history(spark: SparkSession, tables_dir: str, min_rows: int = 1) -> DataFrame:
    """Publish current history as a new version unless it has fewer than ``min_rows`` races."""
    from banklap.session import work_path
    from banklap.sources.history_io import publish_history as publish

    races = H.current_races(RaceViews.of(spark, tables_dir).t.race_log)
    return publish(spark, races, work_path(spark, "published"), min_rows)


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split stored rider rows into a written quarantine table (returned) and clean rows."""
    from banklap.session import work_path

    bad, clean = H.quarantine_riders(RaceViews.of(spark, tables_dir).t.rider_entries)
    root = work_path(spark, "quarantine")
    bad.write.parquet(f"{root}/bad")
    clean.write.parquet(f"{root}/clean")
    return spark.read.parquet(f"{root}/bad")


def export_history_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write current history as the 212-column wide CSV and return what was written."""
    from banklap.session import work_path
    from banklap.sources.history_io import to_wide, write_history_csv

    v = RaceViews.of(spark, tables_dir)
    races = R.enrich_races(v.races, v.t.venues, v.t.banks).join(v.car_counts, "race_id", "left").withColumn(
        "car_count", F.coalesce(F.col("car_count"), F.lit(0))
    )
    path = work_path(spark, "history-csv")
    wide = to_wide(races, v.riders)
    write_history_csv(wide, path)
    raw = spark.read.option("header", True).option("escape", '"').csv(path)
    return raw.toDF(*[c.lstrip("﻿") for c in raw.columns])


def read_history_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export current history to the wide CSV, read it back as typed tables, return the rider table."""
    from banklap.session import work_path
    from banklap.sources.history_io import read_history_csv as read_csv
    from banklap.sources.history_io import to_wide, write_history_csv

    v = RaceViews.of(spark, tables_dir)
    races = R.enrich_races(v.races, v.t.venues, v.t.banks).join(v.car_counts, "race_id", "left").withColumn(
        "car_count", F.coalesce(F.col("car_count"), F.lit(0))
    )
    path = work_path(spark, "history-csv")
    write_history_csv(to_wide(races, v.riders), path)
    _races, riders = read_csv(spark, path)
    return riders


# --- features, scoring and the daily run ------------------------------------------------------------

def _features(spark: SparkSession, tables_dir: str, from_date=None):
    """Features of stored history, on or after ``from_date`` when given."""
    from banklap.plans.features import Features

    f = RaceViews.of(spark, tables_dir).features
    if from_date is None:
        return f
    recent = F.col("race_date") >= F.lit(from_date).cast("date")
    return Features(f.riders.filter(recent), f.dictionary, f.races.filter(recent))


def build_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table of history united with the ingested page cards, cut to the card dates."""
    from banklap.plans.features import build_features as build

    v = RaceViews.of(spark, tables_dir)
    t = v.t
    races, riders, _ = v.ingested
    return build(
        t.race_log, t.rider_entries, t.forecasts, t.venues, t.banks, cards=(races, riders),
        scoring_dates=races.select("race_date"),
    ).riders


def pair_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Odds-model inputs of every candidate ticket of eligible history races (stand-in placing models)."""
    from banklap.operators import scoring as M
    from banklap.plans.recommend import PAIR_RIDER_COLUMNS, eligible_feature_races, pair_features as pairs, score_riders

    feats = _features(spark, tables_dir, DEFAULT_FROM_DATE).riders
    races = eligible_feature_races(feats)
    scored = score_riders(feats, races, M.standin_slot_models())
    riders = feats.select("race_id", "car_num", *[c for c in PAIR_RIDER_COLUMNS if c not in ("p_first", "p_second")])
    out = pairs(riders.join(scored, ["race_id", "car_num"]), races)
    keep = ["race_id", "bet_type", "car_a", "car_b", "family", "route"]
    return out.select(*keep, *M.V15_PAIR_FEATURES)


def model_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race matrix in a model's feature order: per-slot score, class code, leg code and line data."""
    from banklap.operators import scoring as M

    feats = _features(spark, tables_dir).riders
    per_rider = ["score", "class_code", "leg_code", "area_code", "line_group", "avg_3furlong", "series_prev_rank"]
    features = ["bank_length", "distance", "weather_code"] + [f"c{n}_{c}" for n in M.SLOTS for c in per_rider]
    cats = ["weather_code"] + [f"c{n}_{c}" for n in M.SLOTS for c in ("class_code", "leg_code", "area_code")]
    races = feats.groupBy("race_id").agg(*[F.first(c).alias(c) for c in ("bank_length", "distance", "weather_code")])
    wide = M.wide_riders(feats, per_rider).join(races, "race_id")
    return M.model_matrix(wide, features, cats)


def score_entrants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placing probabilities per rider of every modelled race from per-slot (stand-in) models."""
    from banklap.operators import scoring as M
    from banklap.plans.recommend import eligible_feature_races, score_riders

    feats = _features(spark, tables_dir).riders
    races = eligible_feature_races(feats, gate=False)
    return score_riders(feats, races, M.standin_slot_models()).join(races.select("race_id", "family"), "race_id")


def score_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-odds of every candidate from the route's (stand-in) regressor; failed pairs skipped."""
    from banklap.operators import scoring as M

    pairs = pair_features(spark, tables_dir)
    return M.score_odds(pairs, M.standin_odds_models()).select(
        "race_id", "bet_type", "car_a", "car_b", "route", "Ticket_True_Prob", "log_odds"
    )


def recommend_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows chosen through the model path for every day of history (stand-in models).

    The verdict of every race and the message of every day are written next to
    each other in a new folder.
    """
    from banklap.plans.recommend import recommend
    from banklap.session import work_path

    feats = _features(spark, tables_dir, DEFAULT_FROM_DATE)
    rec = recommend(feats.riders, RaceViews.of(spark, tables_dir).t.bet_rules, races=feats.races)
    root = work_path(spark, "recommendation")
    rec.verdicts.write.parquet(f"{root}/verdicts")
    rec.messages.write.parquet(f"{root}/messages")
    return rec.ledger


def train_placing_models(spark: SparkSession, tables_dir: str, cutoff=DEFAULT_CUTOFF, root: str | None = None) -> DataFrame:
    """Chances of the first and second place for races from ``cutoff`` on, by models trained on earlier races.

    The models and their quality per segment are stored under ``root`` (default: a new folder).
    """
    from banklap.plans import training as L
    from banklap.session import work_path

    v = RaceViews.of(spark, tables_dir)
    races = v.races.select("race_id", (F.col("win_combo_2tan") != "-").alias("has_result"))
    features = L.placing_features(v.riders_with_lines.join(races, "race_id"))
    earlier = F.col("race_date") < F.lit(cutoff)
    scored = L.train_and_score(
        features, earlier & F.col("has_result"), ~earlier, L.train_placing, L.score_placing,
        lambda rows: L.placing_quality(rows.filter("has_result")), root or work_path(spark, "placing-models"),
    )
    return scored.select("race_id", "car_num", "p_first", "p_second")


def train_odds_models(spark: SparkSession, tables_dir: str, cutoff=DEFAULT_CUTOFF, root: str | None = None) -> DataFrame:
    """Odds of every combination on cards from ``cutoff`` on, by regressors trained on the market odds of earlier cards.

    The models and their quality are stored under ``root`` (default: a new folder).
    """
    from banklap.plans import training as L
    from banklap.session import work_path

    earlier = F.col("race_date") < F.lit(cutoff)
    scored = L.train_and_score(
        L.odds_features(_pages(spark, tables_dir, ("card",), L.CARD_COLUMNS).cards), earlier, ~earlier, L.train_odds, L.score_odds,
        L.odds_quality, root or work_path(spark, "odds-models"),
    )
    return scored.select(F.col("race_id").alias("race_code"), "bet_type", "car_a", "car_b", "pred_odds")


def daily_race_run(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """The whole daily run; returns the per-day report (tickets, highest EV, message)."""
    from banklap.plans.daily import daily_run
    from banklap.session import work_path

    v = RaceViews.of(spark, tables_dir)
    return daily_run(spark, v.t, work_path(spark, "daily"), run_date).report


def recommend_with_trained_models(spark: SparkSession, tables_dir: str, cutoff=DEFAULT_CUTOFF, root: str | None = None) -> DataFrame:
    """Ledger rows for the archived cards from ``cutoff`` on, priced by models trained on earlier races and market odds.

    The models are stored under ``root`` (default: a new folder), ready for ``recommend`` and ``daily_run``.
    """
    from banklap.operators.extract import extract_odds_tables as odds
    from banklap.plans.features import build_features as build
    from banklap.plans.recommend import recommend, train_ticket_models
    from banklap.session import materialize, work_path

    t, root = RaceViews.of(spark, tables_dir).t, root or work_path(spark, "ticket-models")
    cards, riders, _ = RaceViews.of(spark, tables_dir).ingested
    features = build(t.race_log, t.rider_entries, t.forecasts, t.venues, t.banks, cards=(cards, riders))
    known = odds(_pages(spark, tables_dir, ("card",), ("pair_odds",)).cards).filter("market_odds is not null")
    known = materialize(known.join(cards.select("race_id", C.race_code_from_url("url").alias("race_code")), "race_code"))
    earlier = F.col("race_date") < F.lit(cutoff)
    train_ticket_models(features.riders.filter(earlier), known, root)
    later = [rows.filter(~earlier).join(cards.select("race_id"), "race_id", "left_semi") for rows in (features.riders, features.races)]
    return recommend(later[0], t.bet_rules, races=later[1], models=root).ledger.drop("logged_at")


# --- text corpus ---------------------------------------------------------------------

def corpus_mixture_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per source, language and topic before and after mixing, beside the wanted shares."""
    from banklap.operators.mixture_report import mixture_report
    from banklap.sources.tables import read_table

    return mixture_report(*[read_table(spark, tables_dir, name) for name in ("corpus_docs", "corpus_sample", "mix_targets")])


# --- ledger storage ---------------------------------------------------------------------------------

def append_tickets_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the ledger's tickets to an empty ledger twice; each ticket is stored once."""
    from banklap.session import work_path
    from banklap.sources.ledger_io import append_tickets_once as append

    batch = RaceViews.of(spark, tables_dir).t.ledger
    path = work_path(spark, "ledger")
    append(spark, batch, path)
    stored = append(spark, batch, path)
    return stored.select(
        "race_id", "bet_type", "combo", "rule_id", "race_date", "probability", "pred_odds", "ev", "stake"
    )


def replay_daily_ledger(spark: SparkSession, tables_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Replay the ledger over all days into one lasting table; returns each day's accounts."""
    from banklap.plans.ledger_replay import daily_accounts, ledger_changes, record_changes
    from banklap.session import work_path

    t = RaceViews.of(spark, tables_dir).t
    path = ledger_path or work_path(spark, "ledger-replay")
    return daily_accounts(record_changes(spark, ledger_changes(t.ledger, t.race_log), path))


# --- streaming ---------------------------------------------------------------------------------------

def ingest_results_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the race log into history and settle the ledger per batch; returns history."""
    from banklap.session import work_path
    from banklap.sources.tables import table_path
    from banklap.streaming import ingest_results

    root = work_path(spark, "results-stream")
    t = RaceViews.of(spark, tables_dir).t
    ingest_results(spark, table_path(tables_dir, "race_log"), f"{root}/history", f"{root}/checkpoint",
                   ledger=t.ledger, settled_path=f"{root}/settled")
    return spark.read.parquet(f"{root}/history").select(
        "race_id", "race_date", "ingest_seq", "win_combo_2tan", "win_combo_2fuku", "payout_2tan_yen", "payout_2fuku_yen"
    )


def settled_from_stream(spark: SparkSession, ledger: DataFrame, settled_path: str) -> DataFrame:
    """Every distinct ticket with the settlement the stream stored for it (open when none)."""
    from banklap.streaming import read_settled

    tickets = S.distinct_tickets(ledger).drop(*S.SETTLEMENT_COLUMNS)
    state = read_settled(spark, settled_path)
    if state is None:
        no_results = spark.createDataFrame(
            [], "race_id string, win_combo_2tan string, win_combo_2fuku string, payout_2tan_yen bigint, "
            "payout_2fuku_yen bigint",
        )
        return S.settle(tickets, no_results)
    return tickets.join(state.select(*S.TICKET_KEY, *S.SETTLEMENT_COLUMNS), S.TICKET_KEY, "left")


def ledger_settle_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settle ledger tickets as race rows stream in; corrections re-settle."""
    from banklap.session import work_path
    from banklap.sources.tables import table_path
    from banklap.streaming import ingest_results

    root = work_path(spark, "settle-stream")
    ledger = RaceViews.of(spark, tables_dir).t.ledger
    ingest_results(spark, table_path(tables_dir, "race_log"), f"{root}/history", f"{root}/checkpoint",
                   ledger=ledger, settled_path=f"{root}/settled")
    return settled_from_stream(spark, ledger, f"{root}/settled").select(
        "race_id", "rule_id", "combo", "is_hit", "payout", "net_profit"
    )


def race_discovery_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discover races as index pages stream in."""
    from banklap.session import work_path
    from banklap.sources.tables import table_path
    from banklap.streaming import discover_races_stream

    root = work_path(spark, "discovery-stream")
    return discover_races_stream(spark, table_path(tables_dir, "web_pages"), f"{root}/index", f"{root}/checkpoint")


def overdue_results_stream(spark: SparkSession, tables_dir: str, hours: int = 48) -> DataFrame:
    """Discovered races whose result was still missing ``hours`` after the start, as archived pages stream in."""
    from banklap.session import work_path
    from banklap.sources.tables import table_path
    from banklap.streaming.overdue import overdue_results

    return overdue_results(spark, table_path(tables_dir, "web_pages"), work_path(spark, "overdue-stream"), hours)


def forecast_latest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest forecast per venue and day as fetches stream in, flattened by hour."""
    from banklap.session import work_path
    from banklap.sources.tables import table_path
    from banklap.streaming import latest_forecasts_stream

    root = work_path(spark, "forecast-stream")
    return latest_forecasts_stream(spark, table_path(tables_dir, "forecasts"), f"{root}/latest", f"{root}/checkpoint")
