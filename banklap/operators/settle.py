"""Settling tickets against race results.

A ticket is settled once its race has a winning combination for the ticket's
bet type; until then it stays open, so a missing result never books a loss.
Money is DECIMAL(18,2).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
TICKET_KEY = ["race_id", "rule_id", "combo"]
SETTLEMENT_COLUMNS = ["actual_stake", "confirmed_odds", "is_hit", "payout", "net_profit"]

RESULT_COLUMNS = ["win_combo_2tan", "win_combo_2fuku", "payout_2tan_yen", "payout_2fuku_yen"]


def money(c) -> F.Column:
    return F.col(c).cast(MONEY) if isinstance(c, str) else c.cast(MONEY)


def settle(tickets: DataFrame, races: DataFrame) -> DataFrame:
    """Fill the five settlement columns of each ticket from its race's result (see :func:`settle_rows`).

    ``tickets`` carries race_id, bet_type, combo and stake; ``races`` is current history.
    """
    r = races.select(F.col("race_id").alias("_race"), *RESULT_COLUMNS)
    t = tickets.drop(*[c for c in SETTLEMENT_COLUMNS if c in tickets.columns])
    return settle_rows(t.join(r, F.col("race_id") == F.col("_race"), "left").drop("_race"))


def settle_rows(joined: DataFrame) -> DataFrame:
    """Replace the result columns beside each ticket by its settlement.

    is_hit compares the combination text exactly; confirmed_odds is payout /
    100 on a hit, else 0; payout = stake x odds; net_profit = payout - stake; a
    blank stake counts as 0. Without a winning combination all five are null.
    """
    is_2t = F.col("bet_type") == "2T"
    win = F.when(is_2t, F.col("win_combo_2tan")).otherwise(F.col("win_combo_2fuku"))
    pay = F.when(is_2t, F.col("payout_2tan_yen")).otherwise(F.col("payout_2fuku_yen"))
    settled = win.isNotNull() & (win != "-")
    hit = F.col("combo") == win
    stake = money(F.coalesce(F.col("stake"), F.lit(0)))
    odds = F.when(hit, money(pay.cast("decimal(20,2)") / F.lit(100))).otherwise(F.lit(0).cast(MONEY))
    payout = money(stake * odds)
    out = joined.withColumns(
        {
            "actual_stake": F.when(settled, stake),
            "confirmed_odds": F.when(settled, odds),
            "is_hit": F.when(settled, F.when(hit, F.lit(1)).otherwise(F.lit(0))),
            "payout": F.when(settled, payout),
            "net_profit": F.when(settled, money(payout - stake)),
        }
    )
    return out.drop(*RESULT_COLUMNS)


def distinct_tickets(ledger: DataFrame, key=TICKET_KEY) -> DataFrame:
    """One row per ticket key; rows appended twice by a rerun count once."""
    return ledger.dropDuplicates(list(key))


def settle_ledger(ledger: DataFrame, races: DataFrame) -> DataFrame:
    """Settle every distinct ledger ticket against current history."""
    return settle(distinct_tickets(ledger), races)
