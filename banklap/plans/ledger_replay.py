"""One ledger over all days: what every ticket was worth at the end of each day.

The ledger table keeps a row for every change of a ticket: its entry, with
empty settlement columns, and each later settlement, correction or reopening
with the day it became known. Days are computed together in one plan rather
than one after the other, and only tickets whose history differs from the
stored one are written, so a repeated day leaves the table as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from banklap.operators.known_form import known_periods, utc_date
from banklap.operators.settle import MONEY, RESULT_COLUMNS, SETTLEMENT_COLUMNS, TICKET_KEY, distinct_tickets, settle_rows
from banklap.session import materialize
from banklap.sources.state import read_state, replace_groups


def ledger_changes(ledger: DataFrame, race_log: DataFrame) -> DataFrame:
    """Every change of every ticket: the ticket, ``run_date``, ``is_entry`` and the settlement columns.

    A ticket is settled with the result known on the day, and once more for
    each ingest of its race that arrives later.
    """
    tickets = distinct_tickets(ledger).select(*TICKET_KEY, "race_date", "bet_type", "stake", utc_date("logged_at").alias("run_date"))
    results = race_log.select("race_id", "ingest_seq", *RESULT_COLUMNS).dropDuplicates(["race_id", "ingest_seq"])
    known = results.join(known_periods(race_log), ["race_id", "ingest_seq"]).drop("ingest_seq")
    later = tickets.join(known, "race_id").filter("_to is null or _to > run_date")
    later = settle_rows(later.withColumn("run_date", F.greatest("run_date", "_from")).drop("_from", "_to"))
    empty = {c: F.lit(None).cast("int" if c == "is_hit" else MONEY) for c in SETTLEMENT_COLUMNS}
    all_states = tickets.withColumns({"is_entry": F.lit(True), **empty}).unionByName(later.withColumn("is_entry", F.lit(False)))
    before = F.lag(F.struct(*SETTLEMENT_COLUMNS)).over(Window.partitionBy(*TICKET_KEY).orderBy("run_date", F.col("is_entry").desc()))
    changed = F.col("is_entry") | ~F.struct(*SETTLEMENT_COLUMNS).eqNullSafe(F.col("_before"))
    return all_states.withColumn("_before", before).filter(changed).drop("_before")


def record_changes(spark: SparkSession, changes: DataFrame, path: str) -> DataFrame:
    """Make the ledger table at ``path`` hold exactly ``changes`` for their tickets; returns a read of the table.

    A ticket's changes are replaced as a whole where they differ from the
    stored ones, so a second correction on one day takes the place of the
    first. Only the months of such tickets are rewritten.
    """
    changes = materialize(changes.withColumn("ticket", F.concat_ws("|", *TICKET_KEY)))
    columns, stored = sorted(changes.columns), read_state(spark, path)

    def summaries(rows: DataFrame) -> DataFrame:
        return rows.groupBy("ticket", "race_date").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*columns)).alias("digest"))

    differing = summaries(changes)
    if stored is not None:
        differing = differing.join(summaries(stored), ["ticket", "n", "digest"], "left_anti")
    differing = materialize(differing.select("ticket", "race_date"))
    month = F.coalesce(F.date_format("race_date", "yyyy-MM"), F.lit("undated"))
    table = replace_groups(spark, path, changes.join(differing.select("ticket"), "ticket", "left_semi"), differing, "ticket", month)
    return changes if table is None else table


def daily_accounts(changes: DataFrame) -> DataFrame:
    """Tickets appended, settled, settled anew and still open, and the balance, per day with a change."""
    by_ticket = Window.partitionBy(*TICKET_KEY).orderBy("run_date")
    state = F.struct(*SETTLEMENT_COLUMNS)
    # A ticket settled on the day it enters has two rows that day; the settlement is how the day ends.
    ends = changes.groupBy(*TICKET_KEY, "run_date").agg(
        F.max("is_entry").alias("entered"), F.max_by(state, ~F.col("is_entry")).alias("now")
    ).withColumn("before", F.lag("now").over(by_ticket))
    settled, was_settled = F.col("now.is_hit").isNotNull(), F.col("before.is_hit").isNotNull()
    count = lambda condition: F.count(F.when(condition, 1))
    days = ends.groupBy("run_date").agg(
        count(F.col("entered")).alias("appended"),
        count(settled & ~was_settled).alias("settled"),
        count(was_settled & ~F.col("now").eqNullSafe(F.col("before"))).alias("resettled"),
        (count(~settled) - count(~F.col("entered") & ~was_settled)).alias("_open"),
        F.sum(F.coalesce("now.net_profit", F.lit(0)) - F.coalesce("before.net_profit", F.lit(0))).alias("_profit"),
    )
    # One row per day is left: the running totals need no partitions.
    so_far = Window.partitionBy(F.lit(0)).orderBy("run_date")
    return days.select(
        "run_date", "appended", "settled", "resettled",
        F.sum("_open").over(so_far).alias("open_tickets"), F.sum("_profit").over(so_far).cast(MONEY).alias("balance"),
    )
