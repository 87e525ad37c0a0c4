"""Ledger storage: reading date ranges, appending tickets once, writing settlements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from banklap.operators.settle import MONEY, SETTLEMENT_COLUMNS, settle
from banklap.sources.state import PART, read_state, replace_groups

LEDGER_KEY = ["race_id", "bet_type", "combo", "rule_id"]


def _month() -> Column:
    return F.date_format("race_date", "yyyy-MM")


def ledger_between(ledger: DataFrame, from_date, to_date) -> DataFrame:
    """Ledger rows whose race_date lies in [from_date, to_date], repeated rows kept as stored.

    The date filter reaches the Parquet scan, and a ledger stored partitioned
    by month only reads the months in range.
    """
    return ledger.filter(
        (F.col("race_date") >= F.lit(from_date).cast("date")) & (F.col("race_date") <= F.lit(to_date).cast("date"))
    )


def append_tickets_once(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """Append tickets to the ledger at ``path`` so each ticket key is stored once, not yet settled.

    The batch is deduplicated on (race_id, bet_type, combo, rule_id) and
    anti-joined with what is stored; appending the same batch again adds
    nothing. Returns a read of the stored ledger.
    """
    fresh = batch.dropDuplicates(LEDGER_KEY).withColumns(
        {c: F.lit(None).cast("int" if c == "is_hit" else MONEY) for c in SETTLEMENT_COLUMNS}
    )
    stored = read_state(spark, path)
    if stored is not None:
        fresh = fresh.select(*stored.columns).join(stored.select(*LEDGER_KEY), LEDGER_KEY, "left_anti").select(*stored.columns)
    fresh.withColumn(PART, _month()).write.mode("append").partitionBy(PART).parquet(path)
    return spark.read.schema(fresh.schema).parquet(path)


def settle_stored_ledger(spark: SparkSession, path: str, races: DataFrame) -> DataFrame:
    """Settle the ledger at ``path`` against current races and store the settlements that changed.

    Only months with a changed ticket are rewritten. Returns a read of the ledger.
    """
    tickets = read_state(spark, path)
    before = tickets.withColumns({"_hit": F.col("is_hit"), "_paid": F.col("payout")})
    settled = settle(before, races)
    same = F.col("is_hit").eqNullSafe(F.col("_hit")) & F.col("payout").eqNullSafe(F.col("_paid"))
    changed = settled.filter(~same).select("race_id", "race_date").distinct()
    rows = settled.join(changed.select("race_id"), "race_id", "left_semi").select(*tickets.columns)
    return replace_groups(spark, path, rows, changed, "race_id", _month())


def write_settled_ledger(spark: SparkSession, settled: DataFrame, path: str) -> DataFrame:
    """Store a settled ledger as a new table at ``path`` and return a read of it."""
    settled.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
