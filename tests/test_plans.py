"""Plan checks: no Cartesian products or row-at-a-time Python, and scans read only what they need."""

from __future__ import annotations

import pytest

from banklap import jobs
from conftest import data_dir

SF = str(data_dir() / "sf0.01")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", ["ordered_pairs", "select_tickets", "exacta_slice", "previous_start", "race_verdicts", "settle_ledger",
             "rider_career_stats", "gate_weather", "backtest_rule_returns"],
)
def test_no_cartesian_or_row_udf(spark, name):
    plan = _plan(getattr(jobs, name)(spark, SF))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_ledger_range_reaches_scan(spark):
    plan = _plan(jobs.read_ledger_dates(spark, SF))
    assert "PushedFilters: [IsNotNull(race_date), GreaterThanOrEqual(race_date" in plan


@pytest.mark.parametrize(
    "name, table, unread",
    [
        ("rider_career_stats", "rider_entries", ("prev_results", "kimari_sashi", "gear")),
        ("venue_payout_stats", "race_log", ("line_prediction", "url", "weather")),
        ("gate_weather", "race_log", ("line_prediction", "url", "payout_3tan_yen")),
    ],
)
def test_jobs_scan_only_needed_columns(spark, name, table, unread):
    plan = _plan(getattr(jobs, name)(spark, SF))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and f"{table}.parquet" in line]
    assert scans and not any(f"{c}:" in line for line in scans for c in unread)


def test_pairs_need_one_shuffle_of_the_riders(spark):
    from banklap.operators import tickets as T

    riders = spark.read.parquet(f"{SF}/rider_entries.parquet")
    assert _plan(T.ordered_pairs(riders, ["score"])).count("Exchange hashpartitioning(race_id") == 1
