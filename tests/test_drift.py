"""Monthly summaries of model inputs against exact ranks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from banklap import jobs
from banklap.operators import drift as D
from conftest import data_dir


def largest_gap(a: np.ndarray, b: np.ndarray) -> float:
    at = np.unique(np.concatenate([a, b]))
    share = lambda x: np.searchsorted(np.sort(x), at, "right") / len(x)
    return float(np.abs(share(a) - share(b)).max())


def test_drift_is_near_the_exact_gap(spark, scratch):
    """A smooth feature that moves, one with few values, and one that is missing at first."""
    rows = spark.range(60_000).select(
        F.expr("date_add(date '2024-01-01', cast(id % 120 as int))").alias("race_date"),
        (F.randn(3) + F.expr("if(id % 120 > 90, 0.5, 0)")).alias("score"),
        F.expr("cast(pow(hash(id) % 4, 2) as double)").alias("marks"), F.expr("if(id % 120 > 40, cast(id as double), null)").alias("late"),
    ).persist()
    names = ["score", "marks", "late"]
    got = {(r.feature, r.month): r for r in D.monthly_drift(D.month_summaries(rows, names)).collect()}
    frame = rows.toPandas()
    months = frame.race_date.map(lambda d: d.replace(day=1))
    for name in names:
        seen = np.zeros(0)
        for month in sorted(set(months)):
            now = frame[name][months == month].dropna().to_numpy()
            if not len(now):
                assert (name, month) not in got
                continue
            r = got[name, month]
            assert r.riders == len(now) and (r.drift is None if not len(seen) else abs(r.drift - largest_gap(now, seen)) <= 0.02)
            for q, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
                assert (now < value).mean() - 0.01 <= q <= (now <= value).mean() + 0.01
            seen = np.concatenate([seen, now])

    # A month added later is compared with what is stored.
    early, late = (D.month_summaries(rows.filter(f"race_date {op} date '2024-04-01'"), names) for op in ("<", ">="))
    path = str(scratch / "summaries")
    D.store_summaries(spark, early, path)
    stored = D.store_summaries(spark, late, path).count()
    again = {(r.feature, r.month): r for r in D.monthly_drift(D.store_summaries(spark, late, path)).collect()}
    assert stored == len(got) and again.keys() == got.keys()
    assert all(again[k].riders == r.riders and again[k].drift == (r.drift if r.drift is None else pytest.approx(r.drift, abs=0.02)) for k, r in got.items())


def test_drift_of_history(spark):
    rows = jobs.feature_drift(spark, str(data_dir() / "sf0.01"))
    assert rows.groupBy("feature").count().count() == 16 and rows.filter("drift not between 0 and 1").isEmpty()
