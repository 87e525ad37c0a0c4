"""The best ticket rule against a search through all rules."""

from __future__ import annotations

import datetime as dt

import numpy as np

from banklap import jobs
from banklap.operators.tuning import EV_STEPS, best_bands
from conftest import data_dir

CUTOFF = dt.date(2024, 1, 1)
SCHEMA = "segment string, bet_type string, race_date date, pred_odds double, ev double, gain long"


def search(rows) -> tuple | None:
    """The best rule by trying each one, with its tickets and gains."""
    odds, ev, gain = (np.array([r[i] for r in rows]) for i in (3, 4, 5))
    early = np.array([r[2] < CUTOFF for r in rows])
    best = None
    for step in EV_STEPS:
        good = ev >= step
        below = np.array([[((odds < o) & good & when) @ np.column_stack([gain, np.ones(len(gain), int)]) for when in (early, ~early)] for o in range(1, 101)])
        for a in range(1, 100):
            for b, ((train, n), (test, m)) in enumerate((below[a:] - below[a - 1]).tolist(), a + 1):
                found = (-train, a, b, step, n, m, test)
                best = found if best is None or found < best else best
    loss, a, b, step, n, m, test = best
    return a, b, step, n, -loss, m, test


def test_all_rules_tried(spark):
    rng = np.random.default_rng(3)
    rows = []
    for segment, n, top in (("many", 400, 130), ("few", 12, 20), ("losing", 30, 40)):
        for _ in range(n):
            wins = segment != "losing" and rng.random() < 0.1
            rows.append((
                segment, "2T", dt.date(2023 + int(rng.integers(2)), 5, 1), float(rng.choice([rng.uniform(0.5, top), rng.integers(1, top)])),
                float(rng.choice([rng.uniform(0, 6), rng.integers(8, 52) / 10])), int(rng.integers(1, 40)) * 100 if wins else -100,
            ))
    rows.append(("late", "2F", dt.date(2024, 5, 1), 5.0, 2.0, 300))
    got = {r.segment: tuple(r)[2:] for r in best_bands(spark.createDataFrame(rows, SCHEMA), CUTOFF).collect()}
    assert got == {s: search([r for r in rows if r[0] == s]) for s in ("many", "few", "losing")}


def test_rules_of_history(spark):
    rules = jobs.tuned_ticket_rules(spark, str(data_dir() / "sf0.01"), CUTOFF).collect()
    assert rules and all(r.train_gain >= 0 and r.odds_min < r.odds_max for r in rules)
