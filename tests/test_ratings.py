"""Strengths from duels against a dense solver."""

from __future__ import annotations

import numpy as np
import pytest

from banklap import jobs
from banklap.operators.ratings import strength_ratings
from conftest import data_dir


def dense_strengths(wins: np.ndarray) -> np.ndarray:
    """Newton's method on the full matrix of wins, with a win and a loss against strength 1 for everyone."""
    x = np.zeros(len(wins))
    for _ in range(200):
        chance = 1 / (1 + np.exp(x[None, :] - x[:, None]))
        par = 1 / (1 + np.exp(-x))
        games = wins + wins.T
        slope = (wins - games * chance).sum(axis=1) + 1 - 2 * par
        bend = games * chance * (1 - chance)
        step = np.linalg.solve(np.diag(bend.sum(axis=1) + 2 * par * (1 - par)) - bend, slope)
        x += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-13:
            break
    return np.exp(x)


def expected(rows) -> dict[str, tuple]:
    races: dict[str, list] = {}
    for r in rows:
        if r["rank"] in tuple("123456789"):
            races.setdefault(r.race_id, []).append((int(r["rank"]), r.name))
    names = sorted({name for placed in races.values() for _, name in placed})
    wins = np.zeros((len(names), len(names)))
    for placed in races.values():
        for a, x in placed:
            for b, y in placed:
                if a < b and x != y:
                    wins[names.index(x), names.index(y)] += 1
    played = (wins + wins.T).sum(axis=1)
    return {n: (d, w, pytest.approx(s, rel=1e-6)) for n, d, w, s in zip(names, played, wins.sum(axis=1), dense_strengths(wins))}


SCHEMA = "race_id string, car_num int, name string, rank string"


@pytest.mark.parametrize("results", [
    {"a": "1 A, 2 B"},
    {"a": "1 A, 2 B", "b": "1 A, 2 B", "c": "1 C, 1 D, 失 A", "d": "3 E, 5 E", "e": "0 F, 2 B, 9 C"},
    {f"r{i}": f"1 N{i}, 2 N{i + 1}" for i in range(40)},
])
def test_strengths_of_small_fields(spark, results):
    """Two riders alone, unbeaten ones, dead heats, namesakes, and a long chain of duels."""
    rows = [(race, car, *reversed(entry.split(" "))) for race, field in results.items() for car, entry in enumerate(field.split(", "), 1)]
    riders = spark.createDataFrame(rows, SCHEMA)
    got = {r.name: (r.duels, r.duels_won, r.strength) for r in strength_ratings(riders).collect()}
    assert got == expected(riders.collect())


def test_strengths_over_history(spark):
    tables = str(data_dir() / "sf0.01")
    riders = jobs.current_rider_entries(spark, tables)
    got = {r.name: (r.duels, r.duels_won, r.strength) for r in jobs.rider_strength_ratings(spark, tables).collect()}
    assert got == expected(riders.collect())
