"""Person ids against the rules that starts of one person must keep."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from banklap.operators.history import current_riders
from banklap.operators.identities import rider_identities
from banklap.operators.riders import previous_start
from banklap.sources.tables import read_table
from conftest import data_dir

SCHEMA = "race_id string, car_num int, race_date date, place_code int, name string, grad string, age int, rank string"


def fit(a, b) -> bool:
    name, grad, birth = ([re.sub(r"\s", "", r.name or "") for r in (a, b)], [r.grad or "" for r in (a, b)],
                         [r.race_date.year - r.age if r.age is not None and r.race_date else None for r in (a, b)])
    return (
        name[0] == name[1] != "" and (grad[0] == grad[1] or "" in grad) and a.race_id != b.race_id
        and (None in birth or abs(birth[0] - birth[1]) <= 1)
    )


def check(rows) -> None:
    people, names = defaultdict(list), defaultdict(set)
    for r in rows:
        people[r.person_id].append(r)
        names[re.sub(r"\s", "", r.name or "")].add(r.person_id)
    assert None not in people
    assert all(fit(a, b) for starts in people.values() for a, b in combinations(starts, 2))
    for ids in names.values():
        assert not any(all(fit(a, b) for a in people[x] for b in people[y]) for x, y in combinations(sorted(ids), 2))


def made_up_starts(days: int) -> list[tuple]:
    rng, rows = random.Random(5), []
    for day in range(days):
        date = dt.date(2022, 1, 1) + dt.timedelta(days=20 * day)
        for race in range(3):
            for car in range(1, 8):
                name = rng.choice(["A B", "A　B", "AB", "C", "C ", "", None])
                age = rng.choice([None, date.year - 1990, date.year - 1991, date.year - 1992, date.year - 1970])
                rows.append((f"{day:03}-{race}", car, date, 1, name, rng.choice(["", None, "90", "91"]), age, "1"))
    return rows


def test_crowded_names(spark):
    """Two names with many namesakes, some in the same race, with missing terms and ages."""
    rows = made_up_starts(40)
    riders = spark.createDataFrame(rows, SCHEMA)
    got = rider_identities(riders).collect()
    assert len(got) == len(rows)
    check(got)
    ids = {(r.race_id, r.car_num): r.person_id for r in got}
    earlier = made_up_starts(15)
    random.Random(1).shuffle(earlier)
    again = rider_identities(spark.createDataFrame(earlier, SCHEMA)).collect()
    assert all(ids[r.race_id, r.car_num] == r.person_id for r in again)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history(spark, folder):
    tables = [read_table(spark, str(data_dir() / folder), name) for name in ("race_log", "rider_entries")]
    riders = current_riders(*tables)
    people = rider_identities(riders)
    rows = people.collect()
    assert len(rows) == riders.count()
    check(rows)
    by_start = {(r.race_id, r.car_num): r for r in rows}
    by_day = defaultdict(list)
    for r in rows:
        by_day[r.person_id].append((r.race_date, r.car_num, r.race_id))
    for r in previous_start(people, "person_id", name_start=True).collect():
        before = [s for s in by_day[r.person_id] if s < (r.race_date, r.car_num, r.race_id)]
        assert r.prev_date == (max(before)[0] if before else None)
        assert not before or by_start[r.prev_start.race_id, r.prev_start.car_num].person_id == r.person_id


def test_no_riders(spark):
    assert rider_identities(spark.createDataFrame([], SCHEMA)).collect() == []
