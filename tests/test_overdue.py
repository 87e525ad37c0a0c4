"""Overdue races from made-up pages, fetched in order and split into batches."""

from __future__ import annotations

import datetime as dt

import pytest

from banklap.streaming.overdue import _sightings, overdue_results

SITE = "https://races.example"
DAY = dt.date(2024, 3, 5)


def race(n: int) -> str:
    return f"27{DAY:%Y%m%d}0100{n:02d}"


def japan(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, minute) - dt.timedelta(hours=9)


def page(code: str | None, at: dt.datetime, html: str, kind: str = "card", status: int = 200):
    url = f"{SITE}/kaisai/2024/03/05/?jyo=27" if code is None else f"{SITE}/db/racedetail/{code}/" + ("?pageType=showResult" if kind == "result" else "?from=top")
    return (url, kind, DAY, status, at, html)


def pages() -> list[tuple]:
    links = lambda *codes: "<html><body>" + "".join(f'<a href="/db/racedetail/{c}/?from=top">x</a>' for c in codes) + "</body></html>"
    card = lambda start: f"<html><body><p>2,025m 発走 {start}</p></body></html>"
    result = lambda combo: (
        f'<html><body><table class="result_table"><tr><td>1</td></tr></table><table class="refund_table"><dl class="cf"><dt>{combo}</dt><dd>500円</dd></dl></table></body></html>'
    )
    bogus = "2720240301010001"
    return sorted([
        page(None, japan(5, 8), links(*map(race, range(1, 7)), bogus)),
        page(None, japan(5, 8, 30), links(race(7)), status=503),
        page(race(1), japan(5, 9), card("10:30")), page(race(1), japan(5, 10), card("20:00")),
        page(race(1), japan(7, 10, 30), result("1-2"), "result"),
        page(race(2), japan(5, 9), card("10:30")), page(race(2), japan(7, 10, 31), result("1-2"), "result"),
        page(race(3), japan(6, 9), card("10:30")), page(race(3), japan(7, 14), result("3-1"), "result"),
        page(race(4), japan(5, 9), card("25:10")), page(race(4), japan(6, 9), result("-"), "result"),
        page(race(5), japan(5, 9), card("23:59")),
        page(None, japan(7, 16), links(race(8))), page(None, japan(7, 23), "", status=404),
    ], key=lambda p: p[4])


@pytest.mark.parametrize("batches", [1, 3, 12])
def test_each_overdue_race_comes_once(spark, scratch, batches):
    """Results on time, a minute late, without a winner or absent; starts from the first card, or 15:00; one race found late."""
    rows, root, source = pages(), str(scratch / f"overdue-{batches}"), str(scratch / f"pages-{batches}")
    schema = "url string, kind string, race_date date, status int, fetched_at timestamp, html string"
    for i in range(batches):
        part = rows[i * len(rows) // batches : (i + 1) * len(rows) // batches]
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(source)
        found = overdue_results(spark, source, root).collect()
        assert len(found) == len({r.race_code for r in found})
    due = {2: japan(7, 10, 30), 4: japan(7, 15), 6: japan(7, 15), 8: japan(7, 15)}
    assert {r.race_code: (r.race_date, r.due_at) for r in found} == {race(n): (DAY, at) for n, at in due.items()}
    assert sorted(overdue_results(spark, source, root).collect()) == sorted(found)


def test_a_batch_leaves_one_row_per_race(spark):
    """Pages stored twice and pages without a race code change nothing, and no parsed pages are kept in a cache."""
    nameless = [page("12", japan(5, 9), "<p>発走 10:30</p>"), page("12", japan(5, 9), "", "result")]
    batch = spark.createDataFrame(pages() * 2 + nameless, "url string, kind string, race_date date, status int, fetched_at timestamp, html string")
    found = _sightings(batch)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "InMemoryTableScan" not in plan and plan.count("MapInArrow") == 2
    rows = found.collect()
    races = {r.race_code: r for r in rows if r.race_code}
    assert sorted(races) == [race(n) for n in (1, 2, 3, 4, 5, 6, 8)] == sorted(r.race_code for r in rows if r.race_code)
    seen = lambda n: (races[race(n)].race_date, races[race(n)].card and races[race(n)].card.start_time, races[race(n)].result_at)
    assert [seen(n) for n in (1, 4, 6)] == [(DAY, "10:30", japan(7, 10, 30)), (DAY, "25:10", None), (DAY, None, None)]
    assert [r.newest_page for r in rows if r.newest_page] == [japan(7, 23)]
