"""Extraction rules on hand-built pages: every page below is made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from banklap.operators import extract as X
from banklap.plans.ingest import PageSet, assemble_races

SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("race_date", T.DateType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

DAY = dt.date(2024, 3, 2)
BASE = "https://race.example.test"
CODE = "2220240301020005"  # venue 22, meeting start 2024-03-01, day 2, race 5
CARD_URL = f"{BASE}/db/racedetail/{CODE}/"
RESULT_URL = f"{BASE}/db/racedetail/{CODE}/?pageType=showResult"
INDEX_URL = f"{BASE}/kaisai/2024/03/02/?jyo=22"


def _row(car, identity, cls="A1", leg="逃", score="95.5"):
    cells = ["1", str(car), identity, cls, leg, "3.92", score, "2", "8", "1", "4", "2", "4", "6", "0", "9", "1",
             "30.5", "45.1", "60.2"]
    return "<tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"


CARD = (
    "<html><head><title>夕川競輪　 5R  S級 予選</title><script>var x=12345m;</script></head><body>"
    '<div class="race_info"><p>2,025m 発走 20:45 </p>'
    '<dl><dt>並び予想</dt><dd><span class="icon_p">←</span><span class="icon_p">1</span>'
    '<span class="icon_p">3</span><span class="icon_p space"></span><span class="icon_p space"></span>'
    '<span class="icon_p">2</span><span class="icon_p">4</span><span class="icon_p space"></span></dd></dl></div>'
    '<table class="racecard_table"><tr><th>車番</th><th>競走得点</th><th>S</th><th>B</th></tr>'
    + _row(1, "中尾 優 岐阜/27/126")
    + _row(2, "上石　美咲 和歌山/38/108", cls="S1", score="-")
    + _row(3, "井竹 葵 /26/93")
    + _row(4, "浜 陽向 鹿児島/43/L1")
    + _row(2, "上石　美咲 和歌山/38/108", cls="S2", score="101.2")
    + "</table>"
    '<table class="past_racecard_table">'
    '<tr><td class="num">1</td><td><ul><li><span>12/11</span><span>決勝</span><span>7</span><span>12.0</span></li>'
    "<li><span>12/5</span><span>特選</span><span>欠</span><span>-</span></li>"
    "<li><span>8/5</span><span>決勝</span><span>落</span><span>11.9秒</span></li>"
    "<li><span>1/5</span><span>決勝</span><span>2</span><span>11.5</span></li></ul></td></tr>"
    '<tr><td class="num">3</td><td><ul><li><span>1</span><span>2</span><span>3</span></li></ul></td></tr>'
    "</table></body></html>"
)

RESULT = (
    "<html><head><title>夕川競輪 5R</title></head><body>"
    '<p class="weather">天候：雨　風速：3.5m</p>'
    '<table class="result_table"><tr><th>着</th><th>車番</th></tr>'
    "<tr><td>1</td><td>3</td><td>中尾 優</td></tr>"
    "<tr><td>2</td><td>1</td><td>井竹 葵</td></tr>"
    "<tr><td>落</td><td>2</td><td>上石</td></tr>"
    "<tr><td>3</td><td>4</td><td>浜</td></tr></table>"
    '<table class="refund_table">'
    '<dl class="cf"><dt>3-1-4</dt><dd>12,340円(25)</dd></dl>'
    '<dl class="cf"><dt>3-1</dt><dd>1,250円(4)</dd></dl>'
    '<dl class="cf"><dt>1=3</dt><dd>560円(2)</dd></dl>'
    '<dl class="cf"><dt>1=3=4</dt><dd>900円</dd></dl>'
    '<dl class="cf"><dt>1=4</dt><dd>700円</dd></dl>'
    "</table></body></html>"
)

INDEX = (
    "<html><body><div class=\"race_list\">"
    f'<a href="/db/racedetail/{CODE}/?from=top">5R</a>'
    '<a href="/db/racedetail/2220240301010001/?from=top">day1</a>'
    '<a href="/db/racedetail/2220241399020001/">bad date</a>'
    "</div></body></html>"
)


def _pages(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def pageset(spark):
    t = dt.datetime(2024, 3, 2, 12, 0)
    rows = [
        (CARD_URL, "card", DAY, 200, t, CARD),
        (RESULT_URL, "result", DAY, 200, t, RESULT),
        (RESULT_URL, "result", DAY, 503, t + dt.timedelta(minutes=5), ""),
        (INDEX_URL, "index", DAY, 200, t - dt.timedelta(hours=1), "<html></html>"),
        (INDEX_URL, "index", DAY, 200, t, INDEX),
    ]
    return PageSet.from_web_pages(_pages(spark, rows))


def test_headers(pageset):
    r = X.extract_headers(pageset.cards).collect()[0]
    assert r.race_title_full == "夕川競輪 5R S級 予選"
    assert (r.place_name, r.place_code, r.race_num) == ("夕川", 22, 5)
    assert (r.distance, r.start_time) == (2025, "20:45")


def test_formation(pageset):
    r = X.extract_formations(pageset.cards).collect()[0]
    assert r.line_prediction == "← 1 3 | 2 4"


def test_entrants(pageset):
    rows = {r.car_num: r for r in X.extract_entrants(pageset.cards).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert (rows[1].name, rows[1].area, rows[1].age, rows[1].grad) == ("中尾 優", "岐阜", 27, "126")
    # The last row of a car wins; cell text is cleaned, so the full-width space becomes a space.
    assert (rows[2].name, rows[2].area, rows[2].score) == ("上石 美咲", "和歌山", 101.2)
    assert rows[2]["class"] == "S2"
    # No prefecture before the slash: the whole identity is the name.
    assert (rows[3].name, rows[3].area) == ("井竹 葵 /26/93", "")
    assert (rows[4].area, rows[4].grad) == ("鹿児島", "L1")
    assert (rows[1].s, rows[1].b, rows[1].kimari_nige, rows[1].win, rows[1].ren3) == (2, 8, 1, 30.5, 60.2)


def test_recent_times(pageset):
    entrants = X.extract_entrants(pageset.cards)
    rows = {r.car_num: r.prev_results for r in X.extract_recent_times(pageset.cards, entrants).collect()}
    assert rows == {1: "(12.0) (11.5)", 2: "", 3: "", 4: ""}


def test_conditions_and_payouts(pageset):
    c = X.extract_conditions(pageset.results).collect()[0]
    assert (c.weather, c.wind_speed) == ("雨", 3.5)
    p = X.extract_payouts(pageset.results).collect()[0]
    assert (p.payout_3tan_yen, p.payout_3tan_pop) == (12340, 25)
    assert (p.payout_2tan_yen, p.win_combo_2tan) == (1250, "3-1")
    # A quinella after the first trio box (a=b=c) does not count.
    assert (p.payout_2fuku_yen, p.win_combo_2fuku) == (560, "1=3")


def test_finish_order(pageset):
    rows = {r.car_num: r.rank for r in X.extract_finish_order(pageset.results).collect()}
    assert rows == {3: "1", 1: "2", 2: "落", 4: "3"}


def test_discovery_uses_newest_fetch_and_date(pageset):
    rows = X.discover_races(pageset.index).collect()
    assert [(r.race_code, r.place_code, r.race_num) for r in rows] == [(CODE, 22, 5)]


def test_assemble(pageset):
    races, riders = assemble_races(pageset)
    r = races.collect()[0]
    assert r.race_id == "2024-03-02_夕川_5"
    assert (r.car_count, r.has_result, r.win_combo_2tan) == (4, True, "3-1")
    ranks = {x.car_num: x.rank for x in riders.collect()}
    assert ranks == {1: "2", 2: "落", 3: "1", 4: "3"}


def test_card_without_result_gets_defaults(spark):
    t = dt.datetime(2024, 3, 2, 12, 0)
    ps = PageSet.from_web_pages(_pages(spark, [(CARD_URL, "card", DAY, 200, t, CARD)]))
    races, riders = assemble_races(ps)
    r = races.collect()[0]
    assert (r.payout_2tan_yen, r.win_combo_2tan, r.weather, r.has_result) == (0, "-", "", False)
    assert {x.rank for x in riders.collect()} == {"0"}


def test_empty_and_broken_pages(spark):
    t = dt.datetime(2024, 3, 2, 12, 0)
    rows = [
        (CARD_URL, "card", DAY, 200, t, ""),
        (RESULT_URL, "result", DAY, 200, t, "<html><table><tr><td>x"),
    ]
    ps = PageSet.from_web_pages(_pages(spark, rows))
    h = X.extract_headers(ps.cards).collect()[0]
    assert (h.distance, h.start_time) == (None, "-")
    assert X.extract_formations(ps.cards).collect()[0].line_prediction == "-"
    assert X.extract_entrants(ps.cards).count() == 0
    p = X.extract_payouts(ps.results).collect()[0]
    assert (p.payout_2tan_yen, p.win_combo_2tan, p.win_combo_2fuku) == (0, "-", "-")


def test_identity_without_age_and_term(spark):
    from pyspark.sql import functions as F

    # A made-up identity cell with no '/age/term' tail.
    df = spark.createDataFrame([("中尾 優 岐阜",)], "identity string")
    name, area, age, grad = X.split_identity(F.col("identity"))
    r = df.select(name.alias("n"), area.alias("a"), age.alias("g"), grad.alias("t")).first()
    assert (r.n, r.a, r.g, r.t) == ("中尾 優 岐阜", "", None, "")


def test_bad_cells_never_fail_a_page(spark):
    longest = "20240302123"
    result = (
        "<html><body><table class='result_table'>"
        f"<tr><td>1</td><td>{longest}</td></tr><tr><td>2</td><td>7</td></tr></table>"
        f"<dl class='cf'><dt>1-2</dt><dd>{longest * 3}円({longest})</dd></dl></body></html>"
    )
    card = "<html><head><title>夕川競輪 5R</title></head><body><table><tr><th>競走得点</th><th>S</th><th>B</th></tr>" + _row(
        1, "中尾 優 岐阜/27/126", score="NaN") + _row(2, "井竹 葵 岐阜/26/93", score="Infinity") + "</table></body></html>"
    pages = PageSet.from_web_pages(_pages(spark, [
        (CARD_URL, "card", DAY, 200, dt.datetime(2024, 3, 2, 9), card), (RESULT_URL, "result", DAY, 200, dt.datetime(2024, 3, 2, 21), result),
    ]))
    assert [(r.car_num, r["rank"]) for r in X.extract_finish_order(pages.results).collect()] == [(7, "2")]
    assert X.extract_payouts(pages.results).count() == 1
    assert [r.score for r in X.extract_entrants(pages.cards).collect()] == [None, None]


def test_query_string_of_a_link_is_no_race(spark):
    html = f"<html><body><a href='/login?next=/racedetail/{CODE}/'>x</a></body></html>"
    pages = PageSet.from_web_pages(_pages(spark, [(INDEX_URL, "index", DAY, 200, dt.datetime(2024, 3, 2, 9), html)]))
    assert X.discover_races(pages.index).count() == 0


def test_refetch_list(spark):
    link = f"<html><body><a href='/db/racedetail/{CODE}/?from=top'>x</a></body></html>"
    pages = _pages(spark, [
        (INDEX_URL, "index", DAY, 200, dt.datetime(2024, 3, 2, 9), link), (CARD_URL, "card", DAY, 200, dt.datetime(2024, 3, 2, 9), CARD),
        (RESULT_URL, "result", DAY, 503, dt.datetime(2024, 3, 2, 21), ""),
    ])
    found = PageSet.from_web_pages(pages)
    races = spark.createDataFrame([(CARD_URL, "-")], "url string, win_combo_2tan string")
    got = X.refetch_list(X.discover_races(found.index), found.cards, found.results, races, pages).collect()
    assert [tuple(r) for r in got] == [(CODE, DAY, False, True, 2)]
    stored = races.selectExpr("url", "'1-2' as win_combo_2tan")
    assert X.refetch_list(X.discover_races(found.index), found.cards, found.results, stored, pages).count() == 0


def _odds_page():
    row = "<tr><th>{}</th><td>{}</td></tr>".format
    tables = [
        ("2車単", row("1-2", "4.5") + row("2 - 1", "1,020.5") + row("1-1", "3.0") + row("1=2", "3.0") + row("1-3", "欠場")
         + row("1-2", "5.5") + "<tr><th>3-1</th><th>3-2</th><td>7.0</td><td>8.0</td></tr>" + "<tr><th>2-3</th></tr>"),
        ("2車複", row("2=1", "2.5")), ("ワイド", row("1=2", "1.1")), ("3連単", row("1-2-3", "99.9")),
    ]
    odds = "".join(f"<table class='odds_table wide'><caption> {c}　</caption>{rows}</table>" for c, rows in tables)
    return CARD.replace("</body>", odds + "<table><caption>2車単</caption>" + row("4-5", "6.0") + "</table></body>")


def test_odds_tables(spark):
    pages = PageSet.from_web_pages(_pages(spark, [(CARD_URL, "card", DAY, 200, dt.datetime(2024, 3, 2, 9), _odds_page())]))
    got = {tuple(r)[1:] for r in X.extract_odds_tables(pages.cards).collect()}
    assert got == {
        ("2T", 1, 2, 5.5), ("2T", 2, 1, 1020.5), ("2T", 1, 3, None), ("2T", 3, 1, 7.0), ("2T", 3, 2, 7.0), ("2T", 2, 3, None),
        ("2F", 1, 2, 2.5),
    }
    plain = PageSet.from_web_pages(_pages(spark, [(CARD_URL, "card", DAY, 200, dt.datetime(2024, 3, 2, 9), CARD)]))
    assert X.extract_odds_tables(plain.cards).count() == 0


def test_only_tables_that_rules_read_are_kept():
    """Odds tables are left out; the first table stays whatever it holds, for a result without a marked table is read from it."""
    from banklap.sources.html_reduce import reduce_page

    kept = lambda html: [t["cls"] for t in reduce_page(html, ["tables"])["tables"]]
    plain, odds = "<table class='plain'><tr><td>1</td><td>3</td></tr></table>", "<table class='odds_table'><tr><td>4.5</td></tr></table>"
    assert kept(_odds_page()) == ["racecard_table", "past_racecard_table"]
    assert kept(_odds_page().replace("<body>", "<body>" + plain + odds)) == ["plain", "racecard_table", "past_racecard_table"]
    assert kept(odds + plain + RESULT) == ["odds_table", "result_table"]
    assert kept(plain + odds) == ["plain"]
    assert kept(None) == kept("") == []


def test_past_races_are_reduced_to_times():
    """Past races leave only car and times, yet keep their cells where these are read: in a page's first table or one with the riders."""
    from banklap.sources.html_reduce import reduce_page

    tables = lambda html: reduce_page(html, ["tables"])["tables"]
    riders, past = tables(CARD)
    assert riders["rows"][1]["cells"][1] == "1" and past["text"] is None
    assert past["rows"] == [
        {"cells": None, "hcells": None, "num": "1", "times": ["12.0", "-", "11.9秒", "11.5"]}, {"cells": None, "hcells": None, "num": "3", "times": []},
    ]
    alone = CARD[CARD.index('<table class="past_racecard_table">'):]
    assert tables(alone)[0]["rows"][1]["cells"] == ["3", "123"]
    assert tables("<table></table>" + alone.replace("<li>", "<li>競走得点SB", 1))[1]["rows"][1]["cells"] == ["3", "123"]


def test_times_of_odd_past_races(spark):
    """Riders and past races in one table, a car in two rows, items without spans and rows without a car."""
    times = lambda car, *found: f"<tr><td class='num'>{car}</td><td><ul>" + "".join(
        f"<li><span>1/5</span><span></span><span>2</span><span>{t}</span><span>9.9</span></li><li></li>" for t in found) + "</ul></td></tr>"
    table = "<table class='past_racecard_table'><tr><th>競走得点</th><th>S</th><th>B</th></tr>" + _row(1, "中尾 優 岐阜/27/126") + _row(2, "浜 陽向")
    html = table + times(1, "11.5", "") + times(8, "12.5") + times("", "10.1") + times(1, " 12.0 ") + "<tr><td>2</td></tr></table>"
    cards = PageSet.from_web_pages(_pages(spark, [(CARD_URL, "card", DAY, 200, dt.datetime(2024, 3, 2, 9), html)]), ("card",), ["tables"]).cards
    rows = X.extract_recent_times(cards, X.extract_entrants(cards)).collect()
    assert {r.car_num: r.prev_results for r in rows} == {1: "(11.5) (12.0)", 2: "", 8: "(12.5)"}


def test_pages_are_passed_on_in_small_parts():
    """A large batch of made-up pages leaves in parts of bounded size, with every row in its place."""
    import pyarrow as pa

    from banklap.sources.html_reduce import PART_BYTES, reduce_batch

    page = f"<title>made up</title><p>{'x' * (PART_BYTES // 4)}</p>"
    batch = pa.record_batch({"url": [str(i) for i in range(10)], "html": [None, *[page] * 8, ""]})
    schema = pa.schema([("url", pa.string()), ("title", pa.string()), ("text", pa.string())])
    parts = list(reduce_batch(batch, ["url"], schema))
    assert [p.num_rows for p in parts] == [5, 4, 1]
    rows = pa.Table.from_batches(parts).to_pylist()
    assert [r["url"] for r in rows] == [str(i) for i in range(10)]
    assert [r["title"] for r in rows] == [None, *["made up"] * 8, None]


def test_pages_reach_python_in_small_batches(spark, monkeypatch):
    """However many pages a task has, it passes few of them to Python at a time, and the session keeps its own limit."""
    from pyspark.sql import functions as F

    from banklap.plans import ingest

    def sized(pages, keep, columns):
        def run(batches):
            import pyarrow as pa

            for b in batches:
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array([b.num_rows] * b.num_rows, pa.int64())], [*keep, "together"])

        rows = pages.select(*keep)
        return rows.mapInArrow(run, rows.withColumn("together", F.lit(0).cast("long")).schema)

    monkeypatch.setattr(ingest, "reduce_pages", sized)
    monkeypatch.setattr(ingest, "spread", lambda pages: pages.coalesce(1))
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    n = 2 * ingest.PAGES_PER_BATCH + 50
    rows = [(f"{CARD_URL}?made-up={i}", "card", DAY, 200, dt.datetime(2024, 3, 2, 12, 0), "") for i in range(n)]
    found = PageSet.from_web_pages(_pages(spark, rows)).reduced
    assert found.count() == n
    assert found.agg(F.max("together")).first()[0] == ingest.PAGES_PER_BATCH
    assert spark.conf.get(key) == before


@pytest.mark.parametrize(("rule", "columns"), [
    (X.extract_formations, ["formation"]),
    (X.extract_headers, ["title", "text"]),
    (lambda cards: X.extract_recent_times(cards, X.extract_entrants(cards)), ["tables"]),
    (X.extract_odds_tables, ["pair_odds"]),
    (X.extract_entrants, ["tables"]),
])
def test_rules_read_only_their_columns(spark, rule, columns):
    """Pages reduced to the columns of one rule give that rule's rows, and hold nothing else."""
    rows = [(CARD_URL, "card", DAY, 200, dt.datetime(2024, 3, 2, 12, 0), _odds_page())]
    few = PageSet.from_web_pages(_pages(spark, rows), ("card",), columns)
    assert set(few.reduced.columns) == {"url", "race_date", "fetched_at", "kind_from_url", "parsed", *columns}
    got, expected = [sorted(map(str, rule(pages.cards).collect())) for pages in (few, PageSet.from_web_pages(_pages(spark, rows)))]
    assert got and got == expected
