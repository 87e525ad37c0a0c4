"""Extraction jobs: archived pages to typed race, rider and result tables.

Pages arrive as rows of a table; :func:`banklap.sources.html_reduce.reduce_pages`
parses each once, and every rule below is a native expression over the
reduced columns (arrays of rows and cells), so extraction scales with the
number of pages and never groups pages of one day or venue together.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banklap.functions import columns as C
from banklap.functions.columns import STATUS_MARKS
from banklap.operators.history import keep_latest
from banklap.sources.html_reduce import RESULT_TABLE, RIDER_TABLE_WORDS, TIMES_TABLE

# The 47 prefectures in their standard order, without the suffixes 都, 府 and
# 県; an identity cell's prefecture is the first of these its text ends with.
PREFECTURES = (
    "北海道", "青森", "岩手", "宮城", "秋田", "山形", "福島", "茨城", "栃木", "群馬",
    "埼玉", "千葉", "東京", "神奈川", "新潟", "富山", "石川", "福井", "山梨", "長野",
    "岐阜", "静岡", "愛知", "三重", "滋賀", "京都", "大阪", "兵庫", "奈良", "和歌山",
    "鳥取", "島根", "岡山", "広島", "山口", "徳島", "香川", "愛媛", "高知", "福岡",
    "佐賀", "長崎", "熊本", "大分", "宮崎", "鹿児島", "沖縄",
)

# An exacta in a payout table: first and second car.
EXACTA = r"^[0-9]+-[0-9]+$"

# Card cell offsets after the car cell, by output field.
CARD_OFFSETS = {
    "identity": 1, "class": 2, "leg": 3, "gear": 4, "score": 5, "s": 6, "b": 7,
    "kimari_nige": 8, "kimari_makuri": 9, "kimari_sashi": 10, "kimari_mark": 11,
    "win": 16, "ren2": 17, "ren3": 18,
}
INT_FIELDS = ("s", "b", "kimari_nige", "kimari_makuri", "kimari_sashi", "kimari_mark")
DOUBLE_FIELDS = ("gear", "score", "win", "ren2", "ren3")


def kind_from_url(url) -> Column:
    u = C.col_or(url)
    return (
        F.when(u.contains("pageType=showResult"), F.lit("result"))
        .when(u.contains("/racedetail/"), F.lit("card"))
        .when(u.contains("/kaisai/"), F.lit("index"))
        .otherwise(F.lit("other"))
    )


def usable_pages(web_pages: DataFrame) -> DataFrame:
    """Successful fetches only, newest fetch per URL, with kind_from_url."""
    ok = web_pages.filter(F.col("status") == 200)
    return keep_latest(ok, ["url"], [F.col("fetched_at").desc()]).withColumn("kind_from_url", kind_from_url("url"))


def archived_responses(web_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pages, rejects): the clean page table with each URL's count of failed fetches,
    and the non-200 responses set aside."""
    rejects = web_pages.filter(F.col("status") != 200)
    counts = rejects.groupBy("url").agg(F.count(F.lit(1)).alias("rejected_fetches"))
    pages = usable_pages(web_pages).join(counts, "url", "left").withColumn(
        "rejected_fetches", F.coalesce(F.col("rejected_fetches"), F.lit(0)).cast("long")
    )
    return pages.select("url", "race_date", "kind_from_url", "fetched_at", "html", "rejected_fetches"), rejects


def _one_per_race(pages: DataFrame) -> DataFrame:
    """One page per race code: the newest, should two URLs carry the same code."""
    coded = pages.withColumn("race_code", C.race_code_from_url("url")).filter(F.col("race_code").isNotNull())
    return keep_latest(coded, ["race_code"], [F.col("fetched_at").desc(), F.col("url")])


def card_pages(pages: DataFrame) -> DataFrame:
    u = F.col("url")
    return _one_per_race(pages.filter(u.contains("/racedetail/") & ~u.contains("pageType")))


def result_pages(pages: DataFrame) -> DataFrame:
    return _one_per_race(pages.filter(F.col("url").contains("pageType=showResult")))


def index_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(F.col("url").contains("/kaisai/"))


# --- index pages ----------------------------------------------------------------

def discover_races(reduced_index: DataFrame) -> DataFrame:
    """Race codes linked from index pages whose date from the code equals the page's date.

    Code digits: 1-2 venue, 3-10 meeting start (yyyyMMdd), 11-12 day number,
    15-16 race number. Race date = meeting start + day number - 1.
    """
    links = reduced_index.select("race_date", F.explode("hrefs").alias("href"))
    code = F.regexp_extract(F.substring_index("href", "?", 1), r"/racedetail/([0-9]{16})", 1)
    coded = links.select("race_date", code.alias("race_code")).filter(F.col("race_code") != "")
    start = F.try_to_date(F.substring("race_code", 3, 8), "yyyyMMdd")
    day = F.substring("race_code", 11, 2).cast("int")
    dated = coded.withColumn("_date", F.date_add(start, day - 1)).filter(F.col("_date").isNotNull())
    return (
        dated.filter(F.col("_date") == F.col("race_date"))
        .select(
            "race_code", "race_date",
            F.substring("race_code", 1, 2).cast("int").alias("place_code"),
            F.substring("race_code", 15, 2).cast("int").alias("race_num"),
        )
        .dropDuplicates(["race_code"])
    )


# --- card pages -------------------------------------------------------------------

def start_time_text(text) -> Column:
    """The first start time (H:MM) in a card's text, or '-'."""
    start = F.regexp_extract(C.col_or(text), r"(?:^|\s|発走)([0-9]{1,2}:[0-9]{2})(?=$|\s|発走)", 1)
    return F.when(start != "", start).otherwise(F.lit("-"))


def extract_headers(reduced_cards: DataFrame) -> DataFrame:
    """Title, venue, venue code, race number, first distance and first start time of each card."""
    title = F.coalesce(F.col("title"), F.lit(""))
    dist = F.regexp_extract("text", r"([0-9]{1,2},?[0-9]{3}) *m", 1)
    return reduced_cards.select(
        "race_code", "url", "race_date",
        title.alias("race_title_full"),
        F.replace(F.substring_index(title, " ", 1), F.lit("競輪"), F.lit("")).alias("place_name"),
        F.substring("race_code", 1, 2).cast("int").alias("place_code"),
        F.substring("race_code", 15, 2).cast("int").alias("race_num"),
        F.when(dist != "", F.regexp_replace(dist, ",", "").cast("int")).alias("distance"),
        start_time_text("text").alias("start_time"),
    )


def formation_text(items) -> Column:
    """Formation spans to text: '← 1 3 | 2 4', or '-' when there are none."""
    tokens = F.filter(
        F.transform(items, lambda s: F.when(s["space"], F.lit("|")).otherwise(s["text"])),
        lambda t: t.isNotNull() & (t != "") & (t != "←"),
    )
    joined = F.concat(F.lit("← "), F.array_join(tokens, " "))
    collapsed = F.regexp_replace(joined, r"(\s*\|\s*)+", " | ")
    trimmed = F.regexp_replace(collapsed, r"(\s*\|)?\s*$", "")
    return F.when(F.coalesce(F.size(tokens), F.lit(0)) > 0, trimmed).otherwise(F.lit("-"))


def extract_formations(reduced_cards: DataFrame) -> DataFrame:
    return reduced_cards.select("race_code", formation_text(F.col("formation")).alias("line_prediction"))


def _first_table(tables, pred) -> Column:
    return F.try_element_at(F.filter(tables, pred), F.lit(1))


def _cell(cells: Column, i: Column) -> Column:
    """Cell i (0-based) of a row; '-' past the end or when empty."""
    v = F.get(cells, i)
    return F.when(v.isNull() | (v == ""), F.lit("-")).otherwise(v)


def number(text: Column) -> Column:
    """A decimal number as a double; any other text, such as NaN or Infinity, is null."""
    return F.when(F.trim(text).rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), text.try_cast("double"))


def split_identity(identity: Column):
    """'name prefecture/age/term' to (name, area, age, grad).

    The prefecture is the listed one that the name part ends with, spaces
    ignored (no listed name ends with another, so at most one matches); with
    none, name is the whole cell and area is ''; a cell without the
    '/age/term' tail has no age and an empty term. One static pattern does the
    match, so it is compiled once per task rather than once per row.
    """
    m = r"^(.*)/([0-9]{1,3})/([A-Z0-9]+)$"
    has = identity.rlike(m)
    x = F.regexp_extract(identity, m, 1)
    age = F.when(has, F.regexp_extract(identity, m, 2).cast("int"))
    grad = F.when(has, F.regexp_extract(identity, m, 3)).otherwise(F.lit(""))
    pref = "(" + "|".join(r"\s*".join(p) for p in PREFECTURES) + ")"
    split = r"(?U)^(.*?)\s*" + pref + r"\s*$"
    found = has & x.rlike(split)
    area = F.when(found, F.regexp_replace(F.regexp_extract(x, split, 2), r"(?U)\s", ""))
    name = F.when(found, F.trim(F.regexp_extract(x, split, 1))).otherwise(identity)
    return name, F.coalesce(area, F.lit("")), age, grad


def extract_entrants(reduced_cards: DataFrame) -> DataFrame:
    """Rider rows from the first table whose text holds 競走得点, S and B; the last row per car wins."""
    table = _first_table(F.col("tables"), lambda t: reduce(and_, [t["text"].contains(word) for word in RIDER_TABLE_WORDS]))
    rows = reduced_cards.select("race_code", F.posexplode(table["rows"]).alias("row_pos", "row"))
    # Header cells count as cells of a row here: a row may start with a th.
    cells = F.transform(
        F.coalesce(F.col("row.hcells"), F.col("row.cells")), lambda c: F.when(c == "", F.lit("-")).otherwise(c)
    )
    n = F.size(cells)
    car_idx = F.try_element_at(
        F.filter(
            F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0))),
            lambda i: (i + 1 < n) & F.get(cells, i).rlike("^[1-9]$") & ~F.get(cells, i + 1).rlike("^[0-9]+$"),
        ),
        F.lit(1),
    )
    located = rows.withColumn("_cells", cells).withColumn("_i", car_idx).filter(F.col("_i").isNotNull())
    fields = {k: _cell(F.col("_cells"), F.col("_i") + off) for k, off in CARD_OFFSETS.items()}
    typed = located.select(
        "race_code", "row_pos", F.get(F.col("_cells"), F.col("_i")).cast("int").alias("car_num"),
        *[v.alias(k) for k, v in fields.items()],
    )
    name, area, age, grad = split_identity(F.col("identity"))
    out = typed.select(
        "race_code", "row_pos", "car_num", name.alias("name"), area.alias("area"), age.alias("age"),
        grad.alias("grad"), "class", "leg",
        *[number(F.col(c)).alias(c) for c in DOUBLE_FIELDS],
        *[number(F.col(c)).try_cast("int").alias(c) for c in INT_FIELDS],
    )
    latest = keep_latest(out, ["race_code", "car_num"], [F.col("row_pos").desc()])
    return latest.select(
        "race_code", "car_num", "name", "area", "age", "grad", "class", "leg", "gear", "score", "s", "b",
        "kimari_nige", "kimari_makuri", "kimari_sashi", "kimari_mark", "win", "ren2", "ren3",
    )


def extract_recent_times(reduced_cards: DataFrame, entrants: DataFrame) -> DataFrame:
    """Recent times per car from the past-results table, as '(11.5) (12.0)'; '' when none."""
    table = _first_table(F.col("tables"), lambda t: t["cls"].contains(TIMES_TABLE))
    rows = reduced_cards.select("race_code", F.posexplode(table["rows"]).alias("row_pos", "row"))
    times = F.transform(
        F.filter("row.times", lambda t: t.rlike(r"^[0-9]+\.[0-9]+$")), lambda t: F.concat(F.lit("("), t, F.lit(")"))
    )
    per_row = rows.select(
        "race_code", "row_pos", F.col("row.num").alias("_num"), F.array_join(times, " ").alias("_t")
    ).filter(F.col("_num").rlike("^[0-9]+$") & (F.col("_t") != ""))
    per_car = per_row.groupBy("race_code", F.col("_num").try_cast("int").alias("car_num")).agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("row_pos", "_t"))), lambda x: x["_t"]), " "
        ).alias("prev_results")
    )
    return entrants.select("race_code", "car_num").join(per_car, ["race_code", "car_num"], "left").select(
        "race_code", "car_num", F.coalesce(F.col("prev_results"), F.lit("")).alias("prev_results")
    )


def extract_odds_tables(reduced_cards: DataFrame) -> DataFrame:
    """Market odds per card and two-rider combination (lower car first for quinellas); null when not a number.

    The last of repeated combinations wins. Cards arrive one per race, so the
    window over a race's combinations needs no shuffle of its own.
    """
    cells = reduced_cards.select("race_code", F.posexplode("pair_odds").alias("at", "cell")).select("race_code", "at", "cell.*")
    sep = F.when(F.col("bet_type") == "2T", "-").otherwise("=")
    a, b = F.substring("combo", 1, 1).try_cast("int"), F.substring("combo", 3, 1).try_cast("int")
    pairs = cells.filter(F.col("combo").rlike("^[1-9][-=][1-9]$") & (F.substring("combo", 2, 1) == sep) & (a != b))
    quinella = F.col("bet_type") == "2F"
    odds = F.replace("odds", F.lit(","), F.lit(""))
    typed = pairs.select(
        "race_code", "at", "bet_type",
        F.when(quinella, F.least(a, b)).otherwise(a).alias("car_a"), F.when(quinella, F.greatest(a, b)).otherwise(b).alias("car_b"),
        F.when(odds.rlike(r"^[0-9]+(\.[0-9]+)?$"), odds.cast("double")).alias("market_odds"),
    )
    return keep_latest(typed, ["race_code", "bet_type", "car_a", "car_b"], [F.col("at").desc()]).drop("at")


# --- result pages ------------------------------------------------------------------

def extract_conditions(reduced_results: DataFrame) -> DataFrame:
    """Observed weather (晴 曇 雨 雪, else '') and wind speed (else 0.0) from the weather line."""
    w = F.coalesce(F.col("weather_text"), F.lit(""))
    weather = F.regexp_extract(w, "天候.*?([晴曇雨雪])", 1)
    wind = F.regexp_extract(w, r"風速.*?([0-9.]+)\s*m", 1)
    return reduced_results.select(
        "race_code",
        weather.alias("weather"),
        F.coalesce(F.nullif(wind, F.lit("")).try_cast("double"), F.lit(0.0)).alias("wind_speed"),
    )


def has_exacta_result(refunds) -> Column:
    """Whether a result page's payouts name a winning exacta."""
    return F.coalesce(F.exists(C.col_or(refunds), lambda r: r["dt"].rlike(EXACTA)), F.lit(False))


def extract_payouts(reduced_results: DataFrame) -> DataFrame:
    """Exacta, quinella and trifecta payouts, trifecta popularity and winning combinations.

    Items are typed by shape; the last of each type wins, and a quinella only
    counts before the first trio box (a=b=c) on the page.
    """
    items = F.transform(
        F.col("refunds"),
        lambda r, i: F.struct(
            i.alias("i"),
            r["dt"].alias("ticket"),
            F.regexp_replace(r["dd"], "[,円]", "").alias("amount"),
        ),
    )
    box_at = F.try_element_at(
        F.transform(F.filter(items, lambda x: x["ticket"].rlike(r"^[0-9]+=[0-9]+=[0-9]+$")), lambda x: x["i"]), F.lit(1)
    )

    def last(pattern, extra=None):
        pred = (lambda x: x["ticket"].rlike(pattern)) if extra is None else (lambda x: x["ticket"].rlike(pattern) & extra(x))
        return F.try_element_at(F.filter(items, pred), F.lit(-1))

    def yen(item):
        a = item["amount"]
        paren = F.regexp_extract(a, r"([0-9]+)\(([0-9]+)\)", 1)
        first = F.regexp_extract(a, "([0-9]+)", 1)
        return F.when(paren != "", paren).when(first != "", first).try_cast("long")

    def pop(item):
        a = item["amount"]
        paren = F.regexp_extract(a, r"([0-9]+)\(([0-9]+)\)", 2)
        return F.when(paren != "", F.coalesce(paren.try_cast("int"), F.lit(0))).otherwise(F.lit(0))

    df = reduced_results.select(
        "race_code",
        last(r"^[0-9]+-[0-9]+-[0-9]+$").alias("_t3"),
        last(EXACTA).alias("_t2"),
        F.when(box_at.isNull(), last(r"^[0-9]+=[0-9]+$"))
        .otherwise(F.try_element_at(F.filter(items, lambda x: x["ticket"].rlike(r"^[0-9]+=[0-9]+$") & (x["i"] < box_at)), F.lit(-1)))
        .alias("_f2"),
    )
    return df.select(
        "race_code",
        F.coalesce(yen(F.col("_t3")), F.lit(0)).cast("long").alias("payout_3tan_yen"),
        F.when(F.col("_t3").isNotNull(), pop(F.col("_t3"))).otherwise(F.lit(0)).cast("int").alias("payout_3tan_pop"),
        F.coalesce(yen(F.col("_t2")), F.lit(0)).cast("long").alias("payout_2tan_yen"),
        F.coalesce(yen(F.col("_f2")), F.lit(0)).cast("long").alias("payout_2fuku_yen"),
        F.coalesce(F.col("_t2.ticket"), F.lit("-")).alias("win_combo_2tan"),
        F.coalesce(F.col("_f2.ticket"), F.lit("-")).alias("win_combo_2fuku"),
    )


def extract_finish_order(reduced_results: DataFrame) -> DataFrame:
    """Rank or status mark per car from the result table (else the first table); last row per car wins."""
    table = F.coalesce(
        _first_table(F.col("tables"), lambda t: t["cls"].contains(RESULT_TABLE)), F.try_element_at("tables", F.lit(1))
    )
    rows = reduced_results.select("race_code", F.posexplode(table["rows"]).alias("row_pos", "row"))
    cells = F.col("row.cells")
    marks = "|".join(STATUS_MARKS)
    idx = F.sequence(F.lit(0), F.greatest(F.size(cells) - 1, F.lit(0)))

    def is_place(c):
        return c.rlike("^[0-9]+$") & F.coalesce(c.try_cast("int").between(1, 9), F.lit(False))

    rank_i = F.try_element_at(
        F.filter(idx, lambda i: is_place(F.get(cells, i)) | F.get(cells, i).rlike(f"^({marks})$")), F.lit(1)
    )
    with_rank = rows.withColumn("_ri", rank_i).filter(F.col("_ri").isNotNull())
    car_i = F.try_element_at(
        F.filter(idx, lambda i: (i != F.col("_ri")) & F.get(cells, i).rlike("^[0-9]+$")), F.lit(-1)
    )
    located = with_rank.withColumn("_ci", car_i).filter(F.col("_ci").isNotNull()).select(
        "race_code", "row_pos",
        F.get(cells, F.col("_ci")).try_cast("int").alias("car_num"),
        F.get(cells, F.col("_ri")).alias("rank"),
    ).filter(F.col("car_num").isNotNull())
    return keep_latest(located, ["race_code", "car_num"], [F.col("row_pos").desc()]).select("race_code", "car_num", "rank")


def refetch_list(known: DataFrame, cards: DataFrame, results: DataFrame, races: DataFrame, web_pages: DataFrame) -> DataFrame:
    """Known races whose card or result is missing from the archive and whose result is not in history either.

    ``attempts`` counts all stored responses for the race, whatever their status.
    """
    titled = cards.filter(F.trim(F.regexp_replace(F.coalesce("title", F.lit("")), r"(?U)\s+", " ")) != "").select("race_code").distinct()
    decided = extract_payouts(results).filter(F.col("win_combo_2tan") != "-").select("race_code").distinct()
    stored = races.filter(F.col("win_combo_2tan") != "-").select(C.race_code_from_url("url").alias("race_code")).distinct()
    tries = web_pages.select(C.race_code_from_url("url").alias("race_code")).groupBy("race_code").agg(F.count(F.lit(1)).alias("attempts"))
    open_races = known.select("race_code", "race_date").join(stored, "race_code", "left_anti")
    judged = open_races.join(titled.withColumn("_card", F.lit(True)), "race_code", "left").join(
        decided.withColumn("_result", F.lit(True)), "race_code", "left"
    )
    missing = judged.filter(F.col("_card").isNull() | F.col("_result").isNull())
    return missing.join(tries, "race_code", "left").select(
        "race_code", "race_date", F.col("_card").isNull().alias("card_missing"), F.col("_result").isNull().alias("result_missing"),
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
    )
