"""Column expressions for race data: ranks, start times, titles, weather codes.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``, so
it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status marks a rider can get instead of a finishing place: 失 (disqualified),
# 欠 (withdrew), 落 (fell), 故 (accident).
STATUS_MARKS = ("失", "欠", "落", "故")

# Round keywords in the order they are tested; the first one found in the
# title wins, so 準決勝 is shadowed by its substring 決勝.
ROUND_KEYWORDS = ("予選", "特選", "決勝", "準決勝", "選抜")
DEFAULT_ROUND = "一般"

# Segments the ticket models cover, and the model family of each.
MODELLED_SEGMENTS = ("P1", "P2-S", "P3")
FAMILY_BY_SEGMENT = {"P1": "V13", "P2-S": "V13", "P3": "V15"}

# Sentinels of the feature layer.
NO_LINE = 99
NO_RANK = 99
FIRST_START_DAYS = 30
DEFAULT_RECENT_TIME = 11.8
DEFAULT_BANK_LENGTH = 400
UNKNOWN_STRAIGHT = 50.0
UNKNOWN_PREFECTURE = "不明"
DEFAULT_FORECAST_HOUR = 15


def col_or(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rank_place(rank) -> Column:
    """Finishing place 1-9 as an integer, else null (marks, '0', empty)."""
    r = col_or(rank)
    return F.when(r.rlike("^[1-9]$"), r.cast("int"))


def rank_code(rank) -> Column:
    """Rank as a model feature: 1-9, 0 for '0' (no result yet), 99 otherwise."""
    r = col_or(rank)
    return (
        F.when(r.rlike("^[1-9]$"), r.cast("int"))
        .when(r == "0", F.lit(0))
        .otherwise(F.lit(NO_RANK))
    )


def start_minutes(start_time) -> Column:
    """Minutes after midnight of an ``H:MM`` start time, null when not parsable."""
    t = col_or(start_time)
    hh = F.regexp_extract(t, r"^(\d{1,2}):(\d{2})$", 1)
    mm = F.regexp_extract(t, r"^(\d{1,2}):(\d{2})$", 2)
    return F.when(hh != "", hh.cast("int") * 60 + mm.cast("int"))


def start_hour(start_time) -> Column:
    """Integer hour of an ``H:MM`` start time; 15 when it cannot be parsed."""
    t = col_or(start_time)
    hh = F.regexp_extract(t, r"^(\d{1,2}):(\d{2})$", 1)
    return F.when(hh != "", hh.cast("int")).otherwise(F.lit(DEFAULT_FORECAST_HOUR))


def _has_any(title: Column, words) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | title.contains(w)
    return cond


def segment(title, start_time) -> Column:
    """Race segment by ordered keyword rules; the first rule that matches wins.

    P3 women's races, P1 midnight or late races (20:30 or later), P2-S S-class,
    P2-Chal challenge, P2-A12 A-class and qualifying, else P2.
    """
    t = col_or(title)
    late = F.coalesce(start_minutes(start_time) >= 20 * 60 + 30, F.lit(False))
    return (
        F.when(_has_any(t, ("ガールズ", "L級")), F.lit("P3"))
        .when(_has_any(t, ("ミッドナイト",)) | late, F.lit("P1"))
        .when(_has_any(t, ("S級", "Ｓ級")), F.lit("P2-S"))
        .when(_has_any(t, ("チャレンジ",)), F.lit("P2-Chal"))
        .when(_has_any(t, ("A級", "Ａ級", "特選", "選抜", "予選")), F.lit("P2-A12"))
        .otherwise(F.lit("P2"))
    )


def race_round(title, keywords=ROUND_KEYWORDS) -> Column:
    """The first round keyword contained in the title, else 一般."""
    t = col_or(title)
    out = F.lit(DEFAULT_ROUND)
    for w in reversed(keywords):
        out = F.when(t.contains(w), F.lit(w)).otherwise(out)
    return out


def family(seg) -> Column:
    s = col_or(seg)
    return F.when(s.isin("P1", "P2-S"), F.lit("V13")).when(s == "P3", F.lit("V15"))


def imputed_distance(distance, bank_length, seg) -> Column:
    """Stored distance, or one implied by the bank length and segment."""
    d, b, s = col_or(distance), col_or(bank_length), col_or(seg)
    implied = (
        F.when(b.isin(333, 335), F.lit(1662))
        .when(b == 400, F.when(s.isin("P3", "P2-Chal", "P1"), F.lit(1625)).otherwise(F.lit(2025)))
        .when(b == 500, F.when(s == "P3", F.lit(1525)).otherwise(F.lit(2025)))
        .otherwise(F.lit(1625))
    )
    return F.coalesce(d.cast("int"), implied)


def weather_class(code) -> Column:
    """WMO weather code to four classes: 0 clear, 1 cloudy/other, 2 rain, 3 snow."""
    c = col_or(code)
    return (
        F.when(c.isNull(), F.lit(None).cast("int"))
        .when(c == 0, F.lit(0))
        .when(c.between(50, 69) | c.between(80, 84), F.lit(2))
        .when(c.between(70, 79) | c.between(85, 99), F.lit(3))
        .otherwise(F.lit(1))
    )


def kmh_to_ms(v) -> Column:
    """km/h to m/s, rounded half up to two decimals."""
    return F.round(col_or(v) / F.lit(3.6), 2)


def race_code_from_url(url) -> Column:
    """The 16-digit race code after ``/racedetail/`` in a URL, null when absent."""
    return F.nullif(F.regexp_extract(col_or(url), r"/racedetail/(\d{16})", 1), F.lit(""))


def combo_text(bet_type, car_a, car_b) -> Column:
    """Ticket text: 'a-b' for an exacta (2T), 'a=b' for a quinella (2F)."""
    sep = F.when(col_or(bet_type) == "2F", F.lit("=")).otherwise(F.lit("-"))
    return F.concat(col_or(car_a).cast("string"), sep, col_or(car_b).cast("string"))


def year_of(date_col) -> Column:
    return F.year(col_or(date_col)).cast("int")
