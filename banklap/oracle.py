"""SQL (DuckDB dialect) stating what the jobs return, for tests.

Each constant is one query over the stored tables registered as views under
their table names. The SQL restates each job's definition independently of
the Spark plans: it is how the tests check the plans, not how jobs run.
Jobs whose answer is approximate by design (sketches) or that parse HTML
beyond links have no entry; they are tested by bounds and round trips.
"""

from __future__ import annotations

# Shared building blocks --------------------------------------------------------------

# Newest ingest per race; exact copies count once.
_CUR = """cur AS (
  SELECT * FROM race_log
  QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY ingest_seq DESC, ingested_at DESC) = 1
)"""

# Real riders of each race's newest ingest, one row per car.
_RIDERS = """riders AS (
  SELECT e.* FROM rider_entries e
  WHERE e.existence = 1 AND EXISTS (SELECT 1 FROM cur c WHERE c.race_id = e.race_id AND c.ingest_seq = e.ingest_seq)
  QUALIFY row_number() OVER (PARTITION BY e.race_id, e.car_num ORDER BY e.ingest_seq DESC) = 1
)"""

_LATE = """coalesce(regexp_matches(start_time, '^[0-9]{1,2}:[0-9]{2}$')
      AND TRY_CAST(split_part(start_time, ':', 1) AS INT) * 60 + TRY_CAST(split_part(start_time, ':', 2) AS INT) >= 1230, false)"""

_SEG = f"""seg AS (
  SELECT c.*,
    CASE
      WHEN contains(race_title_full, 'ガールズ') OR contains(race_title_full, 'L級') THEN 'P3'
      WHEN contains(race_title_full, 'ミッドナイト') OR {_LATE} THEN 'P1'
      WHEN contains(race_title_full, 'S級') OR contains(race_title_full, 'Ｓ級') THEN 'P2-S'
      WHEN contains(race_title_full, 'チャレンジ') THEN 'P2-Chal'
      WHEN contains(race_title_full, 'A級') OR contains(race_title_full, 'Ａ級') OR contains(race_title_full, '特選')
        OR contains(race_title_full, '選抜') OR contains(race_title_full, '予選') THEN 'P2-A12'
      ELSE 'P2'
    END AS segment,
    CASE
      WHEN contains(race_title_full, '予選') THEN '予選'
      WHEN contains(race_title_full, '特選') THEN '特選'
      WHEN contains(race_title_full, '決勝') THEN '決勝'
      WHEN contains(race_title_full, '準決勝') THEN '準決勝'
      WHEN contains(race_title_full, '選抜') THEN '選抜'
      ELSE '一般'
    END AS round
  FROM cur c
)"""

_HOURLY = """latest_fc AS (
  SELECT * FROM forecasts
  QUALIFY row_number() OVER (PARTITION BY place_name, race_date ORDER BY fetched_at DESC) = 1
),
fc_hours AS (
  SELECT place_name, race_date, hourly,
    unnest(range(0, greatest(coalesce(len(hourly.wind_speed_10m_jma_seamless), 0),
                             coalesce(len(hourly.weather_code_jma_seamless), 0),
                             coalesce(len(hourly.wind_speed_10m_best_match), 0)))) AS hour
  FROM latest_fc WHERE hourly IS NOT NULL
),
hourly AS (
  SELECT place_name, race_date, CAST(hour AS INT) AS hour,
    round(hourly.wind_speed_10m_jma_seamless[hour + 1] / 3.6, 2) AS wind_jma,
    round(hourly.wind_speed_10m_best_match[hour + 1] / 3.6, 2) AS wind_best,
    CASE
      WHEN hourly.weather_code_jma_seamless[hour + 1] IS NULL THEN NULL
      WHEN hourly.weather_code_jma_seamless[hour + 1] = 0 THEN 0
      WHEN hourly.weather_code_jma_seamless[hour + 1] BETWEEN 50 AND 69
        OR hourly.weather_code_jma_seamless[hour + 1] BETWEEN 80 AND 84 THEN 2
      WHEN hourly.weather_code_jma_seamless[hour + 1] BETWEEN 70 AND 79
        OR hourly.weather_code_jma_seamless[hour + 1] BETWEEN 85 AND 99 THEN 3
      ELSE 1
    END AS weather_class
  FROM fc_hours
)"""

_GATE = f"""{_HOURLY},
gated AS (
  SELECT s.race_id, s.wind_speed AS stored_wind, h.wind_jma, h.wind_best, h.weather_class,
    (h.wind_jma IS NOT NULL AND h.wind_best IS NOT NULL AND h.weather_class IS NOT NULL) AS has_fc
  FROM seg s LEFT JOIN hourly h
    ON h.place_name = s.place_name AND h.race_date = s.race_date
   AND h.hour = coalesce(CASE WHEN regexp_matches(s.start_time, '^[0-9]{{1,2}}:[0-9]{{2}}$')
                              THEN TRY_CAST(split_part(s.start_time, ':', 1) AS INT) END, 15)
),
g AS (
  SELECT race_id, has_fc AS has_forecast,
    NOT (has_fc AND abs(CAST(wind_jma AS DOUBLE) - CAST(wind_best AS DOUBLE)) > 3.0) AS is_weather_stable,
    CASE WHEN NOT has_fc THEN 0.0
         WHEN abs(CAST(wind_jma AS DOUBLE) - CAST(wind_best AS DOUBLE)) > 3.0 THEN stored_wind
         ELSE wind_jma END AS wind_speed,
    CAST(CASE WHEN NOT has_fc THEN 1
         WHEN abs(CAST(wind_jma AS DOUBLE) - CAST(wind_best AS DOUBLE)) > 3.0 THEN 0
         ELSE weather_class END AS INT) AS weather_code
  FROM gated
)"""

_CC = """cc AS (SELECT race_id, CAST(count(*) AS INT) AS car_count FROM riders GROUP BY race_id)"""

_RANK_CODE = """CASE WHEN regexp_matches(rank, '^[1-9]$') THEN CAST(rank AS INT) WHEN rank = '0' THEN 0 ELSE 99 END"""
_RANK_PLACE = """CASE WHEN regexp_matches(rank, '^[1-9]$') THEN CAST(rank AS INT) END"""


def _eligible(gate: bool, from_date: str | None) -> str:
    conds = ["cc.car_count >= 2", "s.segment IN ('P1', 'P2-S', 'P3')"]
    if gate:
        conds.append("g.is_weather_stable")
    if from_date:
        conds.append(f"s.race_date >= DATE '{from_date}'")
    return f"""elig AS (
  SELECT s.race_id, s.race_date, s.segment, s.place_name, s.race_num,
    CASE WHEN s.segment IN ('P1', 'P2-S') THEN 'V13' ELSE 'V15' END AS family, cc.car_count
  FROM seg s JOIN g USING (race_id) JOIN cc USING (race_id)
  WHERE {' AND '.join(conds)}
)"""


def _candidates(gate: bool, from_date: str | None) -> str:
    """CTEs through ``cand`` (expected value of every candidate) and ``sel`` (selected tickets)."""
    return f"""{_CUR}, {_RIDERS}, {_SEG}, {_GATE}, {_CC}, {_eligible(gate, from_date)},
sc AS (
  SELECT r.race_id, r.car_num, coalesce(r.score, 0.0) AS s, e.family, e.segment,
    count(*) OVER w AS n, sum(coalesce(r.score, 0.0)) OVER w AS tot
  FROM riders r JOIN elig e USING (race_id)
  WINDOW w AS (PARTITION BY r.race_id)
),
pr AS (
  SELECT *, CASE WHEN tot = 0 THEN 1.0 / n ELSE s / tot END AS p_first FROM sc
),
pr2 AS (SELECT *, (1 - p_first) / (n - 1) AS p_second FROM pr),
pairs AS (
  SELECT a.race_id, a.family, a.segment, a.car_num AS car_a, b.car_num AS car_b, a.s AS sa, b.s AS sb,
    a.p_first AS fa, b.p_first AS fb, a.p_second AS sa2, b.p_second AS sb2
  FROM pr2 a JOIN pr2 b ON a.race_id = b.race_id AND a.car_num <> b.car_num
),
probs AS (
  SELECT race_id, segment, '2T' AS bet_type, car_a, car_b, sa, sb,
    CASE WHEN fa >= 1 THEN 0.0 ELSE fa * fb / (1 - fa) END AS probability
  FROM pairs WHERE family = 'V13'
  UNION ALL
  SELECT race_id, segment, '2T', car_a, car_b, sa, sb, least(1.0, fa * sb2) FROM pairs WHERE family = 'V15'
  UNION ALL
  SELECT race_id, segment, '2F', car_a, car_b, sa, sb, least(1.0, fa * sb2 + fb * sa2)
  FROM pairs WHERE family = 'V15' AND car_a < car_b
),
lo AS (
  SELECT *, exp(ln(1 + (0.753719 + 0.071347 * abs(sa - sb)) / probability)) - 1 AS pred_odds
  FROM probs WHERE probability IS NOT NULL AND probability <> 0 AND NOT isnan(probability)
),
cand AS (
  SELECT *, probability * pred_odds AS ev FROM lo
  WHERE isfinite(pred_odds) AND isfinite(probability * pred_odds)
),
sel AS (
  SELECT c.*, r.rule_id, r.stake FROM cand c JOIN bet_rules r
    ON r.segment = c.segment AND r.bet_type = c.bet_type
   AND c.pred_odds >= r.odds_min AND c.pred_odds <= r.odds_max AND c.ev >= r.ev_min
)"""


def _settle(tickets: str) -> str:
    """CTE ``settled`` over a ticket relation with race_id, bet_type, combo and stake."""
    return f"""sj AS (
  SELECT t.*, c.race_id IS NOT NULL AS found,
    CASE WHEN t.bet_type = '2T' THEN c.win_combo_2tan ELSE c.win_combo_2fuku END AS win,
    CASE WHEN t.bet_type = '2T' THEN c.payout_2tan_yen ELSE c.payout_2fuku_yen END AS pay
  FROM {tickets} t LEFT JOIN cur c ON c.race_id = t.race_id
),
settled AS (
  SELECT *,
    CASE WHEN ok THEN CAST(coalesce(stake, 0) AS DECIMAL(18, 2)) END AS actual_stake,
    CASE WHEN ok THEN odds END AS confirmed_odds,
    CASE WHEN ok THEN CASE WHEN combo = win THEN 1 ELSE 0 END END AS is_hit,
    CASE WHEN ok THEN CAST(CAST(coalesce(stake, 0) AS DECIMAL(18, 2)) * odds AS DECIMAL(18, 2)) END AS payout,
    CASE WHEN ok THEN CAST(CAST(CAST(coalesce(stake, 0) AS DECIMAL(18, 2)) * odds AS DECIMAL(18, 2))
                        - CAST(coalesce(stake, 0) AS DECIMAL(18, 2)) AS DECIMAL(18, 2)) END AS net_profit
  FROM (
    SELECT *, found AND win IS NOT NULL AND win <> '-' AS ok,
      CASE WHEN combo = win THEN CAST(CAST(pay AS DECIMAL(20, 2)) / 100 AS DECIMAL(18, 2))
           ELSE CAST(0 AS DECIMAL(18, 2)) END AS odds
    FROM sj
  )
)"""


_LEDGER_TICKETS = """lt AS (
  SELECT * EXCLUDE (actual_stake, confirmed_odds, is_hit, payout, net_profit) FROM ledger QUALIFY row_number() OVER (PARTITION BY race_id, rule_id, combo) = 1)"""

_USABLE = """usable AS (
  SELECT * FROM web_pages WHERE status = 200
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1
)"""

# Formation mentions: every car digit of line_prediction with its group and position.
_UNI_SPACE = r"\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_LINES = f"""fgroups AS (
  SELECT race_id, parts, generate_subscripts(parts, 1) AS gi, unnest(parts) AS grp
  FROM (SELECT race_id, string_split(regexp_replace(line_prediction, '[←{_UNI_SPACE}]', '', 'g'), '|') AS parts FROM cur)
),
fdigits AS (
  SELECT race_id, gi, generate_subscripts(ds, 1) AS pi, unnest(ds) AS d
  FROM (SELECT race_id, gi, regexp_extract_all(grp, '[0-9]') AS ds FROM fgroups)
),
flast AS (
  SELECT race_id, CAST(d AS INT) AS car, gi, pi FROM fdigits WHERE d <> '0'
  QUALIFY row_number() OVER (PARTITION BY race_id, CAST(d AS INT) ORDER BY gi DESC, pi DESC) = 1
),
lines AS (
  SELECT r.*, CAST(coalesce(f.gi, 99) AS INT) AS line_group, CAST(coalesce(f.pi, 99) AS INT) AS line_pos,
    CASE WHEN f.pi = 1 THEN 1 ELSE 0 END AS is_leader
  FROM riders r LEFT JOIN flast f ON f.race_id = r.race_id AND f.car = r.car_num
)"""

_PREV = f"""ps AS (
  SELECT race_id, car_num, name, race_date, place_code, rank,
    lag(race_date) OVER w AS prev_date, lag(place_code) OVER w AS prev_place_code, lag(rank_code) OVER w AS prev_rank_raw
  FROM (SELECT *, {_RANK_CODE} AS rank_code FROM riders)
  WINDOW w AS (PARTITION BY name ORDER BY race_date, car_num, race_id)
),
prev AS (
  SELECT *, CAST(coalesce(prev_rank_raw, 99) AS INT) AS prev_rank,
    CAST(coalesce(datediff('day', prev_date, race_date), 30) AS INT) AS days_since_last
  FROM ps
)"""

_HAS_RESULT = "win_combo_2tan IS NOT NULL AND win_combo_2tan <> '-'"


# Queries ---------------------------------------------------------------------------

CURRENT_RIDER_ENTRIES_SQL = f"""WITH {_CUR}, {_RIDERS}
SELECT race_id, car_num, race_date, place_code, name, area, class, leg, score, rank, {_RANK_CODE} AS rank_num
FROM riders"""

CLASSIFY_RACES_SQL = f"""WITH {_CUR}, {_SEG}
SELECT race_id, round, substr(segment, 1, 2) AS race_type, segment FROM seg"""

ENRICH_RACES_SQL = f"""WITH {_CUR}, {_SEG}
SELECT s.race_id, CAST(coalesce(b.bank_length, 400) AS INT) AS bank_length,
  coalesce(v.straight_length, 50.0) AS straight_length, coalesce(v.prefecture, '不明') AS prefecture,
  CAST(coalesce(s.distance, CASE
    WHEN coalesce(b.bank_length, 400) IN (333, 335) THEN 1662
    WHEN coalesce(b.bank_length, 400) = 400 THEN CASE WHEN s.segment IN ('P3', 'P2-Chal', 'P1') THEN 1625 ELSE 2025 END
    WHEN coalesce(b.bank_length, 400) = 500 THEN CASE WHEN s.segment = 'P3' THEN 1525 ELSE 2025 END
    ELSE 1625 END) AS INT) AS distance
FROM seg s LEFT JOIN banks b ON b.place_code = s.place_code LEFT JOIN venues v ON v.place_name = s.place_name"""

MEETING_CALENDAR_SQL = f"""WITH {_CUR},
coded AS (SELECT race_id, race_date, regexp_extract(url, '/racedetail/([0-9]{{16}})', 1) AS code FROM cur)
SELECT TRY_CAST(substr(code, 1, 2) AS INT) AS place_code,
  CAST(try_strptime(substr(code, 3, 8), '%Y%m%d') AS DATE) AS meeting_start,
  count(DISTINCT race_date) AS days, count(DISTINCT race_id) AS races,
  min(race_date) AS first_date, max(race_date) AS last_date
FROM coded GROUP BY 1, 2"""

FORECAST_HOURLY_SQL = f"""WITH {_HOURLY}
SELECT place_name, race_date, hour, wind_jma, wind_best, weather_class FROM hourly"""

GATE_WEATHER_SQL = f"""WITH {_CUR}, {_SEG}, {_GATE}
SELECT race_id, has_forecast, is_weather_stable, wind_speed, weather_code FROM g"""

FORECAST_DISAGREEMENT_SQL = f"""WITH {_CUR}, {_SEG}, {_GATE}
SELECT s.place_name, CAST(date_trunc('month', s.race_date) AS DATE) AS month, count(*) AS races,
  count(*) FILTER (WHERE NOT g.is_weather_stable) AS unstable,
  count(*) FILTER (WHERE NOT g.is_weather_stable) / count(*) AS share
FROM seg s JOIN g USING (race_id) WHERE g.has_forecast GROUP BY 1, 2"""

PREVIOUS_START_SQL = f"""WITH {_CUR}, {_RIDERS}, {_PREV}
SELECT race_id, car_num, name, prev_date, prev_place_code, prev_rank, days_since_last FROM prev"""

SERIES_FORM_SQL = f"""WITH {_CUR}, {_RIDERS}, {_PREV}
SELECT race_id, car_num,
  CAST(CASE WHEN prev_date IS NOT NULL AND prev_place_code = place_code AND days_since_last <= 3
            THEN prev_rank ELSE 99 END AS INT) AS series_prev_rank
FROM prev"""

SCORE_ZSCORE_SQL = f"""WITH {_CUR}, {_RIDERS},
z AS (SELECT race_id, car_num, coalesce(score, 0.0) AS s FROM riders)
SELECT race_id, car_num,
  CASE WHEN max(s) OVER w = min(s) OVER w THEN 0.0 ELSE (s - avg(s) OVER w) / stddev_pop(s) OVER w END AS score_z
FROM z WINDOW w AS (PARTITION BY race_id)"""

EXPLODE_FORMATIONS_SQL = f"""WITH {_CUR}, {_RIDERS}, {_LINES}
SELECT race_id, car_num, line_group, line_pos, is_leader FROM lines"""

LINE_STRENGTH_SQL = f"""WITH {_CUR}, {_RIDERS}, {_LINES}
SELECT race_id, car_num,
  CASE WHEN line_group = 99 THEN coalesce(score, 0.0)
       ELSE avg(coalesce(score, 0.0)) OVER (PARTITION BY race_id, line_group) END AS line_score_mean
FROM lines"""

MEAN_RECENT_TIME_SQL = f"""WITH {_CUR}, {_RIDERS},
t AS (SELECT race_id, car_num, regexp_extract_all(coalesce(prev_results, ''), '[0-9]+\\.[0-9]+') AS ts FROM riders)
SELECT race_id, car_num,
  CASE WHEN len(ts) > 0 THEN list_sum(list_transform(ts, lambda x: CAST(x AS DOUBLE))) / len(ts) ELSE 11.8 END AS avg_3furlong
FROM t"""

RIDER_INTERACTIONS_SQL = f"""WITH {_CUR}, {_RIDERS}, {_CC}
SELECT r.race_id, r.car_num, CASE WHEN cc.car_count = 9 THEN 1 ELSE 0 END AS is_9car_race,
  CAST(coalesce(b.bank_length, 400) AS BIGINT) * r.kimari_nige AS bank_nige_cross,
  CASE WHEN r.area = coalesce(v.prefecture, '不明') THEN 1 ELSE 0 END AS is_home
FROM riders r JOIN cur c ON c.race_id = r.race_id JOIN cc ON cc.race_id = r.race_id
LEFT JOIN banks b ON b.place_code = c.place_code LEFT JOIN venues v ON v.place_name = c.place_name"""


def _code(col: str) -> str:
    return f"""d_{col} AS (
  SELECT car_num, v, CAST(dense_rank() OVER (PARTITION BY car_num ORDER BY v) - 1 AS INT) AS code
  FROM (SELECT DISTINCT car_num, "{col}" AS v FROM riders WHERE "{col}" IS NOT NULL AND "{col}" <> '')
)"""


ENCODE_CATEGORIES_SQL = f"""WITH {_CUR}, {_RIDERS}, {_code('class')}, {_code('leg')}, {_code('area')}
SELECT r.race_id, r.car_num, coalesce(a.code, -1) AS class_code, coalesce(b.code, -1) AS leg_code,
  coalesce(c.code, -1) AS area_code
FROM riders r
LEFT JOIN d_class a ON a.car_num = r.car_num AND a.v = r.class
LEFT JOIN d_leg b ON b.car_num = r.car_num AND b.v = r.leg
LEFT JOIN d_area c ON c.car_num = r.car_num AND c.v = r.area"""

RIDER_CAREER_STATS_SQL = f"""WITH {_CUR}, {_RIDERS},
p AS (SELECT *, {_RANK_PLACE} AS place FROM riders)
SELECT name, CAST(year(race_date) AS INT) AS year, count(*) AS starts,
  count(*) FILTER (WHERE place = 1) AS wins, count(*) FILTER (WHERE place <= 2) AS top2,
  count(*) FILTER (WHERE place <= 3) AS top3, count(place) AS finished, avg(score) AS mean_score
FROM p GROUP BY 1, 2"""

FAVOURITE_WIN_RATE_SQL = f"""WITH {_CUR}, {_RIDERS}, {_SEG}, {_CC},
fav AS (
  SELECT race_id, {_RANK_PLACE} AS place FROM riders WHERE score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY score DESC, car_num) = 1
)
SELECT s.segment, cc.car_count, count(*) AS races,
  count(*) FILTER (WHERE f.place = 1) AS favourite_wins,
  count(*) FILTER (WHERE f.place = 1) / count(*) AS win_rate
FROM seg s JOIN cc USING (race_id) LEFT JOIN fav f USING (race_id)
WHERE {_HAS_RESULT} AND cc.car_count >= 2 GROUP BY 1, 2"""

LINE_POSITION_WIN_RATE_SQL = f"""WITH {_CUR}, {_RIDERS}, {_LINES},
p AS (SELECT l.line_pos, {_RANK_PLACE} AS place FROM lines l JOIN cur c ON c.race_id = l.race_id
      WHERE c.win_combo_2tan IS NOT NULL AND c.win_combo_2tan <> '-')
SELECT line_pos, count(*) AS starts, count(*) FILTER (WHERE place = 1) AS wins,
  count(*) FILTER (WHERE place <= 2) AS top2, count(*) FILTER (WHERE place = 1) / count(*) AS win_rate
FROM p GROUP BY 1"""

VENUE_PAYOUT_STATS_SQL = f"""WITH {_CUR}
SELECT place_code, CAST(year(race_date) AS INT) AS year, count(*) AS races, avg(payout_2tan_yen) AS mean_2tan,
  max(payout_2tan_yen) AS max_2tan, avg(payout_2fuku_yen) AS mean_2fuku,
  count(*) FILTER (WHERE payout_2tan_yen >= 10000) AS upsets
FROM cur WHERE {_HAS_RESULT} GROUP BY 1, 2"""

TOP_PAYOUTS_PER_VENUE_SQL = f"""WITH {_CUR},
r AS (SELECT place_code, CAST(year(race_date) AS INT) AS year, race_id, payout_2tan_yen, win_combo_2tan,
        CAST(row_number() OVER (PARTITION BY place_code, year(race_date) ORDER BY payout_2tan_yen DESC, race_id) AS INT) AS pos
      FROM cur WHERE {_HAS_RESULT})
SELECT place_code, year, pos, race_id, payout_2tan_yen, win_combo_2tan FROM r WHERE pos <= 3"""

REST_DAY_PROFILE_SQL = f"""WITH {_CUR}, {_RIDERS}, {_PREV},
b AS (
  SELECT CASE WHEN days_since_last <= 0 THEN '0' WHEN days_since_last <= 3 THEN '1-3'
              WHEN days_since_last <= 7 THEN '4-7' WHEN days_since_last <= 14 THEN '8-14'
              WHEN days_since_last <= 30 THEN '15-30' ELSE '31+' END AS rest_bucket,
    {_RANK_PLACE} AS place
  FROM prev p WHERE EXISTS (SELECT 1 FROM cur c WHERE c.race_id = p.race_id
                            AND c.win_combo_2tan IS NOT NULL AND c.win_combo_2tan <> '-')
)
SELECT rest_bucket, count(*) AS starts, count(*) FILTER (WHERE place = 1) AS wins,
  count(*) FILTER (WHERE place = 1) / count(*) AS win_rate
FROM b GROUP BY 1"""

STATUS_MARK_COUNTS_SQL = f"""WITH {_CUR}, {_RIDERS}
SELECT name, count(*) FILTER (WHERE rank = '失') AS n_shi, count(*) FILTER (WHERE rank = '欠') AS n_ketsu,
  count(*) FILTER (WHERE rank = '落') AS n_raku, count(*) FILTER (WHERE rank = '故') AS n_ko, count(*) AS starts
FROM riders GROUP BY name HAVING count(*) FILTER (WHERE rank IN ('失', '欠', '落', '故')) > 0"""

LATE_INGEST_REPORT_SQL = """WITH copies AS (SELECT *, count(*) AS n FROM race_log GROUP BY ALL),
corr AS (SELECT race_id, count(DISTINCT ingest_seq) > 1 AS corrected FROM race_log GROUP BY race_id),
b AS (
  SELECT c.race_id, c.n, k.corrected,
    CASE WHEN lag_days <= 1 THEN '0-1' WHEN lag_days <= 7 THEN '2-7' WHEN lag_days <= 30 THEN '8-30' ELSE '31+' END AS lag_bucket
  FROM (SELECT *, datediff('day', race_date, CAST(timezone('UTC', ingested_at) AS DATE)) AS lag_days FROM copies) c
  JOIN corr k USING (race_id)
)
SELECT lag_bucket, CAST(sum(n) AS BIGINT) AS rows, count(DISTINCT race_id) AS races,
  count(DISTINCT race_id) FILTER (WHERE corrected) AS corrected, CAST(sum(n - 1) AS BIGINT) AS replayed
FROM b GROUP BY 1"""

PAGE_FETCH_HEALTH_SQL = """WITH u AS (
  SELECT race_date, kind, url, count(*) AS n, count(*) FILTER (WHERE status <> 200) AS err,
    count(*) FILTER (WHERE html = '') AS empty
  FROM web_pages GROUP BY 1, 2, 3
)
SELECT race_date, kind, CAST(sum(n) AS BIGINT) AS fetches, CAST(sum(err) AS BIGINT) AS errors, count(*) AS urls,
  count(*) FILTER (WHERE n > 1) AS refetched, CAST(sum(empty) AS BIGINT) AS empty_bodies
FROM u GROUP BY 1, 2"""

QUARANTINE_BAD_ROWS_SQL = f"""WITH r AS (SELECT * FROM rider_entries WHERE existence = 1),
checks AS (
  SELECT race_id, car_num, ingest_seq, 'car' AS reason FROM r WHERE NOT coalesce(car_num BETWEEN 1 AND 9, false)
  UNION SELECT race_id, car_num, ingest_seq, 'name' FROM r
    WHERE name IS NULL OR regexp_replace(name, '[{_UNI_SPACE}]', '', 'g') = ''
  UNION SELECT race_id, car_num, ingest_seq, 'score' FROM r WHERE score IS NULL
  UNION SELECT race_id, car_num, ingest_seq, 'age' FROM r WHERE age IS NULL
  UNION SELECT race_id, car_num, ingest_seq, 'rank' FROM r
    WHERE NOT coalesce(regexp_matches(rank, '^([0-9]|失|欠|落|故)$'), false)
)
SELECT DISTINCT race_id, car_num, ingest_seq, reason FROM checks"""

UPSERT_RACE_HISTORY_SQL = f"""WITH {_CUR}
SELECT race_id, race_date, url, place_code, place_name, race_num, race_title_full, distance, start_time,
  payout_3tan_yen, payout_3tan_pop, payout_2tan_yen, payout_2fuku_yen, line_prediction, weather, wind_speed,
  win_combo_2tan, win_combo_2fuku, ingest_seq, ingested_at
FROM cur WHERE race_date < DATE '2026-06-30'"""

PENDING_DATES_SQL = """WITH l AS (SELECT max(race_date) AS latest FROM race_log),
s AS (SELECT CASE WHEN latest IS NULL THEN DATE '2026-07-03' - INTERVAL 1 DAY
                  WHEN latest >= DATE '2026-07-03' THEN DATE '2026-07-03'
                  ELSE latest + INTERVAL 1 DAY END AS start FROM l)
SELECT CAST(unnest(generate_series(CAST(start AS TIMESTAMP), TIMESTAMP '2026-07-03', INTERVAL 1 DAY)) AS DATE) AS pending_date
FROM s"""

PUBLISH_HISTORY_SQL = f"""WITH {_CUR}
SELECT count(*) AS rows, max(race_date) AS max_date, count(*) >= 1 AS published FROM cur"""

APPEND_TICKETS_ONCE_SQL = """SELECT race_id, bet_type, combo, rule_id, race_date, probability, pred_odds, ev, stake
FROM ledger QUALIFY row_number() OVER (PARTITION BY race_id, bet_type, combo, rule_id) = 1"""

READ_LEDGER_DATES_SQL = """SELECT race_id, rule_id, race_date, bet_type, combo, stake, is_hit FROM ledger
WHERE race_date BETWEEN DATE '2020-01-01' AND DATE '2026-06-30'"""

SETTLE_LEDGER_SQL = f"""WITH {_CUR}, {_LEDGER_TICKETS}, {_settle('lt')}
SELECT race_id, rule_id, combo, bet_type, stake, actual_stake, confirmed_odds, is_hit, payout, net_profit FROM settled"""

LEDGER_SETTLE_STREAM_SQL = f"""WITH {_CUR}, {_LEDGER_TICKETS}, {_settle('lt')}
SELECT race_id, rule_id, combo, is_hit, payout, net_profit FROM settled"""

LEDGER_RETURNS_BY_MONTH_SQL = f"""WITH {_CUR}, {_LEDGER_TICKETS}, {_settle('lt')}
SELECT rule_id, CAST(date_trunc('month', race_date) AS DATE) AS month, count(*) AS tickets,
  count(*) FILTER (WHERE is_hit IS NULL) AS open_tickets, count(*) FILTER (WHERE is_hit = 1) AS hits,
  CAST(coalesce(sum(actual_stake), 0) AS DECIMAL(18, 2)) AS stake_total,
  CAST(coalesce(sum(net_profit), 0) AS DECIMAL(18, 2)) AS profit_total
FROM settled GROUP BY 1, 2"""

INGEST_RESULTS_STREAM_SQL = f"""WITH {_CUR}
SELECT race_id, race_date, ingest_seq, win_combo_2tan, win_combo_2fuku, payout_2tan_yen, payout_2fuku_yen FROM cur"""

ELIGIBLE_RACES_SQL = f"""WITH {_CUR}, {_RIDERS}, {_SEG}, {_GATE}, {_CC}, {_eligible(True, '2020-01-01')}
SELECT race_id, segment, family, car_count FROM elig"""

ORDERED_PAIRS_SQL = f"""WITH {_CUR}, {_RIDERS}, {_SEG}, {_GATE}, {_CC}, {_eligible(True, '2020-01-01')},
er AS (SELECT r.race_id, r.car_num FROM riders r JOIN elig USING (race_id))
SELECT a.race_id, a.car_num AS car_a, b.car_num AS car_b FROM er a JOIN er b ON a.race_id = b.race_id AND a.car_num <> b.car_num"""

UNORDERED_PAIRS_SQL = f"""WITH {_CUR}, {_RIDERS}, {_SEG}, {_GATE}, {_CC}, {_eligible(True, '2020-01-01')},
er AS (SELECT r.race_id, r.car_num FROM riders r JOIN elig USING (race_id) WHERE elig.segment = 'P3')
SELECT a.race_id, a.car_num AS car_a, b.car_num AS car_b, 1 AS is_2f
FROM er a JOIN er b ON a.race_id = b.race_id AND a.car_num < b.car_num"""

HARVILLE_EXACTA_SQL = f"""WITH {_candidates(True, '2020-01-01')}
SELECT race_id, car_a, car_b, probability FROM probs WHERE segment IN ('P1', 'P2-S')"""

PLACING_PROBABILITIES_SQL = f"""WITH {_candidates(True, '2020-01-01')}
SELECT race_id, bet_type, car_a, car_b, probability FROM probs WHERE segment = 'P3'"""

EXPECTED_VALUE_SQL = f"""WITH {_candidates(True, '2020-01-01')}
SELECT race_id, bet_type, car_a, car_b, probability, pred_odds, ev FROM cand"""

SELECT_TICKETS_SQL = f"""WITH {_candidates(True, '2020-01-01')}
SELECT race_id, bet_type, car_a, car_b, rule_id, stake, pred_odds, ev FROM sel"""

TICKET_EXPORT_FORMAT_SQL = f"""WITH {_candidates(True, '2020-01-01')}
SELECT s.race_id, s.rule_id,
  CAST(s.car_a AS VARCHAR) || CASE WHEN s.bet_type = '2F' THEN '=' ELSE '-' END || CAST(s.car_b AS VARCHAR) AS combo,
  strftime(e.race_date, '%Y/%m/%d') AS date_text,
  CASE WHEN s.bet_type = '2F' THEN '2複' ELSE '2単' END AS bet_label,
  printf('%.1f', round(s.probability * 100, 1)) || '%' AS prob_text,
  printf('%.1f', round(s.pred_odds, 1)) AS odds_text,
  printf('%.2f', round(s.ev, 2)) AS ev_text
FROM sel s JOIN elig e USING (race_id)"""

_BACKTEST = f"""{_candidates(False, None)},
tk AS (
  SELECT s.*, CAST(s.car_a AS VARCHAR) || CASE WHEN s.bet_type = '2F' THEN '=' ELSE '-' END || CAST(s.car_b AS VARCHAR) AS combo
  FROM sel s
),
{_settle('tk')}"""

EXACTA_SLICE_SQL = f"""WITH {_BACKTEST}
SELECT race_id, car_a, car_b, rule_id, stake, is_hit, payout FROM settled
WHERE rule_id IN (1, 2, 3) AND bet_type = '2T'"""

BACKTEST_RULE_RETURNS_SQL = f"""WITH {_BACKTEST}
SELECT s.rule_id, CAST(year(c.race_date) AS INT) AS year, count(*) AS tickets, count(*) FILTER (WHERE s.is_hit = 1) AS hits,
  CAST(sum(s.actual_stake) AS DECIMAL(18, 2)) AS stake_total, CAST(sum(s.payout) AS DECIMAL(18, 2)) AS return_total,
  CASE WHEN sum(s.actual_stake) <> 0 THEN CAST(sum(s.payout) AS DOUBLE) / CAST(sum(s.actual_stake) AS DOUBLE) END AS roi
FROM settled s JOIN cur c ON c.race_id = s.race_id WHERE s.is_hit IS NOT NULL GROUP BY 1, 2"""

EV_BAND_CALIBRATION_SQL = f"""WITH {_BACKTEST}
SELECT segment, bet_type,
  CASE WHEN ev < 1.5 THEN '1-1.5' WHEN ev < 2 THEN '1.5-2' WHEN ev < 3 THEN '2-3' WHEN ev < 5 THEN '3-5' ELSE '5+' END AS ev_band,
  count(*) AS tickets, count(*) FILTER (WHERE is_hit = 1) AS hits, avg(ev) AS mean_ev,
  CAST(sum(actual_stake) AS DECIMAL(18, 2)) AS stake_total, CAST(sum(payout) AS DECIMAL(18, 2)) AS return_total,
  count(*) FILTER (WHERE is_hit = 1) / count(*) AS hit_rate,
  CASE WHEN sum(actual_stake) <> 0 THEN CAST(sum(payout) AS DOUBLE) / CAST(sum(actual_stake) AS DOUBLE) END AS roi
FROM settled WHERE is_hit IS NOT NULL GROUP BY 1, 2, 3"""

LEADER_WIN_RATE_BY_WEATHER_SQL = f"""WITH {_CUR}, {_RIDERS}, {_LINES},
p AS (
  SELECT c.weather,
    CASE WHEN c.wind_speed IS NULL THEN 'unknown' WHEN c.wind_speed < 2 THEN '0-2' WHEN c.wind_speed < 4 THEN '2-4'
         ELSE '4+' END AS wind_band,
    l.is_leader, {_RANK_PLACE} AS place
  FROM lines l JOIN cur c ON c.race_id = l.race_id
  WHERE c.win_combo_2tan IS NOT NULL AND c.win_combo_2tan <> '-'
)
SELECT weather, wind_band, is_leader, count(*) AS starts, count(*) FILTER (WHERE place = 1) AS wins,
  count(*) FILTER (WHERE place = 1) / count(*) AS win_rate
FROM p GROUP BY 1, 2, 3"""

DAILY_SUMMARY_SQL = f"""WITH {_candidates(True, '2020-01-01')},
days AS (SELECT DISTINCT race_date FROM elig),
best AS (SELECT e.race_date, max(c.ev) AS m FROM cand c JOIN elig e USING (race_id) GROUP BY 1),
cnt AS (SELECT e.race_date, count(*) AS n FROM sel s JOIN elig e USING (race_id) GROUP BY 1)
SELECT d.race_date, coalesce(cnt.n, 0) AS tickets, greatest(coalesce(best.m, 0.0), 0.0) AS max_ev
FROM days d LEFT JOIN best USING (race_date) LEFT JOIN cnt USING (race_date)"""

_VERDICTS = f"""{_candidates(True, '2020-01-01')},
tl AS (
  SELECT race_id, list(CAST(car_a AS VARCHAR) || CASE WHEN bet_type = '2F' THEN '=' ELSE '-' END || CAST(car_b AS VARCHAR)
                       ORDER BY car_a, car_b, bet_type) AS tickets
  FROM sel GROUP BY race_id
),
v AS (
  SELECT s.race_id, s.race_date, s.place_name, s.race_num,
    CASE WHEN NOT g.is_weather_stable THEN 'unstable'
         WHEN coalesce(cc.car_count, 0) < 2 THEN 'few_riders'
         WHEN tl.tickets IS NOT NULL THEN 'buy' ELSE 'not_met' END AS category,
    s.segment IN ('P1', 'P2-S', 'P3') AS is_modelled,
    CASE WHEN NOT g.is_weather_stable OR coalesce(cc.car_count, 0) < 2 OR tl.tickets IS NULL
         THEN CAST([] AS VARCHAR[]) ELSE tl.tickets END AS tickets
  FROM seg s JOIN g USING (race_id) LEFT JOIN cc USING (race_id) LEFT JOIN tl USING (race_id)
)"""

RACE_VERDICTS_SQL = f"""WITH {_VERDICTS}
SELECT race_id, category, is_modelled, tickets FROM v"""

VERDICT_REPORT_SQL = f"""WITH {_VERDICTS}
SELECT race_date, place_name, race_num, category, count(*) OVER (PARTITION BY race_date, place_name) AS venue_races
FROM v ORDER BY race_date, place_name, race_num"""

ARCHIVED_RESPONSES_SQL = f"""WITH {_USABLE},
rej AS (SELECT url, count(*) AS n FROM web_pages WHERE status <> 200 GROUP BY url)
SELECT u.url, u.race_date,
  CASE WHEN contains(u.url, 'pageType=showResult') THEN 'result' WHEN contains(u.url, '/racedetail/') THEN 'card'
       WHEN contains(u.url, '/kaisai/') THEN 'index' ELSE 'other' END AS kind_from_url,
  u.fetched_at, u.html, coalesce(rej.n, 0) AS rejected_fetches
FROM usable u LEFT JOIN rej USING (url)"""

DISCOVER_RACES_SQL = f"""WITH {_USABLE},
links AS (
  SELECT race_date, unnest(regexp_extract_all(html, '<a[^>]*href="([^"]*)"', 1)) AS href
  FROM usable WHERE contains(url, '/kaisai/')
),
coded AS (
  SELECT race_date, regexp_extract(href, '/racedetail/([0-9]{{16}})', 1) AS race_code FROM links
),
dated AS (
  SELECT *, CAST(try_strptime(substr(race_code, 3, 8), '%Y%m%d') AS DATE)
                + CAST(substr(race_code, 11, 2) AS INT) - 1 AS code_date
  FROM coded WHERE race_code <> ''
)
SELECT DISTINCT race_code, race_date, CAST(substr(race_code, 1, 2) AS INT) AS place_code,
  CAST(substr(race_code, 15, 2) AS INT) AS race_num
FROM dated WHERE code_date = race_date"""


FORECAST_ACCURACY_SQL = f"""WITH {_CUR}, {_HOURLY},
r AS (SELECT *, coalesce(CASE WHEN regexp_matches(start_time, '^[0-9]{{1,2}}:[0-9]{{2}}$')
        THEN TRY_CAST(split_part(start_time, ':', 1) AS INT) END, 15) AS h
      FROM cur WHERE weather <> '' AND wind_speed IS NOT NULL),
m AS (SELECT r.place_name, r.wind_speed AS w, f.wind_jma AS j, f.wind_best AS b
      FROM r JOIN hourly f ON f.place_name = r.place_name AND f.race_date = r.race_date AND f.hour = r.h
      WHERE f.wind_jma IS NOT NULL AND f.wind_best IS NOT NULL)
SELECT place_name, count(*) AS races, avg(abs(j - w)) AS mae_jma, avg(abs(b - w)) AS mae_best,
  count(*) FILTER (WHERE abs(j - b) <= 3.0) AS stable_races, avg(abs(j - w)) FILTER (WHERE abs(j - b) <= 3.0) AS mae_jma_stable
FROM m GROUP BY 1"""

RIDER_PAIR_HISTORY_SQL = f"""WITH {_CUR}, {_RIDERS}, {_LINES},
p AS (SELECT least(a.name, b.name) AS name_a, greatest(a.name, b.name) AS name_b, CAST(year(c.race_date) AS INT) AS year,
        (a.rank = '1' AND b.rank = '2') OR (a.rank = '2' AND b.rank = '1') AS hit
      FROM lines a JOIN lines b ON a.race_id = b.race_id AND a.car_num < b.car_num AND a.line_group = b.line_group
      JOIN cur c ON c.race_id = a.race_id WHERE a.line_group <> 99 AND c.win_combo_2tan <> '-')
SELECT name_a, name_b, year, count(*) AS races, count(*) FILTER (WHERE hit) AS one_two,
  count(*) FILTER (WHERE hit) / count(*) AS one_two_rate
FROM p GROUP BY 1, 2, 3"""

COERCE_COLUMNS_SQL = f"""WITH {_CUR}, {_RIDERS}
SELECT r.race_id, r.car_num, CAST(coalesce(c.distance, 2025) AS DOUBLE) AS distance_num, coalesce(c.wind_speed, 0.0) AS wind_speed,
  coalesce(r.score, 0.0) AS c_score, {", ".join(f"coalesce(CAST(r.{c} AS DOUBLE), 0.0) AS {c}" for c in
      ("win", "ren2", "b", "kimari_nige", "kimari_makuri", "kimari_sashi", "kimari_mark", "age"))},
  CASE WHEN regexp_matches(trim(r.grad), '^[0-9]+$') THEN CAST(trim(r.grad) AS DOUBLE) ELSE 0.0 END AS grad_num
FROM riders r JOIN cur c ON c.race_id = r.race_id"""

FORM_AS_KNOWN_SQL = f"""WITH {_CUR}, {_RIDERS},
ingests AS (
  SELECT race_id, ingest_seq, min(CAST(timezone('UTC', ingested_at) AS DATE)) AS arrived FROM race_log GROUP BY ALL
),
days AS (SELECT DISTINCT race_date AS day FROM riders),
newest AS (
  SELECT d.day, i.race_id, max(i.ingest_seq) AS ingest_seq FROM days d JOIN ingests i ON i.arrived <= d.day GROUP BY ALL
),
known AS (
  SELECT DISTINCT n.day, e.name, e.race_date, e.car_num, e.race_id, e.place_code, {_RANK_CODE} AS code
  FROM newest n JOIN rider_entries e USING (race_id, ingest_seq) WHERE e.existence = 1 AND e.race_date < n.day
  UNION ALL SELECT race_date, name, race_date, car_num, race_id, place_code, 0 FROM riders
),
before AS (
  SELECT r.race_id, r.car_num, r.race_date, r.place_code, k.race_date AS pd, k.place_code AS pp, k.code
  FROM riders r LEFT JOIN known k ON k.day = r.race_date AND k.name = r.name
   AND (k.race_date, k.car_num, k.race_id) < (r.race_date, r.car_num, r.race_id)
  QUALIFY row_number() OVER (PARTITION BY r.race_id, r.car_num ORDER BY k.race_date DESC NULLS LAST, k.car_num DESC, k.race_id DESC) = 1
)
SELECT race_id, car_num, pd AS prev_date, pp AS prev_place_code, CAST(coalesce(code, 99) AS INT) AS prev_rank,
  CAST(coalesce(race_date - pd, 30) AS INT) AS days_since_last,
  CAST(CASE WHEN pp = place_code AND race_date - pd <= 3 THEN code ELSE 99 END AS INT) AS series_prev_rank
FROM before"""

REPLAY_DAILY_LEDGER_SQL = f"""WITH {_LEDGER_TICKETS},
entered AS (SELECT *, CAST(timezone('UTC', logged_at) AS DATE) AS day FROM lt),
arrived AS (SELECT DISTINCT * EXCLUDE ingested_at, CAST(timezone('UTC', ingested_at) AS DATE) AS day FROM race_log),
days AS (SELECT day FROM entered UNION SELECT day FROM arrived),
cur AS (
  SELECT d.day || a.race_id AS race_id, a.* EXCLUDE (race_id, day) FROM days d JOIN arrived a ON a.day <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.day, a.race_id ORDER BY a.ingest_seq DESC) = 1
),
held AS (
  SELECT d.day AS run_date, d.day || e.race_id AS race_id, e.race_id || '/' || e.rule_id || '/' || e.combo AS ticket, e.day AS entry,
    e.bet_type, e.combo, e.stake FROM days d JOIN entered e ON e.day <= d.day
),
{_settle("held")},
steps AS (
  SELECT *, row(actual_stake, confirmed_odds, is_hit, payout, net_profit)::VARCHAR AS state, lag(state) OVER w AS old, lag(is_hit) OVER w AS old_hit
  FROM settled WINDOW w AS (PARTITION BY ticket ORDER BY run_date)
),
accounts AS (
  SELECT run_date, count(*) FILTER (run_date = entry) AS appended, count(*) FILTER (is_hit IS NOT NULL AND old_hit IS NULL) AS settled,
    count(*) FILTER (old_hit IS NOT NULL AND state <> old) AS resettled, count(*) FILTER (is_hit IS NULL) AS open_tickets,
    CAST(coalesce(sum(net_profit), 0) AS DECIMAL(18, 2)) AS balance
  FROM steps GROUP BY run_date
)
SELECT * FROM accounts WHERE appended + settled + resettled > 0"""

NAMESAKE_AUDIT_SQL = f"""WITH {_CUR}, {_RIDERS},
p AS (SELECT *, regexp_replace(name, '[\\s\u3000]+', '', 'g') AS clean_name FROM riders),
l AS (SELECT *, lag(race_id || '#' || car_num) OVER (PARTITION BY name ORDER BY race_date, car_num, race_id) AS by_name,
        lag(race_id || '#' || car_num) OVER (PARTITION BY clean_name, grad ORDER BY race_date, car_num, race_id) AS by_person
      FROM p)
SELECT clean_name, count(DISTINCT grad) AS riders, count(DISTINCT name) AS spellings, count(*) AS starts,
  count(*) FILTER (WHERE by_name IS DISTINCT FROM by_person) AS wrong_links
FROM l GROUP BY 1 HAVING count(DISTINCT grad) > 1 OR count(DISTINCT name) > 1"""

RULE_DRAWDOWNS_SQL = f"""WITH {_CUR}, {_LEDGER_TICKETS}, {_settle('lt')},
d AS (SELECT rule_id, race_date, sum(net_profit) AS gain, max(is_hit) AS hit FROM settled WHERE is_hit IS NOT NULL GROUP BY 1, 2),
b AS (SELECT a.rule_id, a.race_date, a.hit, (SELECT sum(gain) FROM d x WHERE x.rule_id = a.rule_id AND x.race_date <= a.race_date) AS balance FROM d a),
f AS (SELECT b.*, greatest(0, coalesce((SELECT max(balance) FROM b x WHERE x.rule_id = b.rule_id AND x.race_date < b.race_date), 0)) AS peak FROM b),
m AS (SELECT rule_id, greatest(0, max(peak - balance)) AS deepest FROM f GROUP BY 1),
t AS (SELECT m.rule_id, m.deepest, min(f.race_date) AS trough, any_value(f.peak) AS peak
      FROM m LEFT JOIN f ON f.rule_id = m.rule_id AND m.deepest > 0 AND f.peak - f.balance = m.deepest
      GROUP BY 1, 2),
p AS (SELECT t.rule_id, max(f.race_date) AS peak_date FROM t JOIN f ON f.rule_id = t.rule_id AND f.race_date < t.trough
      WHERE f.balance = (SELECT greatest(0, max(x.balance)) FROM b x WHERE x.rule_id = t.rule_id AND x.race_date < t.trough)
      GROUP BY 1),
r AS (SELECT a.rule_id, (SELECT count(*) FROM d x WHERE x.rule_id = a.rule_id AND x.race_date <= a.race_date
          AND x.race_date > coalesce((SELECT max(h.race_date) FROM d h WHERE h.rule_id = a.rule_id AND h.hit = 1 AND h.race_date <= a.race_date), DATE '0001-01-01')) AS dry
      FROM d a)
SELECT t.rule_id, CAST((SELECT sum(gain) FROM d WHERE d.rule_id = t.rule_id) AS DECIMAL(18, 2)) AS profit,
  CAST(t.deepest AS DECIMAL(18, 2)) AS max_drawdown, p.peak_date, t.trough AS trough_date,
  (SELECT max(dry) FROM r WHERE r.rule_id = t.rule_id) AS dry_days
FROM t LEFT JOIN p USING (rule_id)"""

CORPUS_MIXTURE_REPORT_SQL = """WITH s AS (SELECT DISTINCT doc_id, copies FROM corpus_sample),
d AS (SELECT c.*, coalesce(n_tokens, 0) AS n, coalesce(n_tokens, 0) * coalesce(copies, 0) AS m FROM corpus_docs c LEFT JOIN s USING (doc_id)),
v AS (SELECT 'source' AS dimension, coalesce(source, '') AS value, n, m FROM d
      UNION ALL SELECT 'lang', coalesce(lang, ''), n, m FROM d UNION ALL SELECT 'topic', coalesce(topic, ''), n, m FROM d
      UNION ALL SELECT dimension, value, 0, 0 FROM mix_targets),
g AS (SELECT dimension, value, CAST(sum(n) AS BIGINT) AS tokens_before, CAST(sum(m) AS BIGINT) AS tokens_after FROM v GROUP BY 1, 2),
a AS (SELECT nullif(sum(n), 0) AS n, nullif(sum(m), 0) AS m FROM d),
t AS (SELECT DISTINCT dimension, value, share FROM mix_targets)
SELECT dimension, value, tokens_before, tokens_after, tokens_before / a.n AS share_before, tokens_after / a.m AS share_after,
  t.share AS target_share, tokens_after / a.m - t.share AS gap
FROM g CROSS JOIN a LEFT JOIN t USING (dimension, value)"""

ORACLE_SQL: dict[str, str] = {
    "rule_drawdowns": RULE_DRAWDOWNS_SQL,
    "corpus_mixture_report": CORPUS_MIXTURE_REPORT_SQL,
    "namesake_audit": NAMESAKE_AUDIT_SQL,
    "replay_daily_ledger": REPLAY_DAILY_LEDGER_SQL,
    "form_as_known": FORM_AS_KNOWN_SQL,
    "forecast_accuracy": FORECAST_ACCURACY_SQL,
    "rider_pair_history": RIDER_PAIR_HISTORY_SQL,
    "coerce_columns": COERCE_COLUMNS_SQL,
    "exacta_slice": EXACTA_SLICE_SQL,
    "current_rider_entries": CURRENT_RIDER_ENTRIES_SQL,
    "classify_races": CLASSIFY_RACES_SQL,
    "enrich_races": ENRICH_RACES_SQL,
    "meeting_calendar": MEETING_CALENDAR_SQL,
    "pending_dates": PENDING_DATES_SQL,
    "upsert_race_history": UPSERT_RACE_HISTORY_SQL,
    "publish_history": PUBLISH_HISTORY_SQL,
    "quarantine_bad_rows": QUARANTINE_BAD_ROWS_SQL,
    "forecast_hourly": FORECAST_HOURLY_SQL,
    "gate_weather": GATE_WEATHER_SQL,
    "forecast_disagreement": FORECAST_DISAGREEMENT_SQL,
    "previous_start": PREVIOUS_START_SQL,
    "series_form": SERIES_FORM_SQL,
    "score_zscore": SCORE_ZSCORE_SQL,
    "explode_formations": EXPLODE_FORMATIONS_SQL,
    "line_strength": LINE_STRENGTH_SQL,
    "mean_recent_time": MEAN_RECENT_TIME_SQL,
    "rider_interactions": RIDER_INTERACTIONS_SQL,
    "encode_categories": ENCODE_CATEGORIES_SQL,
    "rider_career_stats": RIDER_CAREER_STATS_SQL,
    "favourite_win_rate": FAVOURITE_WIN_RATE_SQL,
    "line_position_win_rate": LINE_POSITION_WIN_RATE_SQL,
    "venue_payout_stats": VENUE_PAYOUT_STATS_SQL,
    "top_payouts_per_venue": TOP_PAYOUTS_PER_VENUE_SQL,
    "rest_day_profile": REST_DAY_PROFILE_SQL,
    "status_mark_counts": STATUS_MARK_COUNTS_SQL,
    "late_ingest_report": LATE_INGEST_REPORT_SQL,
    "page_fetch_health": PAGE_FETCH_HEALTH_SQL,
    "eligible_races": ELIGIBLE_RACES_SQL,
    "ordered_pairs": ORDERED_PAIRS_SQL,
    "unordered_pairs": UNORDERED_PAIRS_SQL,
    "harville_exacta": HARVILLE_EXACTA_SQL,
    "placing_probabilities": PLACING_PROBABILITIES_SQL,
    "expected_value": EXPECTED_VALUE_SQL,
    "select_tickets": SELECT_TICKETS_SQL,
    "ticket_export_format": TICKET_EXPORT_FORMAT_SQL,
    "backtest_rule_returns": BACKTEST_RULE_RETURNS_SQL,
    "ev_band_calibration": EV_BAND_CALIBRATION_SQL,
    "leader_win_rate_by_weather": LEADER_WIN_RATE_BY_WEATHER_SQL,
    "daily_summary": DAILY_SUMMARY_SQL,
    "race_verdicts": RACE_VERDICTS_SQL,
    "verdict_report": VERDICT_REPORT_SQL,
    "settle_ledger": SETTLE_LEDGER_SQL,
    "ledger_returns_by_month": LEDGER_RETURNS_BY_MONTH_SQL,
    "read_ledger_dates": READ_LEDGER_DATES_SQL,
    "append_tickets_once": APPEND_TICKETS_ONCE_SQL,
    "archived_responses": ARCHIVED_RESPONSES_SQL,
    "discover_races": DISCOVER_RACES_SQL,
    "ingest_results_stream": INGEST_RESULTS_STREAM_SQL,
    "ledger_settle_stream": LEDGER_SETTLE_STREAM_SQL,
    "race_discovery_stream": DISCOVER_RACES_SQL,
    "forecast_latest_stream": FORECAST_HOURLY_SQL,
}
