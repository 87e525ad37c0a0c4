"""Shared lazy views over the stored tables.

Each view is a DataFrame plan, built once per object and reused by the jobs
that need it. Views over stored tables stay lazy, so every job reads only the
columns it needs and its filters reach the Parquet scan. Only results of
Python stages (parsed pages, model features) are written before reuse.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banklap.operators import history as H
from banklap.operators import races as R
from banklap.operators import riders as RD
from banklap.operators import tickets as T
from banklap.operators import weather as W
from banklap.session import materialize
from banklap.sources.tables import TABLES, Tables, table_path

_SHARED: dict[tuple, "RaceViews"] = {}


def table_fingerprint(spark: SparkSession, tables_dir: str) -> tuple:
    """Size and modification time of every stored table under ``tables_dir``."""
    sc = spark.sparkContext
    out = []
    for name in TABLES:
        path = sc._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
        fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
        if fs.exists(path):
            summary = fs.getContentSummary(path)
            out.append((name, summary.getLength(), summary.getFileCount(), fs.getFileStatus(path).getModificationTime()))
    return tuple(out)


class RaceViews:
    """Current history, its riders and derived race attributes over one table folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.t = Tables(spark, tables_dir)

    @classmethod
    def of(cls, spark: SparkSession, tables_dir: str) -> "RaceViews":
        """The views of a table folder, shared by the jobs of one session.

        Several reports over the same snapshot then read one checkpointed copy
        of current history. The views are rebuilt when any stored table's size
        or modification time changes, so a job never reads a stale snapshot.
        """
        key = (spark.sparkContext.applicationId, tables_dir.rstrip("/"), table_fingerprint(spark, tables_dir))
        views = _SHARED.get(key)
        if views is None:
            # Drop views of an older snapshot of this folder and of sessions that ended.
            for old in [k for k in _SHARED if k[:2] == key[:2] or k[0] != key[0]]:
                del _SHARED[old]
            views = _SHARED[key] = cls(spark, tables_dir)
        return views

    @cached_property
    def races(self) -> DataFrame:
        """Current races (newest ingest per race_id) with round, race_type and segment."""
        return R.classify_races(H.current_races(self.t.race_log))

    @cached_property
    def riders(self) -> DataFrame:
        """Current real riders, one row per race and car."""
        return H.current_riders(self.t.race_log, self.t.rider_entries)

    @cached_property
    def hourly(self) -> DataFrame:
        return W.forecast_hourly(self.t.forecasts)

    @cached_property
    def car_counts(self) -> DataFrame:
        return self.riders.groupBy("race_id").agg(F.count(F.lit(1)).cast("int").alias("car_count"))

    @cached_property
    def gated(self) -> DataFrame:
        """Current races with has_forecast, is_weather_stable, wind_speed, weather_code and car_count."""
        gated = W.gate_weather(self.races, self.hourly).join(self.car_counts, "race_id", "left")
        return gated.withColumn("car_count", F.coalesce(F.col("car_count"), F.lit(0)))

    @cached_property
    def ungated(self) -> DataFrame:
        """Current races treated as stable, for backtests that ignore the weather gate.

        No forecast is read: the gate's other columns are not needed here.
        """
        counts = self.races.join(self.car_counts, "race_id", "left")
        return counts.withColumns(
            {"car_count": F.coalesce(F.col("car_count"), F.lit(0)), "is_weather_stable": F.lit(True)}
        )

    @cached_property
    def riders_with_race(self) -> DataFrame:
        """Current riders with their race's line_prediction, venue and date columns."""
        r = self.races.select("race_id", "line_prediction", "place_name", "segment")
        return self.riders.join(r, "race_id")

    @cached_property
    def riders_with_lines(self) -> DataFrame:
        return RD.explode_formations(self.riders_with_race)

    @cached_property
    def starts_with_previous(self) -> DataFrame:
        return RD.previous_start(self.riders)

    @cached_property
    def features(self):
        """The feature table of stored history (every date), with its category dictionary."""
        from banklap.plans.features import build_features

        t = self.t
        return build_features(t.race_log, t.rider_entries, t.forecasts, t.venues, t.banks)

    @cached_property
    def ingested(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Archived card and result pages as (races, riders, rejects); races and riders are written once."""
        from banklap.plans.ingest import ingest_race_pages

        races, riders, rejects = ingest_race_pages(self.t.web_pages)
        return races, materialize(riders), rejects

    def eligible(self, gate: bool = True, from_date=None) -> DataFrame:
        return T.eligible_races(self.gated if gate else self.ungated, None, from_date)

    def scored_riders(self, eligible: DataFrame) -> DataFrame:
        """Riders of eligible races with baseline placing probabilities."""
        keep = eligible.select("race_id", "segment", "family")
        return T.standin_placing(self.riders.join(keep, "race_id"))

    def priced_pairs(self, eligible: DataFrame, families=("V13", "V15")) -> DataFrame:
        """Every candidate ticket of the given families with its price, or the reason why it has none."""
        scored = self.scored_riders(eligible)
        pairs = {"V13": T.v13_candidates, "V15": T.v15_candidates}
        parts = [pairs[f](scored.filter(F.col("family") == f)) for f in families]
        cands = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return T.priced(cands, T.standin_log_odds(F.col("probability"), F.col("score_a"), F.col("score_b")))

    def candidates(self, gate: bool = True, from_date=None, families=("V13", "V15")) -> DataFrame:
        """Every candidate ticket with probability, pred_odds and ev (baseline models)."""
        eligible = self.eligible(gate, from_date)
        race_cols = eligible.select("race_id", "segment", "family", "race_date", "place_name", "race_num", "start_time")
        return T.with_price(self.priced_pairs(eligible, families)).join(race_cols, "race_id")

    def tickets(self, gate: bool = True, from_date=None, families=("V13", "V15")) -> DataFrame:
        return T.select_tickets(self.candidates(gate, from_date, families), self.t.bet_rules)
