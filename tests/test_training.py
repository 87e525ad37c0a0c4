"""Models trained on earlier races: better than even chances on later ones, and blind to later results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from banklap import jobs
from banklap.plans.daily import daily_run
from banklap.sources.tables import Tables
from conftest import data_dir
from compare import diff

SF, CUTOFF = str(data_dir() / "sf0.1"), dt.date(2023, 6, 1)


def test_odds_models_are_no_worse_than_the_mean(spark, scratch):
    root = str(scratch / "odds")
    got = jobs.train_odds_models(spark, SF, CUTOFF, root)
    assert got.count() > 0 and got.filter("pred_odds is null or isnan(pred_odds) or pred_odds < 0").count() == 0
    quality = spark.read.parquet(f"{root}/quality").collect()
    assert len(quality) == 3 and all(r.error <= 1.05 * r.variance for r in quality)


def test_without_earlier_races_chances_are_even(spark):
    got = jobs.train_placing_models(spark, str(data_dir() / "sf0.01"), dt.date(2000, 1, 1))
    assert not got.groupBy("race_id").agg((F.max("p_first") - F.min("p_first")).alias("spread")).filter("spread > 1e-9").count()


def test_tickets_from_stored_models(spark, scratch):
    """Models trained on the full feature table price the tickets of later cards and of the daily run, unlike the stand-ins."""
    root = str(scratch / "ticket-models")
    trained = jobs.recommend_with_trained_models(spark, SF, CUTOFF, root)
    assert trained.filter("ev is null or isnan(ev) or probability not between 0 and 1 or pred_odds < 0").isEmpty()

    tables = Tables(spark, str(data_dir() / "sf0.01"))
    runs = [daily_run(spark, tables, str(scratch / f"priced-{n}"), models=m).recommendation for n, m in enumerate((root, None))]
    key = ["race_id", "bet_type", "car_a", "car_b"]
    both = runs[0].candidates.join(runs[1].candidates.select(*key, F.col("ev").alias("standin_ev")), key)
    assert both.count() == runs[1].candidates.count() > 0
    assert both.filter("abs(ev - standin_ev) > 0.01").count() > both.count() / 2
    wins = runs[0].candidates.filter("family = 'V13'").groupBy("race_id").agg(F.sum("probability").alias("p"))
    assert wins.filter("abs(p - 1) > 1e-6").isEmpty()
