"""The model scoring path with the stand-in models gives the tickets of the native plan."""

from __future__ import annotations

import numpy as np
import pandas as pd

from banklap import jobs
from conftest import data_dir
from compare import diff

SF = str(data_dir() / "sf0.01")


def test_model_path_matches_native_tickets(spark):
    native = jobs.select_tickets(spark, SF).select("race_id", "bet_type", "car_a", "car_b", "rule_id", "stake")
    model = jobs.recommend_tickets(spark, SF).select("race_id", "bet_type", "car_a", "car_b", "rule_id", "stake")
    assert not diff(model.collect(), native.collect())


class _Flaky:
    """A regressor that fails on one pair (car_a 1, car_b 2) and scores the rest."""

    features = ["Ticket_True_Prob", "car_a", "car_b"]

    def predict(self, frame):
        if ((frame["car_a"] == 1) & (frame["car_b"] == 2)).any():
            raise ValueError("bad pair")
        return np.log1p(1.0 / frame["Ticket_True_Prob"].to_numpy())


class _FailsOnOneRace:
    features = ["c1_score"]

    def predict(self, frame):
        if (frame["c1_score"] == 13).any():
            raise ValueError("bad race")
        return frame["c1_score"].to_numpy(float) / 100


def test_every_candidate_has_a_price_or_a_reason(spark):
    from banklap.operators import tickets as T
    from pyspark.sql import functions as F

    pairs = spark.createDataFrame([(1, 0.5), (2, 0.0), (3, None), (4, float("nan")), (5, 0.25)], "car_a int, probability double")
    priced = T.priced(pairs, F.lit(1.0))
    assert {r.car_a: r.reason for r in priced.collect()} == {1: None, 2: "no_probability", 3: "no_probability", 4: "not_finite", 5: None}
    assert [r.car_a for r in T.expected_value(pairs, F.lit(1.0)).collect()] == [1, 5]
    failed, whole = jobs.prediction_failures(spark, SF).count(), jobs.expected_value(spark, SF).count()
    assert failed + whole == jobs.harville_exacta(spark, SF).count() + jobs.placing_probabilities(spark, SF).count()
