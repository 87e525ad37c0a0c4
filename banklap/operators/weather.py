"""Forecast flattening and the weather gate.

Stored forecasts hold parallel hourly arrays from two weather models. They are
flattened to one row per venue, date and hour, then joined to races at the
race's start hour. When the two wind forecasts disagree by more than 3 m/s the
race is unstable and is not bet on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banklap.functions import columns as C
from banklap.operators.history import keep_latest

WIND_GAP_LIMIT = 3.0
NO_FORECAST_WEATHER_CODE = 1


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Per venue and race day only the newest fetch."""
    return keep_latest(forecasts, ["place_name", "race_date"], [F.col("fetched_at").desc()])


def flatten_forecasts(forecasts: DataFrame) -> DataFrame:
    """One row per venue, date and hour of already-deduplicated forecasts.

    The hour is the array index; rows run up to the longest of the three
    arrays, and missing elements are null. Winds become m/s at 2 decimals and
    WMO codes become four weather classes. A null ``hourly`` gives no rows.
    """
    jma = F.col("hourly.wind_speed_10m_jma_seamless")
    code = F.col("hourly.weather_code_jma_seamless")
    best = F.col("hourly.wind_speed_10m_best_match")
    n = F.greatest(*[F.coalesce(F.size(a), F.lit(0)) for a in (jma, code, best)])
    hours = (
        forecasts.filter(F.col("hourly").isNotNull())
        .select("place_name", "race_date", "hourly", F.explode(F.sequence(F.lit(0), n - 1)).alias("hour"))
        .filter((F.col("hour") >= 0) & (F.col("hour") < n))
    )
    return hours.select(
        "place_name", "race_date", F.col("hour").cast("int").alias("hour"),
        C.kmh_to_ms(F.get(jma, F.col("hour"))).alias("wind_jma"),
        C.kmh_to_ms(F.get(best, F.col("hour"))).alias("wind_best"),
        C.weather_class(F.get(code, F.col("hour"))).alias("weather_class"),
    )


def forecast_hourly(forecasts: DataFrame) -> DataFrame:
    """Newest forecast per venue and day, flattened by hour."""
    return flatten_forecasts(latest_forecasts(forecasts))


def forecast_at_start(races: DataFrame, hourly: DataFrame) -> DataFrame:
    """Add wind_jma, wind_best and weather_class of the start hour (15 when the start time cannot be parsed)."""
    h = hourly.select(
        F.col("place_name").alias("_fp"), F.col("race_date").alias("_fd"), F.col("hour").alias("_fh"),
        "wind_jma", "wind_best", "weather_class",
    )
    at = (F.col("place_name") == F.col("_fp")) & (F.col("race_date") == F.col("_fd")) & (F.col("_hour") == F.col("_fh"))
    return races.withColumn("_hour", C.start_hour("start_time")).join(h, at, "left").drop("_hour", "_fp", "_fd", "_fh")


def forecast_accuracy(races: DataFrame, hourly: DataFrame) -> DataFrame:
    """Mean absolute error of both wind forecasts against the wind observed at the races, per venue.

    Races with observed weather and wind and both forecasts count. The last
    column repeats the first model's error for races whose forecasts agree,
    which the weather gate lets pass.
    """
    seen = races.filter((F.col("weather") != "") & F.col("wind_speed").isNotNull())
    both = forecast_at_start(seen, hourly).filter(F.col("wind_jma").isNotNull() & F.col("wind_best").isNotNull())
    jma, best, wind = (F.col(c).cast("double") for c in ("wind_jma", "wind_best", "wind_speed"))
    stable = F.abs(jma - best) <= WIND_GAP_LIMIT
    return both.groupBy("place_name").agg(
        F.count(F.lit(1)).alias("races"),
        F.avg(F.abs(jma - wind)).alias("mae_jma"),
        F.avg(F.abs(best - wind)).alias("mae_best"),
        F.count(F.when(stable, 1)).alias("stable_races"),
        F.avg(F.when(stable, F.abs(jma - wind))).alias("mae_jma_stable"),
    )


def gate_weather(races: DataFrame, hourly: DataFrame) -> DataFrame:
    """Add has_forecast, is_weather_stable, and the gated wind_speed and weather_code.

    The forecast is taken at the start hour (15 when the start time cannot be
    parsed). No forecast, or a null among the three values: stable, wind 0.0,
    code 1. Winds more than 3.0 m/s apart: unstable, stored wind kept, code 0.
    Otherwise stable with the JMA wind and weather class.
    """
    joined = forecast_at_start(races, hourly)
    has = F.col("wind_jma").isNotNull() & F.col("wind_best").isNotNull() & F.col("weather_class").isNotNull()
    unstable = has & (F.abs(F.col("wind_jma").cast("double") - F.col("wind_best").cast("double")) > WIND_GAP_LIMIT)
    return joined.withColumns(
        {
            "has_forecast": has,
            "is_weather_stable": ~unstable,
            "wind_speed": F.when(~has, F.lit(0.0)).when(unstable, F.col("wind_speed")).otherwise(F.col("wind_jma")),
            "weather_code": F.when(~has, F.lit(NO_FORECAST_WEATHER_CODE))
            .when(unstable, F.lit(0))
            .otherwise(F.col("weather_class"))
            .cast("int"),
        }
    ).drop("wind_jma", "wind_best", "weather_class")


def forecast_disagreement(gated: DataFrame) -> DataFrame:
    """Per venue and month: races with a forecast, unstable ones and their share."""
    return (
        gated.filter(F.col("has_forecast"))
        .groupBy("place_name", F.trunc("race_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("races"), F.count(F.when(~F.col("is_weather_stable"), 1)).alias("unstable"))
        .withColumn("share", F.col("unstable") / F.col("races"))
    )
