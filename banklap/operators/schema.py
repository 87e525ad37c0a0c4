"""Typing text columns and aligning batches to a stored schema.

Wide history files arrive as text; batches from page ingest or older files
may lack columns or carry extra ones. Both steps are single projections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Defaults of the feature layer for values that are missing or not numeric:
# bank length, distance and car count get typical values, the rest 0.
FEATURE_DEFAULTS = {
    "bank_length": 400,
    "distance": 2025,
    "car_count": 7,
    "wind_speed": 0.0,
    "weather_code": 0,
    "place_code": 0,
}
# Rider values that models read as numbers; missing ones count as 0.
RIDER_NUMBERS = ("score", "win", "ren2", "b", "kimari_nige", "kimari_makuri", "kimari_sashi", "kimari_mark", "age", "grad")


def lenient(c: Column, data_type: T.DataType) -> Column:
    """Text to a typed value; anything that does not parse is null (never an error).

    Integers go through double so '3.0' reads as 3, and NaN becomes null.
    """
    if isinstance(data_type, T.DateType):
        return F.coalesce(F.try_to_date(c, "yyyy-MM-dd"), F.try_to_date(c, "yyyy/MM/dd"))
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType)):
        d = c.try_cast("double")
        return F.when(~F.isnan(d), d).try_cast(data_type)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        d = c.try_cast("double")
        return F.when(~F.isnan(d), d).cast(data_type)
    return c.try_cast(data_type)


def coerce_columns(df: DataFrame, types: dict[str, T.DataType], defaults: dict[str, object] | None = None) -> DataFrame:
    """Type the named columns leniently, then fill the given defaults where a value is missing."""
    defaults = defaults or {}
    out = {}
    for name, data_type in types.items():
        if name not in df.columns:
            continue
        typed = lenient(F.col(name), data_type)
        if name in defaults:
            typed = F.coalesce(typed, F.lit(defaults[name]).cast(data_type))
        out[name] = typed
    return df.withColumns(out)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Align a batch to a target schema: missing columns become typed nulls, extra ones are dropped,
    and columns come in the target's order with the target's types."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(lenient(F.col(f.name).cast("string"), f.dataType).alias(f.name)
                        if df.schema[f.name].dataType != f.dataType else F.col(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def model_numbers(riders: DataFrame, races: DataFrame) -> DataFrame:
    """Stored values as the numbers that models read, with fixed defaults for missing or non-numeric ones.

    One row per rider. The term (``grad``) is a number only where it consists of digits.
    """
    both = riders.join(races.select("race_id", "distance", "wind_speed"), "race_id")
    digits = F.regexp_extract("grad", r"(?U)^\s*([0-9]+)\s*$", 1)
    names = ("distance", "wind_speed", *RIDER_NUMBERS)
    defaults = {c: FEATURE_DEFAULTS.get(c, 0.0) for c in names}
    out = coerce_columns(both.withColumn("grad", digits), {c: T.DoubleType() for c in names}, defaults)
    renamed = {"distance": "distance_num", "score": "c_score", "grad": "grad_num"}
    return out.select("race_id", "car_num", *[F.col(c).alias(renamed.get(c, c)) for c in names])
