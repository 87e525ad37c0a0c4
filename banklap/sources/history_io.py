"""History storage: partition-level upserts, guarded versioned publishing, wide CSV export and import.

History is Parquet partitioned by race month. An upsert rewrites only the
months whose races changed, through the keyed merge of
:mod:`banklap.sources.state` (staged in a new folder, then swapped in with a
dynamic partition overwrite). A rerun with the same batch changes no month and
writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from banklap.operators.history import RACE_COLUMNS, RIDER_COLUMNS, keep_latest
from banklap.sources import fs
from banklap.sources.state import merge_latest, read_state, replace_groups


def upsert_history_table(spark: SparkSession, batch: DataFrame, path: str, run_date=None) -> DataFrame:
    """Merge ``batch`` into the history table at ``path``; newest ingest per race wins.

    Races on or after ``run_date`` are held back. Rows that are no newer than
    the stored ingest of their race are dropped first, by a join against the
    stored keys only; the months of the remaining rows are rewritten and no
    other month is read or written. A rerun with the same batch writes nothing.
    Returns a read of the stored table.
    """
    rows = batch.select(*RACE_COLUMNS)
    if run_date is not None:
        rows = rows.filter(F.col("race_date") < F.lit(run_date).cast("date"))
    stored = read_state(spark, path)
    if stored is not None:
        known = stored.select("race_id", F.col("ingest_seq").alias("_stored_seq"))
        newer = F.col("_stored_seq").isNull() | (F.col("ingest_seq") > F.col("_stored_seq"))
        rows = rows.join(known, "race_id", "left").filter(newer).drop("_stored_seq")
    out = merge_latest(
        spark, path, rows, ["race_id"], [F.col("ingest_seq").desc(), F.col("ingested_at").desc()],
        partition=F.date_format("race_date", "yyyy-MM"),
    )
    if out is None:
        return spark.createDataFrame([], batch.select(*RACE_COLUMNS).schema)
    return out.select(*RACE_COLUMNS)


def upsert_current_riders(
    spark: SparkSession, history: DataFrame, batch_races: DataFrame, batch_riders: DataFrame, path: str
) -> DataFrame:
    """Keep the table at ``path`` equal to the real riders of each stored race's newest ingest.

    ``history`` is the race history after its upsert. For every race whose
    stored ingest came in ``batch_races``, its riders in ``batch_riders``
    replace all earlier riders of that race (a car missing from the newer
    ingest disappears). Only the months of those races are rewritten, so a
    daily run costs what its new days cost.
    """
    winners = batch_races.select("race_id", "ingest_seq", "race_date").join(
        history.select("race_id", "ingest_seq"), ["race_id", "ingest_seq"], "left_semi"
    )
    seq = winners.select("race_id", F.col("ingest_seq").alias("_current_seq"))
    rows = (
        batch_riders.filter(F.col("existence") == 1)
        .join(seq, "race_id")
        .filter((F.col("ingest_seq") - F.col("_current_seq")) == 0)
        .drop("_current_seq")
        .select(*RIDER_COLUMNS)
    )
    rows = keep_latest(rows, ["race_id", "car_num"], [F.col("ingest_seq").desc()])
    month = F.date_format("race_date", "yyyy-MM")
    out = replace_groups(spark, path, rows, winners, "race_id", month)
    if out is None:
        return spark.createDataFrame([], batch_riders.select(*RIDER_COLUMNS).schema)
    return out.select(*RIDER_COLUMNS)


def publish_history(spark: SparkSession, races: DataFrame, root: str, min_rows: int = 1) -> DataFrame:
    """Publish ``races`` as a new version under ``root`` unless it is implausibly small.

    Returns one audit row (rows, max_date, published). Every version is kept,
    so the previous one stays readable; a refused table writes nothing.
    """
    audit = races.agg(F.count(F.lit(1)).alias("rows"), F.max("race_date").alias("max_date")).first()
    rows = int(audit["rows"])
    published = rows >= min_rows
    if published:
        versions = [d for d in fs.list_dirs(spark, root) if d.startswith("v")]
        nxt = 1 + max((int(d[1:]) for d in versions), default=0)
        races.write.parquet(f"{root.rstrip('/')}/v{nxt:06d}")
    schema = T.StructType(
        [T.StructField("rows", T.LongType()), T.StructField("max_date", T.DateType()), T.StructField("published", T.BooleanType())]
    )
    return spark.createDataFrame([(rows, audit["max_date"], published)], schema)


def latest_published(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest published version under ``root``, or None."""
    versions = [d for d in fs.list_dirs(spark, root) if d.startswith("v")]
    if not versions:
        return None
    return spark.read.parquet(f"{root.rstrip('/')}/{max(versions)}")


# --- wide CSV -------------------------------------------------------------------

# Race columns of the wide file, in order; ``date`` is race_date and
# ``race_type_detail`` is the segment.
WIDE_RACE_COLUMNS = [
    "date", "url", "place_code", "place_name", "race_num", "race_title_full", "round", "bank_length", "distance",
    "start_time", "race_type", "race_type_detail", "car_count", "payout_3tan_yen", "payout_3tan_pop",
    "payout_2tan_yen", "payout_2fuku_yen", "line_prediction", "weather", "wind_speed",
]
# Rider columns of each slot block after ``existence``; ren2 and ren3 are spelt 2ren and 3ren.
WIDE_RIDER_COLUMNS = [
    "name", "area", "age", "grad", "class", "leg", "gear", "score", "s", "win", "2ren", "3ren", "b",
    "kimari_nige", "kimari_makuri", "kimari_sashi", "kimari_mark", "prev_results", "prev2_results", "rank",
]
WIDE_TAIL = ["race_id", "win_combo_2tan", "win_combo_2fuku"]
SLOTS = range(1, 10)
_LONG_NAME = {"2ren": "ren2", "3ren": "ren3"}
_TEXT = {"name", "area", "grad", "class", "leg", "prev_results", "prev2_results", "rank"}


def wide_columns() -> list[str]:
    slots = [f"c{n}_{c}" for n in SLOTS for c in ["existence", *WIDE_RIDER_COLUMNS]]
    return [*WIDE_RACE_COLUMNS, *slots, *WIDE_TAIL]


def to_wide(races: DataFrame, riders: DataFrame) -> DataFrame:
    """One row per race: race columns, nine slot blocks and the tail, 212 columns.

    ``races`` carries the classified and enriched race columns and car_count.
    Empty slots hold existence 0, '' for text and 0 for numbers.
    """
    long_cols = [_LONG_NAME.get(c, c) for c in WIDE_RIDER_COLUMNS]
    slots = riders.groupBy("race_id").pivot("car_num", list(SLOTS)).agg(
        *[F.first(F.col(c)).alias(c) for c in long_cols]
    )
    exprs = []
    for n in SLOTS:
        present = F.col(f"{n}_name").isNotNull() | F.col(f"{n}_rank").isNotNull()
        exprs.append(F.when(present, F.lit(1)).otherwise(F.lit(0)).alias(f"c{n}_existence"))
        for wide, long in zip(WIDE_RIDER_COLUMNS, long_cols):
            v = F.col(f"{n}_{long}")
            empty = F.lit("") if wide in _TEXT else F.lit(0)
            exprs.append(F.when(present, v.cast("string")).otherwise(empty.cast("string")).alias(f"c{n}_{wide}"))
    r = races.withColumnsRenamed({"race_date": "date", "segment": "race_type_detail"})
    slot_cols = [f"c{n}_{c}" for n in SLOTS for c in ["existence", *WIDE_RIDER_COLUMNS]]

    def empty(col: str) -> str:
        return "" if col.split("_", 1)[1] in _TEXT else "0"

    # Races without any rider row get the empty-slot sentinels; a real rider's
    # null stays null (an empty CSV field).
    no_riders = F.col("c1_existence").isNull()
    return r.join(slots.select("race_id", *exprs), "race_id", "left").select(
        *[F.col(c).cast("string").alias(c) for c in WIDE_RACE_COLUMNS],
        *[F.when(no_riders, F.lit(empty(c))).otherwise(F.col(c)).alias(c) for c in slot_cols],
        *[F.col(c) for c in WIDE_TAIL],
    )


def write_history_csv(wide: DataFrame, path: str) -> None:
    """Write the wide table as CSV with a header; each file starts with a UTF-8 BOM."""
    cols = wide.columns
    bom_first = wide.withColumnRenamed(cols[0], "﻿" + cols[0])
    bom_first.write.option("header", True).option("escape", '"').option("encoding", "UTF-8").csv(path)


def read_history_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read a wide history CSV (UTF-8 with BOM, header) into typed (races, riders).

    A missing path gives empty tables. Every column is read as text and typed
    once with lenient casts. Slot
    blocks with existence 1 become rider rows; files without ``race_id``
    (older history) get it derived from date, venue and race number.
    """
    if not fs.exists(spark, path):
        # No file yet: the wide file's columns, all text, and no rows.
        empty = T.StructType([T.StructField(c, T.StringType()) for c in wide_columns()])
        raw = spark.createDataFrame([], empty)
    else:
        raw = spark.read.option("header", True).option("escape", '"').option("encoding", "UTF-8").csv(path)
    raw = raw.toDF(*[c.lstrip("﻿") for c in raw.columns])
    if "race_id" not in raw.columns:
        raw = raw.withColumn("race_id", F.concat_ws("_", F.col("date"), F.col("place_name"), F.col("race_num")))
    def num(c, t):
        return F.col(c).try_cast("double").try_cast(t)

    races = raw.select(
        "race_id",
        F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("race_date"),
        "url", num("place_code", "int").alias("place_code"), "place_name", num("race_num", "int").alias("race_num"),
        "race_title_full", "round", num("bank_length", "int").alias("bank_length"),
        num("distance", "int").alias("distance"), "start_time", "race_type", F.col("race_type_detail").alias("segment"),
        num("car_count", "int").alias("car_count"),
        num("payout_3tan_yen", "long").alias("payout_3tan_yen"), num("payout_3tan_pop", "int").alias("payout_3tan_pop"),
        num("payout_2tan_yen", "long").alias("payout_2tan_yen"), num("payout_2fuku_yen", "long").alias("payout_2fuku_yen"),
        "line_prediction", "weather", F.col("wind_speed").try_cast("double").alias("wind_speed"),
        *[F.col(c) if c in raw.columns else F.lit("-").alias(c) for c in ("win_combo_2tan", "win_combo_2fuku")],
    )
    present = [n for n in SLOTS if f"c{n}_existence" in raw.columns]
    blocks = F.array(*[
        F.struct(F.lit(n).alias("car_num"), *[
            (F.col(f"c{n}_{c}") if f"c{n}_{c}" in raw.columns else F.lit(None).cast("string")).alias(_LONG_NAME.get(c, c))
            for c in ["existence", *WIDE_RIDER_COLUMNS]
        ])
        for n in present
    ])
    slots = raw.select("race_id", F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("race_date"),
                       num("place_code", "int").alias("place_code"), F.inline(blocks))
    def text(c):
        return F.coalesce(F.col(c), F.lit("")).alias(c)

    riders = slots.filter(num("existence", "int") == 1).select(
        "race_id", "race_date", "place_code", "car_num", F.lit(1).alias("existence"), text("name"), text("area"),
        num("age", "int").alias("age"), text("grad"), text("class"), text("leg"),
        *[F.col(c).try_cast("double").alias(c) for c in ("gear", "score")],
        num("s", "int").alias("s"), num("b", "int").alias("b"),
        *[F.col(c).try_cast("double").alias(c) for c in ("win", "ren2", "ren3")],
        *[num(c, "int").alias(c) for c in ("kimari_nige", "kimari_makuri", "kimari_sashi", "kimari_mark")],
        F.coalesce("prev_results", F.lit("")).alias("prev_results"),
        F.coalesce("prev2_results", F.lit("")).alias("prev2_results"),
        F.coalesce("rank", F.lit("")).alias("rank"),
    )
    return races, riders
