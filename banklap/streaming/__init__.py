"""Structured Streaming jobs: results ingest with settlement, race discovery, latest forecasts.

Each job reads an append-only table as a file stream and keeps its state in
Parquet tables through idempotent ``foreachBatch`` merges (see
:mod:`banklap.sources.state`). The streaming checkpoint records which files
were processed; the tables hold the state itself, so a restart after a
failure resumes without loss, and a replayed batch rewrites the same rows.
No state store is needed: "newest row per key" is a merge, not an
aggregation over all history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banklap.operators import extract as X
from banklap.operators import settle as S
from banklap.operators.history import RACE_COLUMNS, keep_latest
from banklap.operators.weather import flatten_forecasts
from banklap.sources.html_reduce import reduce_pages
from banklap.sources.state import merge_latest, read_state


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path`` with the schema of what is stored there.

    ``path`` is a folder that new files are appended to; a table stored as a
    single file is streamed as that file of its parent folder.
    """
    from banklap.sources import fs

    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent)


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop. Each batch is read once."""

    def once(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    q = (
        stream.writeStream.foreachBatch(once)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


# --- results: history and settlement -------------------------------------------------

@dataclass
class ResultsSink:
    """Where the results stream keeps its state."""

    history_path: str
    settled_path: str
    ledger: DataFrame | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        rows = batch.select(*RACE_COLUMNS)
        history = merge_latest(
            spark, self.history_path, rows, ["race_id"],
            [F.col("ingest_seq").desc(), F.col("ingested_at").desc()],
            partition=F.date_format("race_date", "yyyy-MM"),
        )
        if self.ledger is None:
            return
        # Re-settle only the tickets of races this batch touched, against the
        # merged history. The settlement from the newest ingest of a race wins,
        # whichever batch or checkpoint brings it.
        touched = rows.select("race_id").distinct()
        tickets = S.distinct_tickets(self.ledger.join(touched, "race_id", "left_semi"))
        races = history.join(touched, "race_id", "left_semi")
        settled = S.settle(tickets, races).join(races.select("race_id", F.col("ingest_seq").alias("_settled_seq")), "race_id")
        merge_latest(
            spark, self.settled_path, settled,
            S.TICKET_KEY, [F.col("_settled_seq").desc()],
            partition=F.date_format("race_date", "yyyy-MM"),
        )


def ingest_results(
    spark: SparkSession,
    race_log_path: str,
    history_path: str,
    checkpoint: str,
    ledger: DataFrame | None = None,
    settled_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Stream race rows into history (newest ingest per race) and settle tickets as results arrive."""
    sink = ResultsSink(history_path, settled_path or history_path + "_settled", ledger)
    run_available(file_stream(spark, race_log_path, max_files_per_trigger), sink, checkpoint)


def read_settled(spark: SparkSession, settled_path: str) -> DataFrame | None:
    df = read_state(spark, settled_path)
    return None if df is None else df.drop("_settled_seq")


# --- race discovery ----------------------------------------------------------------------

INDEX_STATE_COLUMNS = ["url", "race_date", "fetched_at", "hrefs"]


def discover_races_stream(
    spark: SparkSession, web_pages_path: str, state_path: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the newest successful fetch of each index page, then discover races over it.

    Only index pages are parsed, and only their links are kept in the state
    table, keyed by URL.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        index = batch.filter((F.col("status") == 200) & F.col("url").contains("/kaisai/"))
        if index.isEmpty():
            return
        latest = keep_latest(index, ["url"], [F.col("fetched_at").desc()])
        reduced = reduce_pages(latest, ["url", "race_date", "fetched_at"]).select(*INDEX_STATE_COLUMNS)
        merge_latest(batch.sparkSession, state_path, reduced, ["url"], [F.col("fetched_at").desc()])

    run_available(file_stream(spark, web_pages_path, max_files_per_trigger), handle, checkpoint)
    state = read_state(spark, state_path)
    if state is None:
        empty = spark.createDataFrame([], "url string, race_date date, fetched_at timestamp, hrefs array<string>")
        return X.discover_races(empty)
    return X.discover_races(state)


# --- latest forecasts -----------------------------------------------------------------------

def latest_forecasts_stream(
    spark: SparkSession, forecasts_path: str, state_path: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the newest fetch per venue and race day; an older fetch arriving late never wins."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        merge_latest(
            batch.sparkSession, state_path, batch, ["place_name", "race_date"], [F.col("fetched_at").desc()],
            partition=F.date_format("race_date", "yyyy-MM"),
        )

    run_available(file_stream(spark, forecasts_path, max_files_per_trigger), handle, checkpoint)
    state = read_state(spark, state_path)
    return flatten_forecasts(state if state is not None else spark.read.parquet(forecasts_path))
