"""The operators applied to stored tables with production parameters, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banklap.llm import (
    decontamination, lexical_search, license_scan, mixing, near_duplicates, pii, quality, repeated_passages, sharding, token_counts,
    vector_search,
)
from banklap.session import work_path
from banklap.sources.tables import read_table

TOKEN_LIMIT = 2048


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.judge_documents(read_table(spark, tables_dir, "documents"))


def shard_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with equal row counts per shard."""
    plan = sharding.interleave(read_table(spark, tables_dir, "documents"), shards=16)
    return plan.select("*", F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return pii.find_personal_data(read_table(spark, tables_dir, "documents"))


def mixture_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the flattened mixture holds every document, on average and as drawn."""
    mixed = mixing.sample_mixture(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", *mixing.AXES, "tokens", "expected_copies", "copies")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of every document by similarity of two-word shingles."""
    return near_duplicates.near_duplicate_classes(read_table(spark, tables_dir, "documents"), shingle_words=2, percent=80)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    docs, items = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return decontamination.contained_items(docs, items)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License named by every document."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))


def token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they pass the limit of one training sequence.

    The tokenizer file comes from the folder in ``TOKENIZER_DIR``. The cache is new in
    each run; pass a lasting folder to ``count_tokens`` to keep it.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs, cache = read_table(spark, tables_dir, "documents"), work_path(spark, "token-counts")
    counts = token_counts.count_tokens(docs, tokenizer, cache, drops_space=True)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents hold, as a digest."""
    cut = repeated_passages.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    lexical_search.build_index(read_table(spark, tables_dir, "documents"), index := work_path(spark, "word-index"))
    return lexical_search.search(spark, index, read_table(spark, tables_dir, "benchmark"), k=10)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth embedding, in steps of a 256th."""
    rows = read_table(spark, tables_dir, "embeddings")
    vectors = rows.select("vec_id", vector_search.whole_components(rows["embedding"], 256).alias("vector"))
    return vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)
