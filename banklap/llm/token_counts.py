"""Token counts with a digest cache.

Counts are stored by the digest of a text and the digest of the tokenizer
file. A run joins its texts with the stored counts, encodes each distinct
text that has none once, and appends the new counts to the cache.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banklap.llm.text import SPACES
from banklap.session import ship_package
from banklap.sources.fs import exists

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens long"
#: Characters handed to the tokenizer library at a time.
BATCH_CHARS = 500_000
#: Pieces whose counts a task remembers.
PIECES = 500_000


def single_spaced(text: Column) -> Column:
    """Runs of white space as one blank: the same tokens for tokenizers that drop white space."""
    return F.regexp_replace(text, f"[{SPACES}]+", " ")


def load_counter(name: str, content: bytes):
    """A function from a list of texts to their token counts, for a ``.json`` or ``.model`` tokenizer file."""
    if name.endswith(".json"):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(content.decode("utf-8"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    return lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)]


def by_piece(count):
    """``count`` for tokenizers that drop white space: the pieces between blanks are encoded once and added up."""
    known: dict[str, int] = {}

    def total(texts: list[str]) -> list[int]:
        if len(known) > PIECES:
            known.clear()
        pieces = [text.split(" ") for text in texts]
        new = list({p for text in pieces for p in text if p not in known})
        known.update(zip(new, count(new)))
        return [sum(map(known.__getitem__, text)) for text in pieces]

    return total


def _encode(batches: Iterator[pa.RecordBatch], name: str, content: bytes, version: str, drops_space: bool) -> Iterator[pa.RecordBatch]:
    count = load_counter(name, content)
    count = by_piece(count) if drops_space else count
    for batch in batches:
        counts, texts, chars = [], [], 0
        for text in batch.column("text").to_pylist():
            texts.append(text)
            chars += len(text)
            if chars > BATCH_CHARS:
                counts += count(texts)
                texts, chars = [], 0
        counts += count(texts) if texts else []
        yield pa.RecordBatch.from_arrays(
            [batch.column("content").cast(pa.binary()), pa.array([version] * len(counts), pa.string()), pa.array(counts, pa.int64())],
            names=["content", "tokenizer", "n_tokens"],
        )


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_path: str, drops_space: bool = False) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` and ``n_tokens``.

    Whole texts are counted without begin, end or padding tokens; a null text
    counts as empty. ``drops_space`` says that the tokenizer drops white
    space, so that texts which differ in it alone share a count. ``cache_path``
    is a shared folder that runs append to. Repeated rows give repeated results.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, "rb") as f:
        content = f.read()
    version, name = hashlib.sha256(content).hexdigest(), os.path.basename(tokenizer_file)
    model = spark.sparkContext.broadcast(content)

    def stored() -> DataFrame:
        known = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)
        return known.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    text = F.coalesce(F.col("text"), F.lit(""))
    hashed = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), (single_spaced(text) if drops_space else text).alias("text"))
    hashed = hashed.withColumn("content", F.unhex(F.md5("text")))
    distinct = hashed.groupBy("content").agg(F.first("text").alias("text"))
    misses = distinct.join(stored(), "content", "left_anti") if exists(spark, cache_path) else distinct
    encoded = misses.mapInArrow(lambda batches: _encode(batches, name, model.value, version, drops_space), CACHE_SCHEMA)
    encoded.write.mode("append").parquet(cache_path)
    return hashed.drop("text").join(stored(), "content").select("doc_id", "n_bytes", "n_tokens")
