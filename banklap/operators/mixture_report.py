"""Tokens of a text corpus before and after mixing, beside the wanted shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = ("source", "lang", "topic")


def mixture_report(docs: DataFrame, sample: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per dimension and value that occurs in ``docs`` or ``targets``.

    ``sample`` says how many ``copies`` of a document the mixture holds; rows
    stored twice count once, and documents without a row were not drawn. A null
    value counts as '', an unknown number of tokens as 0. Values are counted
    together, so the join with the sample is the only shuffle by document.
    """
    copies = sample.select("doc_id", "copies").dropDuplicates(["doc_id"])
    tokens = F.coalesce("n_tokens", F.lit(0))
    values = F.array(*[F.struct(F.lit(d).alias("dimension"), F.coalesce(d, F.lit("")).alias("value")) for d in DIMENSIONS])
    counted = docs.join(copies, "doc_id", "left").select(
        F.inline(values), tokens.alias("before"), (tokens * F.coalesce("copies", F.lit(0))).alias("after")
    )
    sums = counted.groupBy("dimension", "value").agg(F.sum("before").alias("tokens_before"), F.sum("after").alias("tokens_after"))
    wanted = targets.select("dimension", "value", F.col("share").alias("target_share")).dropDuplicates(["dimension", "value"])
    rows = sums.join(wanted, ["dimension", "value"], "full").fillna(0, ["tokens_before", "tokens_after"])
    # Each document counts once in every dimension, so a dimension's values add up to all tokens.
    share = lambda c: F.try_divide(F.col(c), F.sum(c).over(Window.partitionBy("dimension")))
    rows = rows.withColumns({"share_before": share("tokens_before"), "share_after": share("tokens_after")})
    return rows.select(
        "dimension", "value", "tokens_before", "tokens_after", "share_before", "share_after", "target_share",
        (F.col("share_after") - F.col("target_share")).alias("gap"),
    )
