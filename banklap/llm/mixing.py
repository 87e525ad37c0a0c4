"""Mixing sources to target weights by iterative proportional fitting.

Token counts are summed per cell (source, language, topic). The cell weights
are scaled in turn until their sums over each of the three columns meet the
wanted shares. A budget of tokens is then spent by these weights: each document
is expected to appear a calibrated number of times, and a seeded draw rounds
that number to whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from banklap.llm.stored import written

AXES = ("source", "lang", "topic")
BYTES_PER_TOKEN = 4
#: Cells that are fitted in one task, without an exchange between the steps.
CELLS_PER_TASK = 200_000


def token_estimate(text: Column) -> Column:
    """Tokens of a text at four UTF-8 bytes a token, at least one."""
    return F.greatest(F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / BYTES_PER_TOKEN), F.lit(1)).cast("long")


def text_form(text: Column) -> Column:
    """A coarse topic for tables without a topic column: the form a text takes."""
    text = F.coalesce(text, F.lit(""))
    return (
        F.when(text.contains(" | "), "listing")
        .when(F.octet_length(text) < 1_000, "note")
        .when(F.octet_length(text) < 8_000, "article")
        .otherwise("long read")
    )


def _listed(axis: str, shares: dict[str | None, float]) -> Column:
    """The wanted share of a row's value of ``axis``, 0 for a value that is not listed."""
    named = [F.struct(F.lit(v), F.lit(float(share))) for v, share in shares.items() if v is not None]
    known = F.coalesce(F.map_from_entries(F.array(*named))[F.col(axis)], F.lit(0.0)) if named else F.lit(0.0)
    return F.when(F.col(axis).isNull(), F.lit(float(shares.get(None, 0)))).otherwise(known)


def _ratio(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a, b), F.lit(0.0))


def calibrate(
    cells: DataFrame, power: float = 0.7, rounds: int = 12, targets: dict[str, dict[str | None, float]] | None = None
) -> DataFrame:
    """``cells`` (one row per combination, with ``tokens``) with ``share``, the raked share of each cell.

    ``targets`` gives the wanted shares of a column by value, such as
    ``{"source": {"web": 3, "books": 1}}``; they are scaled to sum to 1 over the
    values present, and values not listed get nothing. The marginals of a column
    without targets flatten its natural token shares by ``power`` (1 keeps them,
    0 makes all values equal).
    """
    targets = targets or {}
    if unknown := set(targets) - set(AXES):
        raise ValueError(f"targets for unknown columns: {sorted(unknown)}")
    n_cells, total = cells.agg(F.count("*"), F.sum("tokens")).first()
    fitted = cells.coalesce(1) if n_cells <= CELLS_PER_TASK else cells
    fitted = fitted.withColumn("share", _ratio(F.col("tokens"), F.lit(total)))
    for axis in AXES:
        wanted = lambda tokens: _listed(axis, targets[axis]) if axis in targets else F.pow(tokens / F.lit(total), F.lit(power))
        by_value = cells.groupBy(axis).agg(F.sum("tokens").alias("tokens"))
        scale = by_value.agg(F.sum(wanted(F.col("tokens")))).first()[0]
        own = F.sum("tokens").over(W.partitionBy(axis))
        fitted = fitted.withColumn(f"__{axis}", _ratio(wanted(own), F.lit(scale)))
    for _ in range(rounds):
        for axis in AXES:
            scale = _ratio(F.col(f"__{axis}"), F.sum("share").over(W.partitionBy(axis)))
            fitted = fitted.withColumn("share", F.col("share") * scale)
    return fitted.drop(*[f"__{axis}" for axis in AXES])


def sample_mixture(
    docs: DataFrame, topic: Column | None = None, power: float = 0.7, seed: int = 23,
    targets: dict[str, dict[str | None, float]] | None = None, budget: int | None = None,
) -> DataFrame:
    """``docs`` with ``topic``, ``tokens``, ``expected_copies`` and ``copies``.

    The sample holds ``budget`` tokens (by default as many as ``docs``), with
    each document counted ``copies`` times, and its token shares are those of
    ``calibrate``. A document of a combination that should grow appears once or
    more, one of a combination that should shrink once or not at all. Null
    sources, languages and texts are values like any other. Columns of ``docs``
    with these four names are replaced. Repeated rows draw alike, so they stay
    or go together.
    """
    rows = docs.withColumns({
        "topic": text_form(docs["text"]) if topic is None else topic,
        "tokens": token_estimate(docs["text"]),
    })
    cells = written(rows.groupBy(*AXES).agg(F.sum("tokens").alias("tokens")), "cells")
    spent = F.lit(budget if budget is not None else cells.agg(F.sum("tokens")).first()[0])
    rates = written(calibrate(cells, power, targets=targets).select(
        *[F.col(a).alias(f"__{a}") for a in AXES], _ratio(F.col("share") * spent, F.col("tokens")).alias("expected_copies")
    ), "mixture")
    same = F.lit(True)
    for a in AXES:
        same = same & rows[a].eqNullSafe(rates[f"__{a}"])
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")) / F.lit(2.0**64) + 0.5
    columns = [c for c in rows.columns if c not in ("expected_copies", "copies")]
    mixed = rows.select(columns).join(rates, same).select(*columns, "expected_copies")
    return mixed.withColumn("copies", F.floor(F.col("expected_copies") + draw))
