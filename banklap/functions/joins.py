"""Join helpers: broadcast a side only when its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup table may have to be broadcast by hint.
# Dimension tables, rule tables and category dictionaries hold tens to
# thousands of rows; anything past this limit is joined by a shuffle.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The count runs one small job over the lookup table only (stopping early
    once the limit is passed), so the check does not grow with the fact
    table it is joined to. Beyond the limit Spark plans a shuffle join and
    adaptive execution may still pick a broadcast from runtime sizes.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
