"""URL filters: path rules per host, and a blocked Bloom filter before an exact join with listed URLs.

The filter packs a few bits per listed URL into 64-bit blocks. It is small
enough to send to every task, so only the few URLs whose bits are all set
reach the exact join, which removes the filter's false positives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 5
URLS_PER_BLOCK = 4
#: Blocks of a filter that is broadcast (16 bytes each); a longer list is probed by a shuffled join.
BROADCAST_BLOCKS = 4_000_000


@dataclass(frozen=True)
class PathRule:
    """``verdict`` for the URLs of a host and all its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    PathRule("com", "/", "allow"),
    PathRule("example.com", "/en/", "block"),
    PathRule("www.example.com", "/en/", "allow"),
    PathRule("net", "/es/", "block"),
    PathRule("net", "/fr/", "block"),
)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, all other characters as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    return F.coalesce(ascii_lower(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host without ``www.`` or ``m.`` and path without a closing slash: one form for the copies of a page."""
    host = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    return F.concat(host, F.regexp_replace(url_path(url), "/+$", ""))


def rule_for(host: Column, path: Column, rules: tuple[PathRule, ...] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict`` (null when none fits)."""
    chosen = F.lit(None)
    for r in sorted(rules, key=lambda r: len(r.text)):
        fits = F.concat(F.lit("."), host).endswith("." + r.host) & path.startswith(r.path)
        chosen = F.when(fits, F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _mask(key: Column) -> Column:
    """The bits that a key sets in its block."""
    bits = F.lit(0).cast("long")
    for i in range(BITS):
        place = F.pmod(F.xxhash64(F.lit(i), key), F.lit(64)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


def bloom_blocks(keys: DataFrame, blocks: int) -> DataFrame:
    """The filter of the column ``key``: one row per block in use, with its bits."""
    return keys.groupBy(_block(F.col("key"), blocks).alias("block")).agg(F.bit_or(_mask(F.col("key"))).alias("bits"))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: tuple[PathRule, ...] = RULES) -> DataFrame:
    """One row per page: ``host``, ``path``, ``rule``, ``listed`` and ``verdict``.

    ``listed`` has the blocked URLs in a column ``url``. The longest rule that
    fits decides; without one, listed pages are blocked and the others allowed.
    A null URL has an empty host and path, fits no rule and is never listed.
    """
    url = F.col("url")
    judged = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), canonical_url(url).alias("key"))
    judged = judged.withColumn("fit", rule_for(F.col("host"), F.col("path"), rules))
    keys = listed.select(canonical_url(url).alias("key")).where("key <> ''").distinct()
    blocks = max(1, keys.count() // URLS_PER_BLOCK)
    bloom = bloom_blocks(keys, blocks)
    bloom = F.broadcast(bloom) if blocks <= BROADCAST_BLOCKS else bloom
    probed = judged.withColumn("block", _block(F.coalesce("key", F.lit("")), blocks)).join(bloom, "block", "left")
    mask = _mask(F.col("key"))
    possible = F.coalesce((F.col("bits").bitwiseAND(mask) == mask) & F.col("fit").isNull(), F.lit(False))
    probed = probed.withColumn("possible", possible)
    hits = probed.where("possible").join(keys.withColumn("listed", F.lit(True)), "key", "left")
    rest = probed.where("not possible").withColumn("listed", F.lit(False))
    on_list = F.coalesce("listed", F.lit(False))
    verdict = F.coalesce(F.col("fit.verdict"), F.when(on_list, "block").otherwise("allow"))
    return hits.unionByName(rest).select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), on_list.alias("listed"), verdict.alias("verdict")
    )
