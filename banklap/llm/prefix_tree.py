"""The tree of openings that conversations share, with totals over every subtree.

Conversations that start with the same turns share a path from the root, so
each distinct opening is one node. Subtree totals are rolled up in bands of
fixed height: a node adds its values only to its ancestors within its band,
and the tree of the nodes on the band edges is rolled up in the same way
before its totals flow back. A tree of any depth then takes a number of rounds
that grows with the logarithm of its depth, and no node is listed under more
ancestors than a band is high.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from banklap.llm.stored import written

#: Levels of the tree that a node passes its values up directly.
BAND_HEIGHT = 16
#: Turn numbers that are ordered in one task; longer conversations are put together from such runs.
TURNS_PER_RUN = 1_000


class PrefixTree(NamedTuple):
    """``nodes`` has one row per opening, ``endings`` the node (``node``) at which each ``conv_id`` ends."""

    nodes: DataFrame
    endings: DataFrame


def _so_far(rows: DataFrame, order: list[str], fold, combine, columns: list[str]) -> DataFrame:
    """``rows`` with each of ``columns`` folded over the conversation up to and including the row.

    Runs of a conversation are folded apart and joined with the fold of all
    earlier runs, so no task orders a conversation of unbounded length.
    """
    earlier = Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.groupBy("conv_id", "run").agg(*[fold(c).alias(c) for c in columns])
    runs = runs.select("conv_id", "run", *[F.coalesce(fold(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in columns])
    inside = Window.partitionBy("conv_id", "run").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    folded = {c: combine(fold(c).over(inside), F.col(f"{c}_before")) for c in columns}
    return rows.join(runs, ["conv_id", "run"]).withColumns(folded).drop(*[f"{c}_before" for c in columns])


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 1, without gaps), ``role`` and ``text`` of every turn.

    Turns are ordered by ``turn``, null first, then by role and text. Null roles
    and texts become empty; rows without a ``conv_id`` belong to no
    conversation and are left out. Other columns are not read.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")],
        F.coalesce(F.expr(f"floor(turn / {TURNS_PER_RUN})"), F.lit(-(2**62))).alias("run"), F.lit(1).cast("long").alias("place"),
    )
    return _so_far(rows, ["turn", "role", "text"], F.sum, Column.__add__, ["place"]).drop("turn")


def _steps(turns: DataFrame) -> DataFrame:
    """The node that each conversation reaches with each turn, the node before, and the length of the turn's text.

    A node is named by two hashes of its turns: the exclusive or of a hash of
    every turn with its place.
    """
    marks = {c: F.xxhash64(F.lit(seed), "place", "role", "text") for seed, c in enumerate(("a", "b"))}
    rows = numbered_turns(turns).withColumns(marks).withColumns({"own_a": F.col("a"), "own_b": F.col("b"), "size": F.length("text")})
    rows = written(rows.drop("role", "text"), "turns")
    reached = _so_far(rows, ["place"], F.bit_xor, Column.bitwiseXOR, ["a", "b"])
    before = F.struct(*[F.col(c).bitwiseXOR(F.col(f"own_{c}")).alias(c) for c in ("a", "b")])
    return reached.select("conv_id", F.col("place").alias("depth"), F.struct("a", "b").alias("node"), before.alias("parent"), "size")


def subtree_sums(steps: DataFrame, own: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``own`` (one row per ``node``) summed over each node's subtree.

    ``steps`` holds the nodes on each conversation's path with their ``depth``
    (from 1) and ``parent``. The nodes at the lower edge of a band close it and
    open the next one; each band's values are first summed at its upper edge,
    and the tree of edge nodes is summed by this same function.
    """
    band = Window.partitionBy("conv_id", F.expr(f"(depth - 1) div {BAND_HEIGHT}")).orderBy("depth")
    paths = written(steps.select("conv_id", "depth", "node", F.collect_list("parent").over(band).alias("above")), "paths")
    is_edge = F.col("depth") % BAND_HEIGHT == 0
    placed = paths.groupBy("node").agg(F.any_value(is_edge).alias("is_edge"), F.any_value("above").alias("above"))
    values = written(own.select("node", *columns).join(placed, "node", "left"), "values")
    sums = [F.sum(c).alias(c) for c in columns]
    # The root has no path; it stands on the upper edge of the first band.
    on_edge = F.coalesce("is_edge", F.lit(True))
    edges = values.groupBy(F.when(on_edge, F.col("node")).otherwise(F.get("above", F.lit(0))).alias("node")).agg(*sums)
    upper = paths.where(is_edge).select("conv_id", (F.col("depth") / BAND_HEIGHT).cast("long").alias("depth"), "node", F.get("above", F.lit(0)).alias("parent"))
    if not upper.isEmpty():
        edges = subtree_sums(upper, edges, columns)
    whole = edges.join(values.where(on_edge).select("node", "above"), "node")
    inner = F.slice("above", 2, BAND_HEIGHT)
    given = whole.select(F.explode(inner).alias("node"), *columns).unionByName(
        values.where(~on_edge).select(F.explode(F.array_append(inner, F.col("node"))).alias("node"), *columns)
    )
    return edges.unionByName(given.groupBy("node").agg(*sums))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTree:
    """The openings that conversations share, as a tree.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, read as in
    :func:`numbered_turns`; ``conversations`` may list further ``conv_id`` values
    without turns, which end at the root. Columns of ``nodes``: ``node``,
    ``conv_id`` (the smallest that starts with the opening), ``depth``,
    ``parent_conv_id`` (null at the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children in the subtree) and ``saved_chars``:
    the characters of text in the subtree that need not be stored or processed
    again because each node is shared. Without conversations there are no nodes.
    """
    steps = written(_steps(turns), "steps")
    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    last = steps.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    if conversations is not None:
        others = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), root.alias("node"))
        last = last.unionByName(others).groupBy("conv_id").agg(F.max_by("node", F.col("node") != root).alias("node"))
    endings = written(last, "endings")

    nodes = steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.any_value("depth").alias("depth"), F.any_value("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.any_value("size").alias("size"),
    )
    top = endings.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        root.alias("node"), "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("struct<a:bigint,b:bigint>").alias("parent"),
        "n_convs", F.lit(0).alias("size"),
    )
    nodes = written(nodes.unionByName(top), "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = written(nodes.join(children, "node", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)).cast("long"),
        "n_leaves": F.col("n_children").isNull().cast("long"),
        "saved_chars": (F.col("n_convs") - 1) * F.col("size"),
    }), "nodes")
    totals = subtree_sums(steps.select("conv_id", "depth", "node", "parent"), nodes, ["n_leaves", "saved_chars"])
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.drop("n_leaves", "saved_chars", "size").join(totals, "node").join(parents, "parent", "left")
    return PrefixTree(found.select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"
    ), endings)
