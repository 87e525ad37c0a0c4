"""Openings of made-up conversations: totals of deep and of shared trees against sums over all members."""

from __future__ import annotations

from collections import defaultdict

from banklap.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, depth string, node int"


def restated(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    parents = {n[:-1] for n in members if n}
    leaves, saved = defaultdict(int), defaultdict(int)
    for n, of in members.items():
        for d in range(len(n) + 1):
            leaves[n[:d]] += n not in parents
            saved[n[:d]] += (len(of) - 1) * len(n[-1][1]) if n else 0
    return sorted((len(n), of[0], members[n[:-1]][0] if n else -1, len(of), leaves[n], saved[n]) for n, of in members.items())


def found(tree) -> list[tuple]:
    rows = tree.nodes.fillna(-1, "parent_conv_id")
    return sorted(map(tuple, rows.select("depth", "conv_id", "parent_conv_id", "n_convs", "n_leaves", "saved_chars").collect()))


def test_deep_conversations(spark):
    """Paths of several bands of bands; turn numbers far apart put one conversation into several runs."""
    shared = [("user", f"t{i % 7}" * (i % 3)) for i in range(290)]
    made = {3: shared, 5: shared[:280] + [("user", "end")], 8: shared[:17], 9: shared[:16] + [("bot", "é")] * 30, 11: [("bot", "x")], 12: shared}
    rows = [(c, 40 * i - 100, r, t, "x", 1) for c, turns in made.items() for i, (r, t) in enumerate(turns)]
    tree = prefix_tree(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(3,), (20,), (None,)], "conv_id long"))
    assert found(tree) == restated(made | {20: []})
    ends = {r.conv_id: r.node for r in tree.endings.collect()}
    assert set(ends) == {*made, 20} and ends[3] == ends[12] != ends[5]


def test_nulls_ties_and_repeats(spark):
    """Null turns come first, null roles and texts are empty, ties are ordered by role and text, repeated rows are turns of their own."""
    rows = [
        (1, None, "user", "a"), (1, 0, None, None), (1, 0, None, None), (1, 2, "b", "y"), (1, 2, "b", "x"),
        (2, 5, "user", "a"), (2, 6, "", ""), (None, 0, "user", "a"),
    ]
    tree = prefix_tree(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA))
    first = [("user", "a"), ("", "")]
    assert found(tree) == restated({1: [*first, ("", ""), ("b", "x"), ("b", "y")], 2: first})
    empty = prefix_tree(spark.createDataFrame([], SCHEMA))
    assert empty.nodes.count() == empty.endings.count() == 0
