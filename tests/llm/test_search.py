"""Both searches against scoring every row."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from corpora import no_docs, odd_texts, prose

from banklap.llm import lexical_search, vector_search
from banklap.session import work_path

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def best_documents(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 25 + 75 * c.total() * n // max(total, 1)
            parts = (math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            scores.append((-sum(parts), i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard", [{}, {"terms_per_shard": 3_000, "block": 4}])
def test_lexical_search_finds_the_best(spark, shard):
    """Texts of few words make many ties; small shards and blocks make their bounds matter."""
    rng = random.Random(4)
    docs = list(enumerate([*odd_texts(), *[prose(i, rng.choice((0, 3, 9, 40, 400))) for i in range(300)], *["la-la! neri" for _ in range(40)]]))
    items = [(0, None), (1, ""), (2, "kala KALA lone"), (3, prose(5, 60)), (4, "日本語のテキスト é"), (5, docs[40][1]), (6, "nowhere"), (7, "neri la")]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, shard int")
    lexical_search.build_index(frame.coalesce(2), path := work_path(spark, "index"), **shard)
    wanted = spark.createDataFrame([*items, items[-1]], "item_id long, text string")
    found = lexical_search.search(spark, path, wanted, 10)
    assert sorted(map(tuple, found.collect())) == best_documents(docs, items, 10)


def test_lexical_search_without_rows(spark, no_docs):
    nothing = no_docs.selectExpr("doc_id as item_id", "text")
    lexical_search.build_index(no_docs, path := work_path(spark, "index"))
    assert lexical_search.search(spark, path, nothing).count() == 0
    assert lexical_search.search(spark, path, spark.createDataFrame([(1, "kala")], nothing.schema)).count() == 0


@pytest.mark.parametrize("scale, block", [(256, 1024), (3, 8), (10**7, 16)])
def test_nearest_vectors(spark, scale, block):
    """Clusters, copies, ties, short and unusable vectors, and products beyond the exact range of floating point."""
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(6)]
    rows = [(i, [c + rng.gauss(0, 0.1) for c in centres[i % 6]]) for i in range(300)]
    rows += [(i, [1.0] * 12) for i in range(300, 340)] + [(340, None), (341, []), (342, [1.5, -2.0]), (343, [None] * 12), (344, [float("nan")] * 12), (345, [float("inf")])]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, score int")
    whole = frame.withColumn("vector", vector_search.whole_components(frame.embedding, scale))
    found = vector_search.nearest(whole, whole.where("vec_id % 20 = 0 or vec_id > 330"), 5, block)
    usable = {i: [math.floor(scale * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for q in usable:
        if q % 20 == 0 or q > 330:
            scores = sorted((-sum(map(int.__mul__, usable[q], v)), i) for i, v in usable.items() if i != q)
            expected += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert vector_search.nearest(whole.limit(0), whole).count() == vector_search.nearest(whole, whole.limit(0)).count() == 0
