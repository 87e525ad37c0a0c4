from __future__ import annotations

import os

import corpus_pipeline
from corpora import odd_docs

from banklap.llm.url_filter import bloom_blocks, judge_urls


def test_rules_and_lists(spark):
    urls = [
        "http://WWW.Example.com/en/a?x=1", "https://m.example.com/en/a", "https://a.org/x/", "http://www.a.org/x#top", "http://a.org/y",
        "http://notexample.net/es/", "no scheme", None, "", "http://com", "http://badexample.com/en/", "://x.net/fr/",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("http://a.org/x",), (None,), ("https://www.a.org/x/",)], "url string")
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, listed).collect()}
    assert got == {
        0: ("www.example.com/en/", "allow"), 1: ("example.com/en/", "block"), 2: (None, "block"), 3: (None, "block"), 4: (None, "allow"),
        5: ("net/es/", "block"), 6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow"), 9: (None, "allow"), 10: ("com/", "allow"), 11: ("net/fr/", "block"),
    }
    assert judge_urls(pages.limit(0), listed.limit(0)).count() == 0


def test_bloom_filter_holds_every_key(spark):
    keys = spark.range(2000).selectExpr("concat('k', id) as key")
    blocks = bloom_blocks(keys, 500)
    assert blocks.count() <= 500 and blocks.where("bits = 0").count() == 0


def test_pipeline_keeps_columns_and_deals_every_document(spark, odd_docs):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    n = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns and kept.count() <= docs.count()
        docs = corpus_pipeline.written(kept, "stage")
    dealt = corpus_pipeline.run(spark, tables)
    assert 0 < dealt.count() == docs.count() < n
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, odd_docs, tables).count()
