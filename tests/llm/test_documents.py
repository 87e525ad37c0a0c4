"""Every document operator against a plain restatement of its result, on rows of all odd kinds."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
from corpora import edited, no_docs, odd_docs, odd_texts, prose
from pyspark.sql import functions as F

from banklap.llm import (
    decontamination, license_scan, mixing, near_duplicates, pii, quality, repeated_passages, sharding, token_counts,
)
from banklap.session import work_path

WORD = re.compile("[^\x20\x09-\x0d]+")


def word_list(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles(text, n):
    w = word_list(text)
    return frozenset(zip(*[w[i:] for i in range(n)])) if len(w) >= n else frozenset({tuple(w)} if w else ())


def test_quality_counts(odd_docs):
    for row in quality.judge_documents(odd_docs).collect():
        text = odd_texts()[row.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        assert row.n_words == len(words) and row.word_chars == sum(map(len, words))
        assert row.n_dup_lines == len(lines) - len(set(lines)) and row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.base_failed and row.kept)


def test_quality_rules_judge_ratios(spark):
    prose_text = "The rain of the night was over and the road to the station lay dry in the sun for the first time. " * 2
    texts = ["The rain of the night was over and the road to the station lay dry in the sun.", "a$$$ b### c&&& d*** " * 5, prose_text]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.doc_id for r in quality.keep_good(docs).collect()] == [0]


def test_stop_words_judge_their_languages_only(spark):
    greek = "".join(chr(c) for c in range(0x3B1, 0x3C9))
    in_greek = prose(1, 80).translate(str.maketrans("abcdefghijklmnoprstuvz", greek[:22]))
    rows = [(0, in_greek, "el"), (1, in_greek, None), (2, prose(1, 80), "fi"), (3, prose(1, 80), "en-GB"), (4, prose(1, 80), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == {0, 1, 2}
    assert {r.doc_id for r in quality.judge_documents(docs).where("kept").collect()} == {0, 1, 2}


def classes(texts: dict, n: int) -> dict:
    sets = {i: shingles(t, n) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in texts:
        for j in texts:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: root(i) for i in texts}


@pytest.mark.parametrize("n", [2, 5])
def test_near_duplicate_classes(odd_docs, n):
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(odd_docs, n).collect()}
    texts = dict(enumerate(odd_texts()))
    assert {i: r.component_id for i, r in got.items()} == classes(texts, n)
    assert all(r.n_shingles == len(shingles(texts[i], n)) and r.kept == (r.component_id == i) for i, r in got.items())


def test_rows_without_an_id(spark):
    base = prose(1, 120)
    texts = [(None, base), (5, base), (6, base + " end"), (None, prose(2, 50)), (None, None), (7, base), (8, prose(9, 80))]
    docs = spark.createDataFrame([(i, t, "s") for i, t in texts], "doc_id long, text string, source string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_classes(docs, 2).collect()}
    assert got == classes({i: t for i, t in texts if i}, 2) == {5: 5, 6: 5, 7: 5, 8: 8}
    stay = near_duplicates.keep_one_of_each(docs.unionAll(docs.where("doc_id > 0")), 2)
    assert sorted((r.doc_id or 0, r.text or "") for r in stay.collect()) == sorted((i or 0, t or "") for i, t in texts if i not in (6, 7))
    assert {r.doc_id: r.n_removed for r in repeated_passages.remove_repeated_passages(docs).collect()}.keys() == {5, 6, 7, 8}
    assert sharding.interleave(docs, 4).count() == 7
    again = docs.unionAll(docs).unionAll(spark.createDataFrame([(8, "another text", "s")], docs.schema))
    dealt = [(r.doc_id or 0, r.text or "") for r in sharding.shard_documents(again, 4).collect()]
    assert sorted(dealt) == sorted([*((i or 0, t or "") for i, t in texts), (8, "another text")])
    assert quality.judge_documents(docs).count() == 7 and pii.find_personal_data(docs).count() == 7


def test_large_group_is_compared_in_blocks(spark, monkeypatch):
    base = prose(5, 150)
    texts = {i: edited(base, i, 0.004 * (i % 40)) for i in range(160)}
    monkeypatch.setattr(near_duplicates, "GROUP_BYTES", 9_000)
    monkeypatch.setattr(near_duplicates, "CROWDED", 20)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_classes(docs, 2).collect()}
    assert got == classes(texts, 2)


def test_pairs_at_the_threshold_are_found(spark):
    """Five hundred made-up pairs with a similarity of 0.8 to 0.82: none is missed."""
    texts = {}
    for i in range(500):
        text = [f"w{i}x{k}" for k in range(181)]
        texts[2 * i], texts[2 * i + 1] = " ".join(text), " ".join(text[: 162 + i % 3] + [f"v{i}x{k}" for k in range(19 - i % 3)])
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 2).collect()
    for i in range(0, 1000, 2):
        a, b = shingles(texts[i], 2), shingles(texts[i + 1], 2)
        assert 0.8 <= len(a & b) / len(a | b) < 0.83
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in texts}


def test_shards_are_even_and_mixed(spark, monkeypatch, odd_docs):
    monkeypatch.setattr(sharding, "ROWS_PER_BIN", 50)
    rows = [(i, f"text {i}", "hot" if i % 3 else f"s{i % 9}") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = sharding.interleave(docs, shards=7).collect()
    by_shard = defaultdict(list)
    for r in plan:
        by_shard[r["shard"]].append(r)
    assert sorted(r.doc_id for r in plan) == list(range(1000))
    for rows_here in by_shard.values():
        assert len(rows_here) in (142, 143) and sorted(r.slot for r in rows_here) == list(range(len(rows_here)))
        assert abs(sum(r.doc_id % 3 > 0 for r in rows_here) - 666 / 7) <= 2
    texts = odd_texts()
    for r in sharding.interleave(odd_docs).collect():
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 1, zlib.crc32(data))
    dealt = sharding.shard_documents(odd_docs.unionAll(odd_docs), shards=3)
    assert dealt.count() == len(texts) and dealt.select("doc_id").distinct().count() == len(texts)


def test_token_counts_and_cache(spark, odd_docs, monkeypatch):
    from tokenizers import Tokenizer

    cache, folder = work_path(spark, "cache"), os.environ["TOKENIZER_DIR"]
    special = spark.createDataFrame([(1000, "a <|endoftext|> b <|ENDOFTEXT|>")], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(special)
    texts = dict(enumerate(odd_texts())) | {1000: "a <|endoftext|> b <|ENDOFTEXT|>"}
    library = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    for _ in range(2):
        got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, f"{folder}/word_bpe_49k.json", cache, drops_space=True).collect()}
        assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in texts.items()}
        assert spark.read.parquet(cache).count() == len({re.sub("[\x20\x09-\x0d]+", " ", t or "") for t in texts.values()})
    token_counts.count_tokens(docs, f"{folder}/piece_bpe_32k.model", cache).collect()
    assert spark.read.parquet(cache).select("tokenizer").distinct().count() == 2


BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def base_spans(text):
    def valid(kind, match):
        digits = re.sub("[^0-9]", "", match)
        if kind == "ip":
            return all(int(p) <= 255 for p in match.split("."))
        if kind == "card":
            values = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
            return 16 <= len(digits) <= 19 and sum(v - 9 * (v > 9) for v in values) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [f"{k}:{m.start()}:{m.end()}" for k, p in BASE.items() for m in re.finditer(p, text or "") if valid(k, m[0])]


def test_personal_data(spark, odd_docs):
    # Made-up identifiers for this test only.
    texts = [
        "日本 a@b.c_d@e.fg x@@y.z a.b@c-d.e.f. 1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.255", "+1 (555) 010-9999 +12 +1 2 3 4 5 6 7 8)",
        "4111 1111 1111 1111 4111-1111-1111-1112 41111111111111114", "8.8.8.8 " * 700, "@" * 500 + "a" * 5000 + "@", None, "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in pii.find_personal_data(docs).collect():
        spans = base_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest() and r.spans == ",".join(spans)
        assert r.n_ip == sum(s.startswith("ip") for s in spans)
    assert pii.find_personal_data(odd_docs).count() == len(odd_texts())


def test_contexts_reveal_identifiers_of_unknown_form(spark):
    # Made-up identifiers for this test only.
    known = [(i, f"Please write to customer contact: user{i}@mail.example today") for i in range(30)]
    docs = spark.createDataFrame([*known, (50, "see customer contact: AB-12345678-X now"), (51, "build no AB-12345678-Y")], "doc_id long, text string")
    found = {r.doc_id: r for r in pii.find_personal_data(docs).collect()}
    assert found[50].spans == "context:22:35" and found[51].spans == "" and [found[i].n_context for i in (0, 50, 51)] == [0, 1, 0]


def test_words_cut_by_the_reach_are_no_contexts(spark):
    # Made-up identifiers for this test only: a word of 60 letters is longer than the part of the text that is searched.
    word = "customer" * 8
    docs = spark.createDataFrame([*[(i, f"{word} user{i}@mail.example {word}") for i in range(30)], (50, f"{word} AB-12345678-X {word}")], "doc_id long, text string")
    assert {r.n_context for r in pii.find_personal_data(docs).collect()} == {0}


def test_one_word_reveals_identifiers_after_varying_words(spark):
    # Made-up identifiers for this test only.
    known = [(i, f"{prose(i, 9)}\npassport: user{i}@mail.example {prose(i + 100, 9)} the user{i}@mail.example") for i in range(30)]
    common = [(i, "the cat and the dog and the bird") for i in range(30, 60)]
    unknown = [(60, "lee\nPassport:  AB-12345678-X now"), (61, "build the AB-12345678-Y")]
    after = [(i, f"{prose(i, 3)} user{i}@mail.example (mailbox) {prose(i + 100, 3)}") for i in range(70, 90)] + [(90, "see AB-12345678-Z (mailbox)")]
    docs = spark.createDataFrame(known + common + unknown + after, "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in pii.find_personal_data(docs).collect()}
    assert spans[60] == "context:15:28" and spans[61] == "" and spans[90] == "context:4:17"


def test_licenses(spark):
    texts = ["x\nLicensed under the  APACHE license version 2.0\ny", "Released under the MIT License.", "We license pumps.", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.license for r in license_scan.scan_licenses(docs).collect()}
    assert got == {0: "Apache-2.0", 1: "MIT", 2: None, 3: None, 4: None}


def test_licenses_inside_long_texts(spark):
    mit = next(text for name, text, notice in license_scan.license_templates() if name == "MIT" and not notice)
    gpl = "This work is licensed under the GNU {}General Public License, version {}."
    wanted = {
        f"{prose(1, 300)} {mit.replace('<year> <copyright holders>', '2020 Some Made-up Company')} {prose(2, 300)}": ("MIT", 1),
        f"{prose(3, 60)}. Licensed under\nthe Apache License,\nVersion 2.0. {prose(4, 60)}": ("Apache-2.0", 1),
        "Copyright 2020 Acme Inc. All rights reserved.": ("all rights reserved", 1), "Licensed under the MIT License.": ("MIT", 1),
        gpl.format("", 2): ("GPL-2.0", 1), gpl.format("", 3): ("GPL-3.0", 1), gpl.format("Lesser ", 3): ("LGPL-3.0", 1),
        gpl.format("Affero ", 3): ("AGPL-3.0", 1), "Licensed under the Apache License, Version 7.0.": (None, 0),
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed "
        "with this\n * file, You can obtain one at http://mozilla.org/MPL/2.0/. */": ("MPL-2.0", 1),
        f"Licensed under CC BY-SA 3.0. {prose(5, 50)} All rights reserved.": ("CC-BY-SA-3.0", 2),
    }
    docs = spark.createDataFrame(list(enumerate(wanted)), "doc_id long, text string")
    got = {r.doc_id: (r.license, r.n_notices) for r in license_scan.scan_licenses(docs).collect()}
    assert got == dict(enumerate(wanted.values()))


def test_full_license_texts(spark):
    """Every license text is known as itself; sister licenses by their titles (the sister texts are made up by replacing names)."""
    full = {name: text for name, text, notice in license_scan.license_templates() if not notice}
    sisters = {
        "AGPL-3.0": full["GPL-3.0"].replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL"),
        "CC-BY-4.0": full["CC-BY-SA-4.0"].replace("Attribution-ShareAlike", "Attribution"),
        "CC-BY-NC-SA-4.0": full["CC-BY-SA-4.0"].replace("Attribution-ShareAlike", "Attribution-NonCommercial-ShareAlike"),
    }
    wanted = [*full.items(), *sisters.items()]
    docs = spark.createDataFrame([(i, f"{prose(i, 40)}\n{text}") for i, (_, text) in enumerate(wanted)], "doc_id long, text string")
    got = {r.doc_id: r.license for r in license_scan.scan_licenses(docs).collect()}
    assert got == {i: name for i, (name, _) in enumerate(wanted)}


def test_mixture_meets_the_wanted_shares(spark):
    cells = [(s, lang, t, n * m * k) for s, n in (("a", 900), ("b", 100)) for lang, m in (("en", 8), ("de", 2)) for t, k in (("x", 3), (None, 1))]
    fitted = mixing.calibrate(spark.createDataFrame(cells, "source string, lang string, topic string, tokens long"), power=0.5).collect()
    share = sum(r.share for r in fitted if r.source == "a")
    assert share == pytest.approx(0.9**0.5 / (0.9**0.5 + 0.1**0.5), abs=1e-6)
    assert sum(r.share for r in fitted) == pytest.approx(1)


def fitted_in_a_loop(cells: dict[tuple, int], power: float) -> dict[tuple, float]:
    """Raked shares by scaling a table of cells in plain loops."""
    total = sum(cells.values())
    share = {c: n / total for c, n in cells.items()}
    for _ in range(12):
        for axis in range(3):
            tokens, now = Counter(), Counter()
            for c in cells:
                tokens[c[axis]] += cells[c]
                now[c[axis]] += share[c]
            flat = {v: (n / total) ** power for v, n in tokens.items()}
            share = {c: x * flat[c[axis]] / sum(flat.values()) / now[c[axis]] for c, x in share.items()}
    return share


@pytest.mark.parametrize("cells_per_task", [0, 200_000])
def test_sample_grows_with_its_input(spark, monkeypatch, cells_per_task):
    """One rare combination that should grow much takes nothing from the others; five times the rows give five times the sample."""
    monkeypatch.setattr(mixing, "CELLS_PER_TASK", cells_per_task)

    def corpus(n):
        return spark.range(n).selectExpr(
            "id as doc_id", "repeat('word ', 10 + id % 50) as text", "if(id % 1000 = 7, 'fr', if(id % 3 = 0, 'de', 'en')) as lang",
            "if(id % 1000 = 7, 'rare', if(id % 10 = 0, null, 'web')) as source",
        )

    sizes = []
    for n in (10_000, 50_000):
        mixed = mixing.sample_mixture(corpus(n), power=0.5)
        rows = mixed.groupBy(*mixing.AXES).agg(F.sum("tokens").alias("had"), F.sum(F.col("tokens") * F.col("copies")).alias("has")).collect()
        sizes.append(mixed.where("copies > 0").count())
        had, has = ({tuple(r[:3]): r[i] for r in rows} for i in (3, 4))
        assert sum(has.values()) == pytest.approx(sum(had.values()), rel=0.02)
        for cell, share in fitted_in_a_loop(had, 0.5).items():
            assert has[cell] / sum(has.values()) == pytest.approx(share, abs=0.01)
    assert sizes[0] > 5_000 and sizes[1] == pytest.approx(5 * sizes[0], rel=0.03)


def test_sample_has_the_wanted_token_shares(spark):
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.lit("some words").alias("text"), F.when(F.col("id") % 4 > 0, "en").alias("lang"),
        F.when(F.col("id") % 10 > 0, "a").otherwise("b").alias("source"),
    )

    def shares(axis, **options):
        kept = mixing.sample_mixture(docs, **options).where("copies > 0").groupBy(axis).agg(F.sum(F.col("tokens") * F.col("copies")).alias("n")).collect()
        return {r[axis]: pytest.approx(r.n / sum(x.n for x in kept), abs=0.02) for r in kept}

    assert shares("source", power=0.5) == {"a": 0.75, "b": 0.25}
    targets = {"source": {"a": 2, "b": 3, "absent": 5}, "lang": {None: 0.7, "en": 0.3}}
    assert shares("source", targets=targets) == {"a": 0.4, "b": 0.6}
    assert shares("lang", targets=targets) == {None: 0.7, "en": 0.3}
    assert shares("source", targets={"source": {"b": 1}}) == {"b": 1}


def cut(texts: dict) -> dict:
    first, out = {}, {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 49):
            if first.setdefault(data[s : s + 50], i) < i:
                gone[s : s + 50] = b"\1" * 50
        out[i] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(c for c, g in zip(data, gone) if not g))
    return out


def test_repeated_passages(odd_docs):
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_passages.remove_repeated_passages(odd_docs).collect()}
    assert got == cut(dict(enumerate(odd_texts())))


def test_merge_knows_common_prefixes():
    width = repeated_passages.WIDTH
    runs = [sorted((prose(s, 30)[:7] * 20).encode()[:width] for s in range(r, 40, 3)) for r in range(3)] + [[]]

    def shared(a, b):
        return next((i for i in range(width) if a[i] != b[i]), width)

    merged = sorted(v for run in runs for v in run)
    given = [([int.from_bytes(v) for v in run], [0] + [shared(a, b) for a, b in zip(run, run[1:])]) for run in runs]
    sources, prefixes = repeated_passages.merge_runs(given)
    places = [iter(run) for run in runs]
    assert [next(places[s]) for s in sources] == merged
    assert prefixes == [0] + [shared(a, b) for a, b in zip(merged, merged[1:])]


def test_benchmark_items_in_long_documents(spark, odd_docs):
    items = {i: prose(100 + i, 12 + 9 * i) for i in range(8)} | {98: None, 99: ""}
    texts = {i: prose(200 + i, 3000) + " " + edited(items[i % 8], i, 0.02 * (i // 8)) + " " + prose(300 + i, 500) for i in range(40)}
    texts |= {100: None, 101: "", 102: prose(7, 4000)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    wanted = {
        (d, i) for d, t in texts.items() for i, x in items.items()
        if shingles(x, 5) and 100 * len(shingles(x, 5) & shingles(t, 5)) >= 80 * len(shingles(x, 5))
    }
    assert {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, table).collect()} == wanted
    clean = {r.doc_id for r in decontamination.drop_contaminated(docs, table).collect()}
    assert clean == set(texts) - {d for d, _ in wanted}
    assert decontamination.drop_contaminated(odd_docs, table).count() == len(odd_texts())


def test_short_benchmark_items(spark):
    """Items of one word to fifteen, each within three long documents."""
    items = {n: prose(500 + n, n).upper() for n in range(2, 16)} | {1: "zyx"}
    texts = {10 * n + k: f"{prose(n + 40 * k, 2500)} {x} {prose(k + 90 * n, 700)}" for n, x in items.items() for k in range(3)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    wanted = set()
    for d, t in texts.items():
        for i, x in items.items():
            size = min(5, len(word_list(x)))
            of = shingles(x, size)
            wanted |= {(d, i)} if 100 * len(of & shingles(t, size)) >= 80 * len(of) else set()
    assert {(10 * n + k, n) for n in items for k in range(3)} <= wanted
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, table).collect()} == wanted


def test_empty_tables(spark, no_docs):
    items = spark.createDataFrame([], "item_id long, text string")
    tokenizer = os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"
    for result in (
        quality.judge_documents(no_docs), quality.keep_good(no_docs), near_duplicates.near_duplicate_classes(no_docs),
        near_duplicates.keep_one_of_each(no_docs), sharding.interleave(no_docs), sharding.shard_documents(no_docs),
        token_counts.count_tokens(no_docs, tokenizer, work_path(spark, "cache")), pii.find_personal_data(no_docs),
        license_scan.scan_licenses(no_docs), mixing.sample_mixture(no_docs), repeated_passages.remove_repeated_passages(no_docs),
        decontamination.contained_items(no_docs, items), decontamination.drop_contaminated(no_docs, items),
    ):
        assert result.count() == 0
