"""Benchmark decontamination: find short test items inside long documents.

An item fills little of a long document, so whole-document signatures cannot
find it. Items are therefore partitioned by size, and documents are cut into
windows of about the size of each partition's items: an item that a document
contains makes up a good part of one window, and the two then share one of
many MinHashes. Shared MinHashes only propose pairs; a pair counts when the
document holds enough of the item's word shingles. Items of few shingles are
looked up by each of them, and items shorter than a shingle by all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banklap.llm.word_hashes import shingle_sets, shingles, text_slices, word_hashes
from banklap.session import ship_package

#: MinHashes per window. An item's share of the union with its window is at least a fifth, so one of
#: 64 agrees with a probability above 1 - 0.8 ** 64.
HASHES = 64
#: Shingles of the smallest window block; blocks double from partition to partition.
SMALLEST_BLOCK = 8
#: Items with so many shingles at most are looked up by every one of them.
FEW = 8
#: Test items sent to the tasks at a time; documents are read once for each such block of items.
ITEMS_PER_PASS = 20_000

_FACTORS = np.random.default_rng(11).integers(0, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)


class ItemIndex:
    """MinHashes of test items by size partition, with their full shingle sets."""

    def __init__(self, ids: list[int], texts: list[str | None], shingle_words: int, percent: int):
        self.size, self.percent = shingle_words, percent
        sets = list(shingle_sets(pa.array(texts, pa.string()), shingle_words))
        lengths = [len(w) for _, data, starts in text_slices(pa.array(texts, pa.string())) for w in _by_row(*word_hashes(data, starts))]
        self.items = [(i, s) for i, s, n in zip(ids, sets, lengths) if n >= shingle_words]
        # By number of words: the hashes of items shorter than a shingle, with their ids.
        self.short: dict[int, list[tuple[np.uint64, int]]] = {}
        for i, s, n in zip(ids, sets, lengths):
            if 0 < n < shingle_words:
                self.short.setdefault(n, []).append((s[0], i))
        few = [(h, n) for n, (_, s) in enumerate(self.items) if len(s) <= FEW for h in s]
        self.few = tuple(np.array(x, t) for x, t in zip(zip(*sorted(few)), (np.uint64, np.int64))) if few else None
        levels: dict[int, list[int]] = {}
        for n, (_, s) in enumerate(self.items):
            if len(s) <= FEW:
                continue
            level = max(0, int(np.ceil(np.log2(1.25 * len(s) / SMALLEST_BLOCK))))
            levels.setdefault(level, []).append(n)
        self.levels = {}
        for level, members in levels.items():
            least = np.array([[(low(self.items[n][1]) * f).min() for n in members] for f in _FACTORS], np.uint32)
            order = np.argsort(least, axis=1)
            self.levels[level] = np.take_along_axis(least, order, 1), np.array(members)[order]

    def proposals(self, hashes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Windows as (first shingle, end) with the items that share a MinHash, or one of few shingles, with them."""
        if self.few:
            known, members = self.few
            for at in np.flatnonzero(np.isin(hashes, known)):
                first, last = np.searchsorted(known, hashes[at]), np.searchsorted(known, hashes[at], "right")
                yield int(at), int(at) + 1, members[first:last]
        top = max(self.levels, default=-1)
        unit = SMALLEST_BLOCK << max(top, 0)
        padded = np.full(-(-len(hashes) // unit) * unit + unit, 2**32 - 1, np.uint32)
        for k, factor in enumerate(_FACTORS):
            np.multiply(low(hashes), factor, out=padded[: len(hashes)])
            blocks = padded.reshape(-1, SMALLEST_BLOCK).min(axis=1)
            for level in range(top + 1):
                if level:
                    blocks = np.minimum(blocks[0::2], blocks[1::2])
                if level not in self.levels:
                    continue
                least, members = self.levels[level]
                windows = np.minimum(blocks[:-1], blocks[1:])
                first = np.searchsorted(least[k], windows)
                hits = np.flatnonzero(least[k][np.minimum(first, least.shape[1] - 1)] == windows)
                width = SMALLEST_BLOCK << level
                for w in hits:
                    last = np.searchsorted(least[k], windows[w], "right")
                    yield int(w) * width, (int(w) + 2) * width, members[k, first[w] : last]

    def found(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """(row, item id, shared shingles) for every item that a text contains."""
        for row, data, starts in text_slices(texts):
            texts_words = list(_by_row(*word_hashes(data, starts)))
            for n, short in self.short.items():
                for r, words in enumerate(texts_words):
                    runs = shingles(words, n) if len(words) >= n else words[:0]
                    yield from ((row + r, item, 1) for h, item in short if h in runs)
            parts = [shingles(words, self.size) for words in texts_words]
            edges = np.cumsum([0, *map(len, parts)])
            hashes = np.concatenate(parts)
            pairs = set()
            for a, b, items in self.proposals(hashes):
                rows = range(np.searchsorted(edges, a, "right") - 1, min(np.searchsorted(edges, b, "left"), len(parts)))
                pairs.update((r, int(n)) for r in rows for n in items)
            for r, n in sorted(pairs):
                item, wanted = self.items[n]
                shared = int(np.isin(wanted, parts[r]).sum())
                if 100 * shared >= self.percent * len(wanted):
                    yield row + r, item, shared


def _by_row(words: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """The word hashes of each row of a slice."""
    return (words[a:b] for a, b in zip(ends[:-1], ends[1:]))


def low(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32)


def _indexes(items: DataFrame, shingle_words: int, percent: int) -> Iterator[object]:
    """Broadcast indexes over the items, a bounded number of items each."""
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    for i in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).select("item_id", "text").collect()
        index = ItemIndex([r.item_id for r in rows], [r.text for r in rows], shingle_words, percent)
        yield items.sparkSession.sparkContext.broadcast(index)


def contained_items(docs: DataFrame, items: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row for every document and test item that it contains: ``doc_id``, ``item_id``, ``n_shared``.

    A document contains an item when it holds ``percent`` of the item's
    distinct word shingles; an item shorter than a shingle, when it holds the
    item's words in a row. Null and empty texts contain nothing and are
    contained in nothing. Repeated rows give repeated results.
    """
    ship_package(docs.sparkSession)
    result = None
    for index in _indexes(items, shingle_words, percent):

        def find(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(index.value.found(batch.column("text")))
                columns = [pa.array([f[i] for f in found], pa.int64()) for i in range(3)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(columns[0]), columns[1], columns[2]], names=["doc_id", "item_id", "n_shared"]
                )

        part = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, "doc_id long, item_id long, n_shared long")
        result = part if result is None else result.unionByName(part)
    return result


def drop_contaminated(docs: DataFrame, items: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents that contain no test item, with all their columns; nothing is shuffled.

    Rows without a text or an id stay, and repeated rows stay or go together.
    """
    ship_package(docs.sparkSession)
    for index in _indexes(items, shingle_words, percent):

        def clean(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[row for row, _, _ in index.value.found(batch.column("text"))]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
