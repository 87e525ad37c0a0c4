"""Removal of passages that documents share, by a distributed merge sort of suffixes.

Every byte that lies in a repeated string of ``LENGTH`` bytes is found without
sorting the suffix of every byte. A string of that length is represented by
its anchor, the place of its smallest hashed fragment; equal strings have
equal anchors, and neighbouring strings mostly share one. The steps are:

1. Tasks exchange sorted runs of anchor hashes. Anchors whose fragment occurs
   in one document only are dropped, which is most of them.
2. The suffixes at the remaining anchors are sorted into runs, front-coded
   (each one as the length of the prefix it shares with the one before, and
   the rest), and exchanged.
3. A loser tree merges the runs. It carries the common prefixes along, so
   prefixes known to be equal are never compared again, and the merged order
   tells directly which strings are equal, and in which documents they start.

Only the smallest document of each group of equal texts is searched: its copies
are repeated whole. Within a run, strings that several documents share are
settled where they are, and only those of the smallest document travel. A
passage that a third of all documents contain therefore takes one entry per
run, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banklap.llm.word_hashes import hash_fragments, mix, text_slices
from banklap.session import ship_package

LENGTH = 50
FRAGMENT = 20
#: Fragments in a string of LENGTH bytes; an anchor lies at most REACH - 1 bytes after a string's start.
REACH = LENGTH - FRAGMENT + 1
#: A suffix entry: LENGTH bytes from the anchor on, the REACH - 1 bytes before it backwards, and how many of each exist.
WIDTH = LENGTH + REACH - 1 + 2
#: Anchors, and suffixes, that a task sorts into one run.
ANCHORS_PER_RUN, SUFFIXES_PER_RUN = 1_000_000, 200_000

_PLACE = np.uint64((1 << 28) - 1)


def anchors(data: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """Anchors of all strings of LENGTH bytes in a slice of texts.

    ``at`` is the place of the anchor in the slice, ``row`` its text, ``key``
    the hash of its fragment; the strings it stands for start ``near`` to
    ``back`` bytes before it.
    """
    windows = len(data) - LENGTH + 1
    if windows <= 0:
        return {name: np.zeros(0, np.int64) for name in ("at", "row", "near", "back")} | {"key": np.zeros(0, np.uint64)}
    keys = hash_fragments(data, FRAGMENT)
    least = (keys & ~_PLACE) | np.arange(len(keys), dtype=np.uint64)
    width = 1
    while 2 * width <= REACH:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: windows], least[REACH - width : REACH - width + windows])
    at = (least & _PLACE).astype(np.int64)
    inside = np.ones(len(data), bool)
    for end in starts[1:]:
        inside[max(0, end - LENGTH + 1) : end] = False
    inside = inside[:windows]
    begins = np.flatnonzero(inside & np.concatenate([[True], (at[1:] != at[:-1]) | ~inside[:-1]]))
    ends = np.flatnonzero(inside & np.concatenate([(at[1:] != at[:-1]) | ~inside[1:], [True]]))
    at = at[begins]
    return {"at": at, "row": np.searchsorted(starts, at, "right") - 1, "near": at - ends, "back": at - begins, "key": keys[at]}


def _planes(values: np.ndarray) -> bytes:
    """Integers byte by byte, lowest bytes first, so that bytes that are mostly zero compress away."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _unplaned(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _firsts(*columns: np.ndarray) -> np.ndarray:
    """Where a new group begins in sorted columns."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def _runs(entries: Iterator[dict[str, np.ndarray]], least: int) -> Iterator[dict[str, np.ndarray]]:
    """Entries gathered into runs of at least ``least``, the last one shorter."""
    held, n = [], 0
    for e in entries:
        held.append(e)
        n += len(e["doc"])
        if n >= least:
            yield {k: np.concatenate([h[k] for h in held]) for k in held[0]}
            held, n = [], 0
    if n:
        yield {k: np.concatenate([h[k] for h in held]) for k in held[0]}


ANCHOR_RUN = "bucket int, keys binary, docs binary, places binary, doc_id long, place int"


def _anchor_runs(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Sorted runs of anchor hashes per bucket; anchors shared inside the run also as rows of their own."""

    def entries() -> Iterator[dict[str, np.ndarray]]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for row, data, starts in text_slices(batch.column("text")):
                a = anchors(data, starts)
                yield {"key": a["key"], "doc": ids[row + a["row"]], "place": (a["at"] - starts[a["row"]]).astype(np.int32)}

    for run in _runs(entries(), ANCHORS_PER_RUN):
        bucket = run["key"] % np.uint64(buckets)
        order = np.lexsort((run["doc"], run["key"], bucket))
        bucket, key, doc, place = bucket[order], run["key"][order], run["doc"][order], run["place"][order]
        groups = _firsts(key)
        sizes = np.diff(np.append(groups, len(key)))
        shared = np.repeat(doc[groups] != doc[groups + sizes - 1], sizes)
        first = np.zeros(len(key), bool)
        first[groups] = True
        yield from _local_rows(doc[shared], place[shared], buckets)
        keep = first | ~shared
        bucket, key, doc, place = bucket[keep], key[keep], doc[keep], place[keep]
        cuts = _firsts(bucket)
        parts = list(zip(cuts, np.append(cuts[1:], len(bucket))))
        yield pa.RecordBatch.from_arrays([
            pa.array(bucket[cuts].astype(np.int32)),
            pa.array([_planes(key[a:b] >> np.uint64(24)) for a, b in parts], pa.binary()),
            pa.array([_planes(doc[a:b]) for a, b in parts], pa.binary()),
            pa.array([_planes(place[a:b]) for a, b in parts], pa.binary()),
            pa.nulls(len(parts), pa.int64()), pa.nulls(len(parts), pa.int32()),
        ], names=["bucket", "keys", "docs", "places", "doc_id", "place"])


def _local_rows(doc: np.ndarray, place: np.ndarray, buckets: int, step: int = 100_000) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(doc), step):
        d, p = doc[i : i + step], place[i : i + step]
        none = pa.nulls(len(d), pa.binary())
        bucket = pa.array((mix(d.astype(np.uint64) + p.astype(np.uint64)) % np.uint64(buckets)).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [bucket, none, none, none, pa.array(d), pa.array(p)], names=["bucket", "keys", "docs", "places", "doc_id", "place"]
        )


def _settled(table: pa.Table, names: list[str]) -> tuple[pa.Table, pa.Table]:
    """The rows that tasks settled within a run, and the rows that hold runs."""
    local = table.column("doc_id").is_valid()
    return table.filter(local).select(names), table.filter(pc.invert(local))


def _shared_anchors(table: pa.Table) -> pa.Table:
    """Places of the anchors of one bucket whose fragment occurs in more than one run."""
    local, table = _settled(table, ["doc_id", "place"])
    runs = table.select(["keys", "docs", "places"]).to_pylist()
    keys = np.concatenate([np.zeros(0, np.uint64), *[_unplaned(r["keys"], np.uint64) for r in runs]])
    doc = np.concatenate([np.zeros(0, np.int64), *[_unplaned(r["docs"], np.int64) for r in runs]])
    place = np.concatenate([np.zeros(0, np.int32), *[_unplaned(r["places"], np.int32) for r in runs]])
    run = np.repeat(np.arange(len(runs)), [len(r["keys"]) // 8 for r in runs])
    order = np.argsort(keys, kind="stable")
    keys, run = keys[order], run[order]
    groups = _firsts(keys)
    sizes = np.diff(np.append(groups, len(keys)))
    several = np.repeat(run[groups] != run[groups + sizes - 1], sizes) if len(keys) else np.zeros(0, bool)
    return pa.concat_tables([local, pa.table({"doc_id": doc[order][several], "place": place[order][several]})])


SUFFIX_RUN = "bucket int, prefixes binary, rests binary, docs binary, places binary, doc_id long, start int, end int"


def _suffixes(data: np.ndarray, at: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Suffix entries at some places of a slice; bytes beyond the text are 0."""
    padded = np.concatenate([np.zeros(REACH - 1, np.uint8), data, np.zeros(LENGTH, np.uint8)])
    around = np.lib.stride_tricks.sliding_window_view(padded, REACH - 1 + LENGTH)[at]
    after, before = around[:, REACH - 1 :], around[:, REACH - 2 :: -1]
    lengths = np.stack([left + 1, right + 1], axis=1).astype(np.uint8)
    return np.concatenate([
        after * (np.arange(LENGTH) < right[:, None]), before * (np.arange(REACH - 1) < left[:, None]), lengths
    ], axis=1)


def _suffix_runs(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Front-coded sorted runs of the suffixes at shared anchors; strings settled inside the run as spans."""

    def entries() -> Iterator[dict[str, np.ndarray]]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            places = batch.column("places")
            for row, data, starts in text_slices(batch.column("text")):
                a = anchors(data, starts)
                wanted = [starts[i] + np.asarray(places[row + i].values) for i in range(len(starts) - 1)]
                keep = np.isin(a["at"], np.concatenate(wanted))
                a = {k: v[keep] for k, v in a.items()}
                begin, end = starts[a["row"]], starts[a["row"] + 1]
                text = _suffixes(data, a["at"], np.minimum(a["at"] - begin, REACH - 1), np.minimum(end - a["at"], LENGTH))
                yield {"text": text, "key": a["key"], "doc": ids[row + a["row"]], "place": (a["at"] - begin).astype(np.int32),
                       "near": a["near"].astype(np.int32), "back": a["back"].astype(np.int32)}

    for run in _runs(entries(), SUFFIXES_PER_RUN):
        bucket = (run["key"] % np.uint64(buckets)).astype(np.int32)
        flat = np.ascontiguousarray(run["text"]).view(f"S{WIDTH}").ravel()
        order = np.lexsort((run["place"], run["doc"], flat, bucket))
        bucket, flat = bucket[order], flat[order]
        doc, place, near, back = (run[k][order] for k in ("doc", "place", "near", "back"))
        groups = _firsts(bucket, flat)
        least = np.repeat(doc[groups], np.diff(np.append(groups, len(doc))))
        settled = doc > least
        yield _span_rows(bucket[settled], doc[settled], (place - back)[settled], (place - near)[settled] + LENGTH)
        keep = ~settled
        text = run["text"][order][keep]
        bucket, doc, place, near, back = (v[keep] for v in (bucket, doc, place, near, back))
        cuts = _firsts(bucket)
        prefix = np.zeros(len(text), np.uint8)
        differs = text[1:] != text[:-1]
        prefix[1:] = np.where(differs.any(axis=1), differs.argmax(axis=1), WIDTH)
        prefix[cuts] = 0
        rest = np.arange(WIDTH) >= prefix[:, None]
        parts = list(zip(cuts, np.append(cuts[1:], len(bucket))))
        where = (place.astype(np.int64) << 16) | (near.astype(np.int64) << 8) | back
        none = [pa.nulls(len(parts), t) for t in (pa.int64(), pa.int32(), pa.int32())]
        yield pa.RecordBatch.from_arrays([
            pa.array(bucket[cuts]),
            pa.array([prefix[a:b].tobytes() for a, b in parts], pa.binary()),
            pa.array([text[a:b][rest[a:b]].tobytes() for a, b in parts], pa.binary()),
            pa.array([_planes(doc[a:b]) for a, b in parts], pa.binary()),
            pa.array([_planes(where[a:b]) for a, b in parts], pa.binary()), *none,
        ], names=["bucket", "prefixes", "rests", "docs", "places", "doc_id", "start", "end"])


def _span_rows(bucket: np.ndarray, doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    none = pa.nulls(len(doc), pa.binary())
    spread = ((bucket + doc) % max(1, int(bucket.max(initial=0)) + 1)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(spread), none, none, none, none, pa.array(doc), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))],
        names=["bucket", "prefixes", "rests", "docs", "places", "doc_id", "start", "end"],
    )


def decode_run(prefixes: bytes, rests: bytes) -> np.ndarray:
    """The suffix entries of a front-coded run, one row each."""
    prefix = np.frombuffer(prefixes, np.uint8)
    text = np.zeros((len(prefix), WIDTH), np.uint8)
    text[np.arange(WIDTH) >= prefix[:, None]] = np.frombuffer(rests, np.uint8)
    rows = np.arange(len(prefix))
    for column in range(WIDTH):
        text[:, column] = text[np.maximum.accumulate(np.where(prefix <= column, rows, 0)), column]
    return text


def merge_runs(runs: list[tuple[list[int], list[int]]]) -> tuple[list[int], list[int]]:
    """Merge sorted runs with a loser tree that knows common prefixes.

    A run is a list of values (entries read as big-endian integers) and a list
    of the prefix lengths that each shares with the value before. Returns, in
    merged order, the run that each value comes from and its common prefix with
    the value before. Two contenders are compared only if they share equally
    much with the last winner, and then only to see how much more they share.
    """
    size = 1
    while size < len(runs):
        size *= 2
    top = 1 << (8 * WIDTH)
    value, common, place = [top] * size, [-1] * size, [0] * size
    for r, (values, _) in enumerate(runs):
        if values:
            value[r], common[r] = values[0], 0
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser); the loser remembers what it shares with the winner."""
        if common[a] != common[b]:
            return (a, b) if common[a] > common[b] else (b, a)
        if value[a] > value[b]:
            a, b = b, a
        if common[b] >= 0:
            common[b] = WIDTH - ((value[a] ^ value[b]).bit_length() + 7) // 8
        return a, b

    def first(node: int) -> int:
        if node >= size:
            return node - size
        winner, losers[node] = play(first(2 * node), first(2 * node + 1))
        return winner

    winner = first(1)
    sources, prefixes = [], []
    while value[winner] != top:
        sources.append(winner)
        prefixes.append(common[winner])
        values, shared = runs[winner]
        at = place[winner] = place[winner] + 1
        if at < len(values):
            value[winner], common[winner] = values[at], shared[at]
        else:
            value[winner], common[winner] = top, -1
        node = (winner + size) // 2
        while node:
            other = losers[node]
            if common[winner] > common[other]:
                pass
            elif common[winner] < common[other]:
                losers[node], winner = winner, other
            else:
                winner, losers[node] = play(winner, other)
            node //= 2
    return sources, prefixes


def _repeated_spans(table: pa.Table) -> pa.Table:
    """Spans of the strings of one bucket that start in a smaller document, from its merged runs."""
    local, table = _settled(table, ["doc_id", "start", "end"])
    rows = table.select(["prefixes", "rests", "docs", "places"]).to_pylist()
    texts = [decode_run(r["prefixes"], r["rests"]) for r in rows]
    runs = [([int.from_bytes(t) for t in map(bytes, text)], list(r["prefixes"])) for text, r in zip(texts, rows)]
    sources, prefixes = merge_runs(runs)
    if not sources:
        return local
    order = np.argsort(np.argsort(np.array(sources), kind="stable"), kind="stable")
    text = np.concatenate(texts)[order]
    doc = np.concatenate([_unplaned(r["docs"], np.int64) for r in rows])[order]
    where = np.concatenate([_unplaned(r["places"], np.int64) for r in rows])[order]
    place, near, back = where >> 16, (where >> 8) & 255, where & 255
    prefix = np.array(prefixes)
    left = np.ascontiguousarray(text[:, LENGTH : LENGTH + REACH - 1])
    by_left = np.argsort(np.concatenate([left, np.ones((len(left), 1), np.uint8)], axis=1).view(f"S{REACH}").ravel(), kind="stable")
    differs = left[by_left][1:] != left[by_left][:-1]
    left_prefix = np.concatenate([[0], np.where(differs.any(axis=1), differs.argmax(axis=1), REACH)])
    most, fewest = np.full(len(doc), -1), np.full(len(doc), REACH)
    for offset in range(REACH):
        rows_here = np.flatnonzero((near <= offset) & (offset <= back))
        right_id = np.cumsum(prefix < LENGTH - offset)[rows_here]
        left_id = np.zeros(len(doc), np.int64)
        left_id[by_left] = np.cumsum(left_prefix < offset)
        string = right_id * (len(doc) + 1) + left_id[rows_here]
        order = np.lexsort((doc[rows_here], string))
        groups = _firsts(string[order])
        least = np.repeat(doc[rows_here][order][groups], np.diff(np.append(groups, len(order))))
        repeated = rows_here[order][doc[rows_here][order] > least]
        most[repeated] = offset
        fewest[repeated] = np.minimum(fewest[repeated], offset)
    found = most >= 0
    return pa.concat_tables([local, pa.table({
        "doc_id": doc[found],
        "start": (place - most)[found].astype(np.int32),
        "end": (place - fewest + LENGTH)[found].astype(np.int32),
    })])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the spans of each document to its bytes, a few hundred documents at a time."""
    for batch in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
        rows = []
        for doc_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
            data = (text or "").encode("utf-8")
            kept, removed, count, end = [], 0, 0, 0
            for start, stop in sorted((s["start"], s["end"]) for s in spans or []):
                if not count or start > end:
                    kept.append(data[end:start])
                    count += 1
                    end = start
                if stop > end:
                    removed += stop - end
                    end = stop
            kept.append(data[end:])
            rows.append((doc_id, len(data), removed, count, b"".join(kept)))
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("doc_id", "n_bytes", "n_removed", "n_spans", "kept"), r)) for r in rows],
            pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]),
        )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept``.

    A byte is removed when a string of LENGTH bytes covers it that also starts
    in a document with a smaller id. Strings are judged on the input texts and
    never cross documents; ``n_spans`` counts the maximal removed runs. Null and
    empty texts are empty, repeated rows give repeated results, and rows without
    an id are left out. Cuts fall on bytes, so ``kept`` may split a character.
    """
    spark = docs.sparkSession
    ship_package(spark)
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")

    def anchor_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _anchor_runs(batches, buckets)

    def suffix_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _suffix_runs(batches, buckets)

    def shared_anchors(table: pa.Table) -> pa.Table:
        return _shared_anchors(table)

    def repeated_spans(table: pa.Table) -> pa.Table:
        return _repeated_spans(table)

    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    firsts = texts.groupBy(digest).agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    distinct = texts.join(firsts, "doc_id", "left_semi")
    runs = distinct.mapInArrow(anchor_runs, ANCHOR_RUN)
    places = runs.groupBy("bucket").applyInArrow(shared_anchors, "doc_id long, place int")
    wanted = places.groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    suffixes = distinct.join(wanted, "doc_id").mapInArrow(suffix_runs, SUFFIX_RUN)
    spans = suffixes.groupBy("bucket").applyInArrow(repeated_spans, "doc_id long, start int, end int")
    by_document = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    first = firsts.withColumn("first", F.lit(True))
    judged = texts.join(first, "doc_id", "left").join(by_document, "doc_id", "left")
    length = F.octet_length("text")
    whole = F.array(F.struct(F.lit(0).alias("start"), length.alias("end")))
    spans = F.when(F.col("first").isNull() & (length >= LENGTH), whole).otherwise(F.col("spans"))
    return judged.select("doc_id", "text", spans.alias("spans")).mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
