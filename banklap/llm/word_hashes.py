"""Vectorised word and shingle hashes over Arrow batches of texts.

Words are maximal runs of bytes other than ASCII white space, with A-Z in
lower case. All words of a batch are hashed together with a few numpy passes
over the bytes, so the cost per word is small and no Python string is built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in slices of about this many bytes; a longer text is one slice.
SLICE_BYTES = 1_000_000

_rng = np.random.default_rng(20_240_601)
_LETTER = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1]
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER[_IS_SPACE] = 0
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) < n:
        step = np.uint64(pow(base, len(out), 2**64))
        out = np.concatenate([out, out * step])
    return out[:n]


class _Tables:
    """Powers of the base and of its inverse, grown to the longest slice seen."""

    up = _powers(_BASE, 1 << 20)
    down = _powers(_INVERSE, 1 << 20)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(_INVERSE, n)
        return cls.up, cls.down


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a text column as (first row, bytes, start of each row and the end); nulls count as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, starts, data = texts.buffers()
    starts = np.frombuffer(starts, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[starts[row] : starts[end]], starts[row : end + 1] - starts[row]
        row = end


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice, and for each row the index of its first word (and the end)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    space = _IS_SPACE[data]
    first = ~space
    first[1:] &= space[:-1]
    opens = starts[:-1][starts[:-1] < len(data)]
    first[opens] = ~space[opens]
    at = np.flatnonzero(first)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    up, down = _Tables.of(len(data))
    sums = np.add.reduceat(_LETTER[data] * up[: len(data)], at)
    return mix(sums * down[at]), np.searchsorted(at, starts)


def hash_fragments(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each place of a slice on."""
    up, down = _Tables.of(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[: len(data)], out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * down[: len(data) - length + 1])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; the whole sequence as one if it is shorter, none without words."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(0x100000001B3) + words[i : i + n]
    return mix(out + np.uint64(size))


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in row order."""
    for _, data, starts in text_slices(texts):
        words, ends = word_hashes(data, starts)
        for a, b in zip(ends[:-1], ends[1:]):
            yield np.unique(shingles(words[a:b], size))
