"""License scan: word windows of every text compared with license texts and notices by word pairs.

Texts are normalised to lower-case words. A template is compared with windows
of about its own size at every place of a text, so notices are found inside
paragraphs, over line ends and next to other text. The Dice coefficient of two
sets of word pairs can only reach a threshold if a text holds most pairs of
the template; only such texts are searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from banklap.session import ship_package

GNU = {
    "GPL": ("General Public License", ("1", "2", "3")),
    "LGPL": ("Lesser General Public License", ("2.1", "3")),
    "AGPL": ("Affero General Public License", ("3",)),
}
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Licenses that share most of their text: a full text is named after the title that it gives first.
TITLES = {
    "GPL-3.0": {"GPL-3.0": "GNU General Public License", "AGPL-3.0": "GNU Affero General Public License"},
    "CC-BY-SA-4.0": {f"CC-{short}-4.0": f"{name} 4.0 International" for short, name in CREATIVE_COMMONS.items()},
}
#: Names of the other licenses as notices give them.
NAMES = {
    "Apache-1.1": ["the Apache License, Version 1.1", "the Apache Software License, Version 1.1"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License", "Apache 2.0"],
    "Artistic-1.0": ["the Artistic License 1.0"],
    "Artistic-2.0": ["the Artistic License 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License"],
    "CC0-1.0": ["CC0 1.0", "the CC0 1.0 Universal Public Domain Dedication"],
    "EPL-1.0": ["the Eclipse Public License, Version 1.0"],
    "EPL-2.0": ["the Eclipse Public License, Version 2.0"],
    "GFDL-1.2": ["the GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["the GNU Free Documentation License, Version 1.3"],
    "ISC": ["the ISC License"],
    "LGPL-2.0": ["the GNU Library General Public License, version 2"],
    "MIT": ["the MIT License"],
    "MPL-1.1": ["the Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "OFL-1.1": ["the SIL Open Font License, Version 1.1"],
    "PSF-2.0": ["the Python Software Foundation License, Version 2"],
    "Unlicense": ["the Unlicense"],
    "Zlib": ["the zlib License"],
}
#: Words that notices of many licenses share; all other words of a notice must be there.
COMMON = frozenset(
    "a an and any as at by can either foundation free in is it later licence license licensed modify of option or project "
    "public published redistribute released software terms that the this to under use version work you your".split()
)
#: Texts searched at a time, in characters.
PORTION = 4_000_000


def license_templates() -> list[tuple[str, str, bool]]:
    """License, text, and whether the text is a notice rather than a full license text.

    The texts of AGPL-3.0 and of the Creative Commons licenses other than
    CC-BY-SA-4.0 are known by that of a sister license and their ``TITLES``.
    """
    named = {name: list(names) for name, names in NAMES.items()}
    notices = [("all rights reserved", "All rights reserved."), ("MIT", "Released under the MIT License."), (
        "MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    )]
    for short, (name, versions) in GNU.items():
        for v in versions:
            key = f"{short}-{v}" if "." in v else f"{short}-{v}.0"
            named[key] = [f"the GNU {name}, version {v}", f"the GNU {name} v{v}", f"the GNU {short} version {v}", f"the {short} v{v}", f"the {short}v{v}"]
            notices += [(key, f"This work is licensed under the GNU {name}, version {v}."), (key, (
                f"you can redistribute it and/or modify it under the terms of the GNU {name} as published by the "
                f"Free Software Foundation, either version {v} of the License, or (at your option) any later version"
            ))]
    for short, name in CREATIVE_COMMONS.items():
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            named[f"CC-{short}-{v}"] = [f"CC {short} {v}", f"a Creative Commons {name} {v} License", f"a Creative Commons {name} {v} International License"]
    for key, names in named.items():
        notices += [(key, f"Licensed under {name}") for name in names] + [(key, f"SPDX-License-Identifier: {key}")]
    texts = [(f.name.removesuffix(".txt"), f.read_text("utf-8"), False) for f in files("banklap.llm").joinpath("licenses").iterdir()]
    return sorted([(key, text, True) for key, text in notices] + texts)


_PLAIN = bytes(c if chr(c).isalnum() and c < 128 else 32 for c in range(256))


def _plain(text: str) -> bytes:
    return text.lower().encode("ascii", "replace").translate(_PLAIN)


class LicenseIndex:
    """Templates by their word pairs."""

    def __init__(self, templates: list[tuple[str, str, bool]], dice: float):
        self.dice, self.names, self.notice = dice, *([t[i] for t in templates] for i in (0, 2))
        texts = [_plain(text).split() for _, text, _ in templates]
        self.lengths = [len(t) - 1 for t in texts]
        self.pairs = [frozenset(zip(t, t[1:])) for t in texts]
        common = {w.encode() for w in COMMON}
        self.keys = [frozenset(t) - common if notice else frozenset() for t, (_, _, notice) in zip(texts, templates)]
        self.ids = {w: i for i, w in enumerate(sorted({w for t in texts for w in t}), 1)} | {b"\0": -1}
        self.base = len(self.ids) + 1
        owned = sorted((self.ids[a] * self.base + self.ids[b], t) for t, pairs in enumerate(self.pairs) for a, b in pairs)
        self.codes, self.first, self.width = np.unique([c for c, _ in owned], return_index=True, return_counts=True)
        self.owners = np.array([t for _, t in owned])
        self.least = np.array([dice / (2 - dice) * len(p) - 1e-9 for p in self.pairs])

    def candidates(self, texts: list[bytes]) -> dict[int, list[int]]:
        """By text, the templates of which it holds enough pairs for some window to match."""
        stream = b" \0 ".join(texts).split()
        ids = np.fromiter(map(self.ids.get, stream, repeat(0)), np.int64, len(stream))
        at = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
        code = ids[at] * self.base + ids[at + 1]
        pair = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        known = self.codes[pair] == code
        held = np.unique(np.cumsum(ids < 0)[at[known]] * len(self.codes) + pair[known])
        text, pair = np.divmod(held, len(self.codes))
        width = self.width[pair]
        within = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
        owner = self.owners[np.repeat(self.first[pair], width) + within]
        both, n = np.unique(np.repeat(text, width) * len(self.names) + owner, return_counts=True)
        found: dict[int, list[int]] = {}
        for i, t in zip(*(x.tolist() for x in np.divmod(both[n >= self.least[both % len(self.names)]], len(self.names)))):
            found.setdefault(i, []).append(t)
        return found

    def _windows(self, pairs: list, before: np.ndarray, t: int) -> Iterator[tuple]:
        """Matching windows of template ``t``: weight, score, start and length, as arrays."""
        wanted, size = len(self.pairs[t]), self.lengths[t]
        ours = np.fromiter(map(self.pairs[t].__contains__, pairs), bool, len(pairs))
        low, high = self.dice / (2 - self.dice) * size, (2 - self.dice) / self.dice * size
        hits, least = np.flatnonzero(ours), max(1, int(np.ceil(self.least[t])))
        dense = np.flatnonzero(hits[least - 1 :] - hits[: len(hits) - least + 1] < high)
        if not len(dense):
            return
        start, end = hits[dense[0]], hits[dense[-1] + least - 1] + 1
        end = min(len(pairs), max(end, start + size))
        ours, before, n = ours[start:end], np.maximum(before[start:end] - start, -1), end - start
        place, step = np.arange(n), max(1, size // 24)
        sizes = {min(s, n) for s in (*range(size, int(high) + 1, step), *range(size, int(np.ceil(low - 1e-9)) - 1, -step))}
        for length in sorted(sizes):
            # A pair counts once in a window: in those that start after its last occurrence before.
            lo, hi = np.maximum(before + 1, place - length + 1), np.minimum(place, n - length)
            counted = lo <= hi

            def distinct(which: np.ndarray) -> np.ndarray:
                change = np.bincount(lo[which], minlength=n + 1) - np.bincount(hi[which] + 1, minlength=n + 1)
                return np.cumsum(change)[: n - length + 1]

            shared, own = distinct(counted & ours), distinct(counted)
            score = 2 * shared / (own + wanted)
            good = np.flatnonzero(score >= self.dice)
            yield (3 * shared - own - wanted)[good], score[good], good + start, np.full(len(good), length)

    def notices(self, text: bytes, templates: list[int]) -> list[tuple[int, float, str]]:
        """Weight, score and license of every notice, the heaviest first; notices do not overlap.

        A window's weight is the number of pairs that it shares with the
        template less those that only one of them has.
        """
        words = text.split()
        pairs, last = list(zip(words, words[1:])), {}
        before = np.empty(len(pairs), np.int64)
        for i, p in enumerate(pairs):
            before[i] = last.get(p, -1)
            last[p] = i
        found = [(*w, np.full(len(w[0]), t)) for t in templates for w in self._windows(pairs, before, t)]
        if not found:
            return []
        weight, score, start, length, template = map(np.concatenate, zip(*found))
        taken, kept = np.zeros(len(pairs), bool), []
        for i in np.lexsort((start, template, -score, -weight)).tolist():
            a, b, t = start[i], start[i] + length[i], template[i]
            if not taken[a] and not taken[b - 1] and self.keys[t] <= set(words[a : b + 1]) and not taken[a:b].any():
                taken[a:b] = True
                kept.append((int(weight[i]), float(score[i]), self._title(words[max(0, a - 10) : b + 1], t)))
        return kept

    def _title(self, words: list[bytes], t: int) -> str:
        """The license that a match of template ``t`` names, with some words before it."""
        sisters = {} if self.notice[t] else TITLES.get(self.names[t], {})
        text = b" ".join(words) + b" " if sisters else b""
        found = {name: text.find(b" ".join(_plain(title).split()) + b" ") for name, title in sisters.items()}
        return min((name for name in found if found[name] >= 0), key=found.get, default=self.names[t])

    def scan(self, texts: list[str | None]) -> Iterator[tuple[str | None, float | None, int]]:
        """License, score and number of notices of every text."""
        plain = [_plain(t or "") for t in texts]
        held = self.candidates(plain)
        for i, text in enumerate(plain):
            found = self.notices(text, held[i]) if i in held else []
            yield (found[0][2], found[0][1], len(found)) if found else (None, None, 0)


def _portions(texts: pa.Array) -> Iterator[list[str | None]]:
    portion, size = [], 0
    for text in texts:
        portion.append(text.as_py())
        size += len(portion[-1] or "")
        if size >= PORTION:
            yield portion
            portion, size = [], 0
    yield portion


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str, bool]] | None = None, dice: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id``, ``license``, ``score`` and ``n_notices``.

    Notices are windows of words that have a Dice coefficient of ``dice`` or
    more with a template and hold the words that name its license; where
    several templates match, the one that shares most pairs counts. ``license``
    and ``score`` belong to the largest notice (the first by name among
    equals) and are null if there is none; ``n_notices`` counts all. Null and
    empty texts have no license. Repeated rows give repeated results, and other
    columns of ``docs`` are not read.
    """
    ship_package(docs.sparkSession)
    templates = license_templates() if templates is None else sorted(templates)
    known = docs.sparkSession.sparkContext.broadcast(LicenseIndex(templates, dice))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r for portion in _portions(batch.column("text")) for r in known.value.scan(portion)]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "license", "score", "n_notices"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, license string, score double, n_notices long")
