"""Find licence notices in documents.

Documents are read as overlapping windows of shingles. MinHash bands look up
the notices that may stand in a window, and the exact containment of a
notice's shingles decides. Notices differ in length from one shingle to whole
paragraphs, so each length class has its own windows: a notice is never a
small part of the window around it, and :func:`bands_for` sets the number of
bands so that a notice whose shingles are present to 80 per cent is looked up
with a probability of at least 99.9 per cent. A notice shorter than a shingle
is one run of words of its own length, which has to occur as it is and must not
go on like a longer notice of another licence.

Versions and relatives of a licence share most of their words. Their notices
name the words that tell them apart, and these have to be there.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sessionflow.sources.tables import load

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
_MISSED = 1e-3
_WORD = re.compile(r"[^\W_]+")
_REMEMBERED = 300_000
# Shingles searched in one pass, and texts joined for it: both bound the memory.
_AT_ONCE = 1 << 16
_TEXTS_AT_ONCE = 200


class Notice(NamedTuple):
    """A wording that declares a licence.

    ``needs`` holds runs of at least five words that tell the licence from its
    relatives; a text with most of the wording but without these does not count.
    """

    license: str
    text: str
    needs: tuple[str, ...] = ()


_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
    "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
    "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
    "Software is furnished to do so"
)

# Licences by SPDX identifier, where they have one, with wordings in which texts declare them.
NOTICES = [
    Notice("All-Rights-Reserved", "All rights reserved."),
    Notice("MIT", "Released under the MIT License."),
    Notice("MIT", "This project is licensed under the MIT License."),
    Notice("MIT", f"{_MIT_GRANT}, subject to the following conditions", ("do so, subject to the",)),
    Notice("MIT-0", f"{_MIT_GRANT}. THE SOFTWARE IS PROVIDED \"AS IS\"", ("do so. THE SOFTWARE IS",)),
    Notice("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
                  "provided that the above copyright notice and this permission notice appear in all copies."),
    Notice("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    Notice("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                         "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND"),
    Notice("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ("Public License, v. 2.0",)),
    # The two differ in what follows the condition on binary forms.
    Notice("BSD-2-Clause", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
                           "following disclaimer in the documentation and/or other materials provided with the distribution. "
                           "THIS SOFTWARE IS PROVIDED", ("with the distribution. THIS SOFTWARE",)),
    Notice("BSD-3-Clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    Notice("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    Notice("CC-BY-4.0", "Licensed under CC BY 4.0."),
    Notice("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    Notice("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
]
for _name, _kind, _version in [
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
]:
    NOTICES += [
        Notice(_name, f"This work is licensed under the GNU {_kind} Public License, version {_version}.", (f"{_kind} Public License, version {_version}",)),
        Notice(
            _name,
            "This program is free software: you can redistribute it and/or modify it under the terms of the "
            f"GNU {_kind} Public License as published by the Free Software Foundation, either version {_version} of the License, "
            "or (at your option) any later version.",
            (f"the GNU {_kind} Public License", f"version {_version} of the License"),
        ),
    ]
NOTICES += [
    Notice(name, f"SPDX-License-Identifier: {name}") for name in dict.fromkeys(n.license for n in NOTICES) if name != "All-Rights-Reserved"
]


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        data = word.encode("utf-8", "surrogatepass")
        value = self[word] = zlib.crc32(data) << 32 | zlib.crc32(data, 1)
        return value


def _mixed(x: np.ndarray, salt: int) -> np.ndarray:
    """An independent-looking permutation of 64-bit values for each salt."""
    x = x ^ np.uint64((salt * 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str | None, words: _WordHashes) -> np.ndarray:
    """Hashes of the words of a text, in order."""
    tokens = _WORD.findall((text or "").lower())
    return np.fromiter(map(words.__getitem__, tokens), np.uint64, len(tokens))


def runs(h: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, in order; fewer words have none."""
    n = max(0, len(h) - size + 1)
    out = h[:n].copy()
    for i in range(1, size):
        out = out * np.uint64(0x100000001B3) + h[i : i + n]
    return out


def bands_for(least: int, window: int) -> int:
    """Bands of one row that retrieve a notice of at least ``least`` shingles from a ``window`` around it.

    With 80 per cent of its shingles inside the window, the Jaccard similarity
    is at least j, and all bands miss with probability (1 - j) ** bands.
    """
    present = math.ceil(CONTAINMENT * least)
    j = present / (window + least - present)
    return 1 if j >= 1 else math.ceil(math.log(_MISSED) / math.log(1 - j))


class NoticeFinder:
    """Looks for notices; one without any word is never found."""

    def __init__(self, notices: list[Notice]):
        self.words = _WordHashes()
        self.names, self.members, self.needs = [], [], []
        classes: dict[int, list[int]] = defaultdict(list)
        # Number of words -> hash of the whole notice -> names, for notices shorter than a shingle.
        self.short: dict[int, dict[int, list[str]]] = defaultdict(lambda: defaultdict(list))
        # (number of words, hash of a short notice) -> words with which longer notices of other licences go on.
        self.longer: dict[tuple[int, int], list[int]] = defaultdict(list)
        hashes = [word_hashes(n.text, self.words) for n in notices]
        for (name, _, needs), h in zip(notices, hashes, strict=True):
            own = np.unique(runs(h, SHINGLE_WORDS))
            if 0 < len(h) < SHINGLE_WORDS:
                key = int(runs(h, len(h))[0])
                self.short[len(h)][key].append(name)
                self.longer[len(h), key] += [
                    int(other[len(h)]) for n, other in zip(notices, hashes, strict=True)
                    if n.license != name and len(other) > len(h) and (other[: len(h)] == h).all()
                ]
            elif len(own):
                size = 1 << (len(own) - 1).bit_length()
                classes[size].append(len(self.names))
                self.names.append(name)
                self.members.append(own)
                self.needs.append(np.concatenate([runs(word_hashes(n, self.words), SHINGLE_WORDS) for n in needs] or [own[:0]]))
        self.classes = []
        for size, numbers in sorted(classes.items()):
            # Windows start every ``step`` shingles and are long enough to hold a whole notice.
            step = max(1, size // 4)
            window = size if step == 1 else size + step
            tables = []
            for band in range(bands_for(min(len(self.members[n]) for n in numbers), window)):
                least = defaultdict(list)
                for n in numbers:
                    least[int(_mixed(self.members[n], band).min())].append(n)
                tables.append((np.array(sorted(least), np.uint64), dict(least)))
            self.classes.append((step, window, tables))

    def __call__(self, texts: Iterable[str | None]) -> Iterator[dict[str, float]]:
        """For each text, licence -> largest containment of one of its notices, where that is 80 per cent or more.

        Texts are read as one long row of words, which takes few array
        operations. A window may reach into the next text; that leaves the
        similarity bound as it is, and containment is counted within one text.
        """
        waiting: list[np.ndarray] = []
        for text in texts:
            waiting.append(word_hashes(text, self.words))
            if len(waiting[-1]) >= _AT_ONCE or len(waiting) >= _TEXTS_AT_ONCE:
                yield from self._found(waiting)
                waiting = []
        yield from self._found(waiting)

    def _found(self, rows: list[np.ndarray]) -> list[dict[str, float]]:
        found: list[dict[str, float]] = [{} for _ in rows]
        h = np.concatenate([*rows, np.zeros(0, np.uint64)])
        text_of_word = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        for size, names in self.short.items():
            own = runs(h, size)
            for i in _places_of(own, np.array(list(names), np.uint64)).tolist():
                text, key, after = text_of_word[i], int(own[i]), i + size
                goes_on = after < len(h) and text_of_word[after] == text and int(h[after]) in self.longer[size, key]
                if text_of_word[after - 1] == text and not goes_on:
                    found[text].update(dict.fromkeys(names[key], 1.0))
        own, text_of = _runs_within_texts(h, text_of_word, SHINGLE_WORDS)
        overlap = max((window for _, window, _ in self.classes), default=1)
        for start in range(0, len(own), _AT_ONCE):
            part = slice(start, start + _AT_ONCE + overlap)
            self._search(own[part], text_of[part], found)
        return found

    def _search(self, own: np.ndarray, text_of: np.ndarray, found: list[dict[str, float]]) -> None:
        seen = set()
        for band in range(max((len(tables) for _, _, tables in self.classes), default=0)):
            mixed = _mixed(own, band)
            for step, window, tables in self.classes:
                if band >= len(tables):
                    continue
                keys, notices = tables[band]
                for at, key in _windows_with(mixed, step, window, keys):
                    for n in notices[key]:
                        if (at, n) not in seen:
                            seen.add((at, n))
                            self._verify(n, own[at : at + window], text_of[at : at + window], found)

    def _verify(self, n: int, own: np.ndarray, text_of: np.ndarray, found: list[dict[str, float]]) -> None:
        name, members = self.names[n], self.members[n]
        for text in range(text_of[0], text_of[-1] + 1):
            here = own[text_of == text]
            inside = float(np.isin(members, here).mean())
            if inside >= CONTAINMENT and np.isin(self.needs[n], here).all():
                found[text][name] = max(found[text].get(name, 0.0), inside)


def _runs_within_texts(h: np.ndarray, text_of_word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``size`` words that do not reach into the next text, and the text of each."""
    own = runs(h, size)
    within = text_of_word[: len(own)] == text_of_word[size - 1 :][: len(own)]
    return own[within], text_of_word[: len(own)][within]


def _places_of(h: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.logical_or.reduce([h == k for k in keys]) if len(keys) <= 16 else np.isin(h, keys))


def _windows_with(h: np.ndarray, step: int, window: int, keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """``(start, minimum)`` of the windows whose smallest hash is one of ``keys``; a window is whole steps long."""
    least = h if step == 1 else np.minimum.reduceat(h, np.arange(0, len(h), step))
    whole = least.copy()
    for i in range(1, min(window // step, len(least))):
        # The last windows are shorter: nothing follows them.
        np.minimum(whole[:-i], least[i:], out=whole[:-i])
    for i in _places_of(whole, keys).tolist():
        yield i * step, int(whole[i])


def find_licenses(documents: DataFrame, notices: list[Notice] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, license, containment)``: the licences that each document declares.

    A document without a notice, NULL and empty texts have no row. Repeated
    rows and rows without an id are scanned like any others; other columns are
    ignored.
    """
    notices = NOTICES if notices is None else notices
    schema = T.StructType(
        [
            T.StructField(id_col, documents.schema[id_col].dataType),
            T.StructField("license", T.StringType()),
            T.StructField("containment", T.DoubleType()),
        ]
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = NoticeFinder(notices)
        for batch in batches:
            rows = [
                (doc, name, share)
                for doc, found in zip(batch.iloc[:, 0].astype(object), finder(batch.iloc[:, 1]), strict=True)
                for name, share in sorted(found.items())
            ]
            yield pd.DataFrame(rows, columns=schema.names)

    return documents.select(id_col, text_col).mapInPandas(run, schema)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence declared in every document."""
    return find_licenses(load(spark, data_dir, "documents"))
