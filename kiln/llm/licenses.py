"""Find license notices in documents, also where their wording differs a little.

Hashes of three-word sequences of the known notices are thinned by winnowing
and kept in an inverted index.  A document's three-word sequences are looked up
there; hits name a notice and a place.  A banded alignment then tells how much of the notice
the document holds and where.  Licenses share much of their wording, so of the
notices that match the same words only the fullest match counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from importlib import resources

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TEXTS = resources.files("kiln.llm") / "license_texts"


def _gnu_notices() -> dict[str, str]:
    """The standard file headers of the GNU licenses, and their first sentence alone."""
    out = {}
    for name, kind, version, work in [
            ("GPL-2.0", "", "2", "program"), ("GPL-3.0", "", "3", "program"),
            ("LGPL-2.1", "Lesser ", "2.1", "library"), ("LGPL-3.0", "Lesser ", "3", "program"),
            ("AGPL-3.0", "Affero ", "3", "program")]:
        title = f"GNU {kind}General Public License"
        grant = (f"This {work} is free software: you can redistribute it and/or modify it under the terms "
                 f"of the {title} as published by the Free Software Foundation, either version {version} "
                 "of the License, or (at your option) any later version.")
        out[f"{name} grant"] = grant
        out[f"{name} header"] = (
            f"{grant} This {work} is distributed in the hope that it will be useful, but WITHOUT ANY "
            "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR "
            f"PURPOSE. See the {title} for more details. You should have received a copy of the {title} "
            f"along with this {work}. If not, see")
        out[name] = f"This work is licensed under the {title}, version {version}."
    return out


def _creative_commons_notices() -> dict[str, str]:
    out = {}
    for code, title in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"),
                        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
                        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
        for version, scope in [("3.0", "Unported"), ("4.0", "International")]:
            out[f"CC-{code}-{version}"] = f"Licensed under CC {code} {version}."
            out[f"CC-{code}-{version} notice"] = (
                f"licensed under a Creative Commons {title} {version} {scope} License")
    return out


#: Common license notices, as projects write them, standard file headers, and
#: the full terms of licenses without their preambles and copyright lines.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "MIT permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction"),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
        "writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT "
        "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the "
        "specific language governing permissions and limitations under the License."),
    "MPL-2.0 header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy "
        "of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"),
    "all rights reserved": "All rights reserved.",
    **_gnu_notices(),
    **_creative_commons_notices(),
    **{f"{name} text": (_TEXTS / f"{name}.txt").read_text(encoding="utf-8") for name in (
        "MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "Apache-2.0", "MPL-2.0", "GPL-2.0", "GPL-3.0",
        "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")},
}
_GRAM, _WINDOW = 3, 3
#: Letters, digits and all bytes of other alphabets make words; A-Z count as a-z.
_LETTER = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
_POWERS = np.cumprod(np.full(1 << 12, 0x9E3779B97F4A7C15, dtype=np.uint64))


def _words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word."""
    text = np.frombuffer(data.lower(), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(np.r_[False, _LETTER[text], False].astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), starts, ends
    letters = _LETTER[text]
    place = np.arange(len(text)) - np.repeat(starts, ends - starts)[np.cumsum(letters) - 1]
    mixed = np.where(letters, (text.astype(np.uint64) + np.uint64(1)) * _POWERS[place % len(_POWERS)], 0)
    return np.add.reduceat(mixed, starts), starts, ends


def _grams(words: np.ndarray) -> np.ndarray:
    out = np.zeros(max(0, len(words) - _GRAM + 1), dtype=np.uint64)
    for i in range(_GRAM):
        out = out * _POWERS[1] + words[i:i + len(out)]
    return out ^ (out >> np.uint64(29))


class _Index:
    """Winnowed fingerprints of the notices."""

    def __init__(self, notices: Mapping[str, str]):
        self.names = list(notices)
        self.words = [_words(t.encode())[0] for t in notices.values()]
        entries = set()
        for n, words in enumerate(self.words):
            grams = _grams(words)
            for i in range(max(1, len(grams) - _WINDOW + 1) if len(grams) else 0):
                at = i + int(np.argmin(grams[i:i + _WINDOW]))
                entries.add((int(grams[at]), n, at))
        rows = sorted(entries)
        self.hashes = np.array([r[0] for r in rows], dtype=np.uint64)
        self.notice, self.at = np.array([r[1:] for r in rows], dtype=np.int64).reshape(-1, 2).T
        self.lengths = np.array([len(w) for w in self.words], dtype=np.int64)
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *self.words]))
        self.counts = [np.bincount(np.searchsorted(self.vocabulary, w), minlength=len(self.vocabulary))
                       for w in self.words]

    def candidates(self, words: np.ndarray, min_coverage: float) -> Iterator[tuple[int, int]]:
        """Notices and the places in the document where they would begin.

        Places where the document has too few of a notice's words to cover it are left out.
        """
        grams = _grams(words)
        low = np.searchsorted(self.hashes, grams, side="left")
        hits = np.searchsorted(self.hashes, grams, side="right") - low
        place = np.repeat(np.arange(len(grams)), hits)
        entry = np.repeat(low - np.cumsum(hits) + hits, hits) + np.arange(len(place))
        fits = self.lengths[self.notice[entry]] * min_coverage <= len(words)
        place, entry = place[fits], entry[fits]
        if not len(place):
            return
        found, votes = np.unique(np.stack([self.notice[entry], place - self.at[entry]]), axis=1,
                                 return_counts=True)
        known = np.searchsorted(self.vocabulary, words)
        known[known == len(self.vocabulary)] = 0
        known = np.where(self.vocabulary[known] == words, known, len(self.vocabulary))
        i = 0
        while i < len(votes):
            n, begin = found[:, i].tolist()
            ends = np.searchsorted(found[0], n, side="right")
            near = i + int(np.searchsorted(found[1, i:ends], begin + _band(self.words[n]), side="right"))
            begin = int(found[1, i + np.argmax(votes[i:near])])
            i = near
            first, last = _part(self.words[n], begin)
            there = np.bincount(known[first:last], minlength=len(self.vocabulary) + 1)[:-1]
            if np.minimum(there, self.counts[n]).sum() >= min_coverage * len(self.words[n]):
                yield n, begin


def _band(notice: np.ndarray) -> int:
    return len(notice) // 4 + 1


def _part(notice: np.ndarray, begin: int) -> tuple[int, int]:
    """First and last place of a document that ``notice`` may take from ``begin``."""
    first = max(0, begin - _band(notice))
    return first, max(first, begin + len(notice) + _band(notice))


def align(notice: np.ndarray, words: np.ndarray, begin: int) -> list[int]:
    """Places in ``words`` of the longest common subsequence with ``notice``,
    within a band around ``begin``."""
    band = _band(notice)
    first, last = _part(notice, begin)
    part = words[first:last]
    best = np.zeros((len(notice) + 1, len(part) + 1), dtype=np.min_scalar_type(len(notice)))
    for i, word in enumerate(notice, 1):
        low = max(1, begin - first + i - band)
        high = min(len(part), begin - first + i + band)
        best[i] = best[i - 1]
        if low <= high:
            row = np.maximum(best[i - 1, low:high + 1], best[i - 1, low - 1:high] + (part[low - 1:high] == word))
            row[0] = max(row[0], best[i, low - 1])
            best[i, low:high + 1] = np.maximum.accumulate(row)
        best[i, high + 1:] = np.maximum(best[i, high + 1:], best[i, high])
    out, i, j = [], len(notice), len(part)
    while i and j and best[i, j]:
        if best[i, j] == best[i - 1, j]:
            i -= 1
        elif best[i, j] == best[i, j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            out.append(first + j)
    return out[::-1]


def _fullest(matches: list[tuple[int, float, list[int]]], n_words: int) -> list[tuple[int, float, list[int]]]:
    """Leave out matches that mostly lie on the words of fuller matches of other notices."""
    owner = np.full(n_words, -1)
    kept = []
    for n, coverage, places in sorted(matches, key=lambda m: (-len(m[2]), -m[1])):
        owners = owner[places]
        if 2 * np.count_nonzero((owners >= 0) & (owners != n)) <= len(places):
            owner[places] = n
            kept.append((n, coverage, places))
    return sorted(kept, key=lambda m: (m[0], m[2][0]))


def scan(text: str | None, index: _Index, min_coverage: float) -> list[tuple]:
    """Notices in one text: name, coverage, start, end and matched spans."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words, starts, ends = _words(data)
    matches, taken = [], {}
    for n, begin in index.candidates(words, min_coverage):
        places = align(index.words[n], words, begin)
        coverage = len(places) / len(index.words[n])
        if coverage < min_coverage or places[0] <= taken.get(n, -1):
            continue
        taken[n] = places[-1]
        matches.append((n, coverage, places))
    out = []
    to_char = lambda byte: len(data[:byte].decode("utf-8", "surrogatepass"))
    for n, coverage, places in _fullest(matches, len(words)):
        cuts = [0, *(i for i in range(1, len(places)) if places[i] != places[i - 1] + 1), len(places)]
        spans = [(to_char(starts[places[a]]), to_char(ends[places[b - 1]]))
                 for a, b in zip(cuts, cuts[1:], strict=False)]
        out.append((index.names[n], coverage, spans[0][0], spans[-1][1],
                    [list(s) for s in spans]))
    return out


def license_notices(documents: DataFrame, notices: Mapping[str, str] = NOTICES,
                    min_coverage: float = 0.8, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per notice found: the document's id, ``license``, ``coverage``
    (share of the notice's words), ``start``, ``end`` and ``spans`` of the
    matched words, in characters.

    ``notices`` maps names to texts of three words or more; it is sent to
    every task, so it should stay within some megabytes.  A notice is found
    wherever it shares five words in a row with the document, or all of a
    shorter one; where several notices match the same words, the one that
    matches most of them is given.  Documents without a notice, null and empty texts give no row.
    Rows are scanned one by one, so repeated rows give repeated results.
    """
    index = _Index(notices)

    @F.pandas_udf("array<struct<license string, coverage double, start long, end long,"
                  " spans array<array<long>>>>")
    def found(texts: pd.Series) -> pd.Series:
        names = ("license", "coverage", "start", "end", "spans")
        return pd.Series([[dict(zip(names, r, strict=True)) for r in scan(t, index, min_coverage)]
                          for t in texts])

    return (documents.select(id_col, F.explode(found(F.col(text_col))).alias("_found"))
            .select(id_col, "_found.*"))
