"""License notices in text, found by patience alignment.

A template and a stretch of text are aligned on the words that each of them has
once. Of these, the longest run in the same order holds; the gaps between them are
aligned in the same way. The share of the template's words that are matched is its
coverage, so a notice is also found with words changed, left out or put in.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from importlib.resources import files

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructType

_GNU = """This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU *{1}* Public License as published by the
Free Software Foundation, either version {2} of the License, or (at your option) any later version. This {0} is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} Public License for more details."""
_GNU_START = _GNU[: _GNU.index(" This {0} is distributed")]
_GNU_SHORT = "licensed under the GNU *{1}* Public License, version {2}"
_CC = "This work is licensed under a Creative Commons *{}* 4.0 International License"


def _gnu(thing: str, kind: str, version: str) -> list[str]:
    return [x.format(thing, kind, version) for x in (_GNU, _GNU_START, _GNU_SHORT)]


#: File headers and sentences that name a license. A notice must have the words between asterisks.
HEADERS = {
    "Apache-2.0": [
        "Licensed under the *Apache* License, Version 2.0",
        """Licensed under the *Apache* License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.""",
    ],
    "MIT": ["Released under the *MIT* License", "Licensed under the *MIT* License"],
    "BSD-3-Clause": ["Use of this source code is governed by a *BSD-style* license"],
    "GPL-2.0": _gnu("program", "General", "2"),
    "GPL-3.0": [*_gnu("program", "General", "3"), "This work is licensed under the GNU *General* Public License, version 3"],
    "LGPL-2.1": _gnu("library", "Lesser General", "2.1"),
    "LGPL-3.0": _gnu("library", "Lesser General", "3"),
    "AGPL-3.0": _gnu("program", "Affero General", "3"),
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the *Mozilla* Public License, v. 2.0",
        """This Source Code Form is subject to the terms of the *Mozilla* Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    ],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the *Eclipse* Public License 2.0"],
    "BSL-1.0": ["Distributed under the *Boost* Software License, Version 1.0"],
    "CC0-1.0": ["To the extent possible under law, the author has *waived* all copyright and related or neighboring rights to this work", "Released under *CC0* 1.0 Universal"],
    "CC-BY-4.0": [_CC.format("Attribution"), "Licensed under CC *BY* 4.0"],
    "CC-BY-SA-4.0": [_CC.format("Attribution-ShareAlike"), "Licensed under CC *BY-SA* 4.0"],
    "CC-BY-ND-4.0": [_CC.format("Attribution-NoDerivatives"), "Licensed under CC *BY-ND* 4.0"],
    "CC-BY-NC-4.0": [_CC.format("Attribution-NonCommercial"), "Licensed under CC *BY-NC* 4.0"],
    "CC-BY-NC-SA-4.0": [_CC.format("Attribution-NonCommercial-ShareAlike"), "Licensed under CC *BY-NC-SA* 4.0"],
    "CC-BY-NC-ND-4.0": [_CC.format("Attribution-NonCommercial-NoDerivatives"), "Licensed under CC *BY-NC-ND* 4.0"],
    "reserved": ["All rights reserved"],
}


@lru_cache(maxsize=1)
def known_notices() -> dict[str, list[str]]:
    """The headers and the full texts of common licenses, by license."""
    found = {name: list(texts) for name, texts in HEADERS.items()}
    for file in (files("hirelake.llm") / "license_texts").iterdir():
        if file.name.endswith(".txt"):
            found.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text(encoding="utf-8").replace("*", " "))
    return found


FOUND = ArrayType(StructType().add("license", StringType()).add("coverage", DoubleType()).add("start", IntegerType()).add("end", IntegerType()))
_WORD = re.compile(r"\w+(?:[.-]\w+)*")


def aligned(a: Sequence[str], b: Sequence[str]) -> list[tuple[int, int]]:
    """Places of equal words in both, in rising order."""
    pairs, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {w: i for i, w in enumerate(b[b0:b1], b0) if in_b[w] == 1}
        anchors = _rising([(i, place[w]) for i, w in enumerate(a[a0:a1], a0) if in_a[w] == 1 and w in place])
        if anchors:
            pairs += anchors
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:], strict=False)]
    return sorted(pairs)


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of the pairs, sorted by the first number, in which the second rises, too."""
    tops: list[int] = []
    piles: list[int] = []
    back: list[int] = []
    for k, (_, j) in enumerate(pairs):
        at = bisect_left(tops, j)
        tops[at:at + 1], piles[at:at + 1] = [j], [k]
        back.append(piles[at - 1] if at else -1)
    out, k = [], piles[-1] if piles else -1
    while k >= 0:
        out.append(pairs[k])
        k = back[k]
    return out[::-1]


class Scanner:
    def __init__(self, templates: Mapping[str, str | Sequence[str]], coverage: float):
        self.coverage = coverage
        self.templates = []
        self.by_key: dict[str, list[int]] = {}
        for name, text in ((name, x) for name, texts in templates.items() for x in ([texts] if isinstance(texts, str) else texts)):
            words, counts = _WORD.findall(text.lower()), Counter(_WORD.findall(text.lower()))
            named = {w for x in re.findall(r"\*(.+?)\*", text) for w in _WORD.findall(x.lower())}
            # So many words can be missing. One more of them, and one must be there: the longest are the rarest.
            missing = int(len(words) * (1 - coverage) + 1e-9)
            keys = named or set(sorted(words, key=lambda w: (counts[w], -len(w)))[: missing + 1])
            for key in keys:
                self.by_key.setdefault(key, []).append(len(self.templates))
            self.templates.append((name, words, counts, named, keys))

    def find(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """(license, coverage, start, end) of each notice, by start; characters, the end exclusive. Of overlapping ones, that with the most words stays."""
        found, text = [], text or ""
        lower = text.lower()
        if len(lower) == len(text):
            words = _WORD.findall(lower)
        else:
            words = [w.lower() for w in _WORD.findall(text)]
        there, places = Counter(words), None
        for k in sorted({k for w in self.by_key.keys() & there.keys() for k in self.by_key[w]}):
            name, template, counts, named, keys = self.templates[k]
            least = self.coverage * len(template) - 1e-9
            if len(words) < least:
                continue
            if sum(min(n, there[w]) for w, n in counts.items()) < least:
                continue
            places = places or [m.span() for m in _WORD.finditer(lower if len(lower) == len(text) else text)]
            after = again = 0
            for at in (i for i, w in enumerate(words) if w in keys):
                if at < max(after, again):
                    continue
                begin = at - template.index(words[at])
                # Nearby first, so that of two notices in a row each is found; then with room for any words put in.
                for start, stop in ((begin - len(template) // 4, begin + len(template) * 5 // 4), (at - 2 * len(template), at + 2 * len(template) + 1)):
                    first = max(after, start)
                    pairs = aligned(template, words[first:stop])
                    if len(pairs) >= least and named <= {template[i] for i, _ in pairs}:
                        start, after = first + pairs[0][1], first + pairs[-1][1] + 1
                        found.append((len(pairs), name, len(pairs) / len(template), places[start][0], places[after - 1][1]))
                        break
                else:
                    again = at + len(template) // 8  # until there, the stretch is nearly the same
        kept: list[tuple] = []  # by start, and as none overlap also by end
        for _, *notice in sorted(found, key=lambda x: (-x[0], -x[2], x[3], x[1])):
            at = bisect_left(kept, notice[2], key=lambda x: x[2])
            if (not at or kept[at - 1][3] <= notice[2]) and (at == len(kept) or kept[at][2] >= notice[3]):
                kept.insert(at, tuple(notice))
        return kept


def notices(text: str | Column, templates: Mapping[str, str | Sequence[str]] | None = None, coverage: float = 0.8) -> Column:
    """An array of (license, coverage, start, end) for each whole text; empty for a null. Without templates, those of common licenses are used."""
    templates = known_notices() if templates is None else templates

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = Scanner(templates, coverage)
        for texts in batches:
            yield pd.Series([[dict(zip(("license", "coverage", "start", "end"), x, strict=True)) for x in scanner.find(t)] for t in texts], dtype=object)

    scan.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(scan, FOUND)(text)
