"""Licence notices in documents, with their place and how much of them matches."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Usual notices of common licences, and what their texts begin with.
NOTICES = {
    "0BSD": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License.", "Apache License Version 2.0, January 2004"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met", "Released under the BSD License",
            "Licensed under the BSD License"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0",
                "Boost Software License - Version 1.0 - August 17th, 2003"],
    "CC0-1.0": ["Licensed under CC0 1.0", "CC0 1.0 Universal Public Domain Dedication",
                "Creative Commons Legal Code CC0 1.0 Universal",
                "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work"],
    "ISC": ["Released under the ISC License", "Licensed under the ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1",
                "Licensed under the Mozilla Public License, version 1.1"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                "Licensed under the Mozilla Public License, version 2.0",
                "Mozilla Public License Version 2.0 1. Definitions"],
    "Unlicense": ["This is free and unencumbered software released into the public domain",
                  "Released under the Unlicense", "Licensed under the Unlicense"],
    "Zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
             "be held liable for any damages arising from the use of this software", "Released under the zlib License"],
}
for version in ("1.0", "2.0"):
    NOTICES[f"EPL-{version}"] = [
        f"Licensed under the Eclipse Public License, version {version}", f"Eclipse Public License - v {version}",
        f"made available under the terms of the Eclipse Public License v{version}",
        f"made available under the terms of the Eclipse Public License {version}"]
for short, kind, version, date in (
        ("GPL", "", "1.0", "February 1989"), ("GPL", "", "2.0", "June 1991"), ("GPL", "", "3.0", "29 June 2007"),
        ("LGPL", "Library", "2.0", "June 1991"), ("LGPL", "Lesser", "2.1", "February 1999"),
        ("LGPL", "Lesser", "3.0", "29 June 2007"), ("AGPL", "Affero", "3.0", "19 November 2007")):
    number, title = version.removesuffix(".0"), f"GNU {kind} General Public License"
    NOTICES[f"{short}-{version}"] = [
        f"licensed under the {title}, version {number}", f"{title} Version {number}, {date}",
        f"under the terms of the {title} as published by the Free Software Foundation, either version {number} of the "
        "License, or (at your option) any later version",
        f"under the terms of the {title} as published by the Free Software Foundation, version {number}",
        f"under the terms of the {title} version {number}",
        f"Licensed under the {short}v{number}", f"Licensed under the {short} v{number}", f"Licensed under {short}-{version}"]
for kind, title in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                    ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    spaced = title.replace("ShareAlike", "Share Alike").replace("NoDerivatives", "NoDerivs")
    for version, area in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"),
                          ("4.0", "International")):
        NOTICES[f"CC-{kind}-{version}"] = [f"Licensed under CC {kind} {version}"] + [
            f"licensed under a Creative Commons {name} {version} {rest}"
            for name in sorted({title, spaced, spaced.replace("NonC", "Non-C")}) for rest in (f"{area} License", "License")]
for name, title in (("MIT", "MIT License"), ("ISC", "ISC License"), ("BSD", "BSD License"), ("Zlib", "zlib License"),
                    ("Unlicense", "Unlicense"), ("Apache-2.0", "Apache License, Version 2.0"),
                    ("MPL-2.0", "Mozilla Public License, version 2.0")):
    NOTICES[name].append(f"Distributed under the {title}")
for name in NOTICES:
    if name.startswith(("GPL", "LGPL", "AGPL")):
        NOTICES[name].append(f"Licensed under {name.removesuffix('.0').replace('-', 'v')}")
    for identifier in ("BSD-2-Clause", "BSD-3-Clause") if name == "BSD" else (name,):
        NOTICES[name].append(f"SPDX-License-Identifier: {identifier}")
# Whole texts of the short licences, without their copyright lines.
NO_FEE = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
          "granted")
NO_FEE_WARRANTY = (
    "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL "
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
    "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN "
    "AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR "
    "PERFORMANCE OF THIS SOFTWARE.")
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution.")
BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.")
BSD_WARRANTY = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
FULL_TEXTS = {
    "0BSD": [f"{NO_FEE}. {NO_FEE_WARRANTY}"],
    "BSD": [f"{BSD_CONDITIONS} {BSD_WARRANTY}", f"{BSD_CONDITIONS} {BSD_NAMES} {BSD_WARRANTY}"],
    "ISC": [f"{NO_FEE}, provided that the above copyright notice and this permission notice appear in all copies. "
            f"{NO_FEE_WARRANTY}"],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions: The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS "
            "OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE "
            "AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR "
            "OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION "
            "WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."],
}
for name, texts in FULL_TEXTS.items():
    NOTICES[name] += texts
# Words that tell licences apart: the first have to be in a copy of a notice that
# has them, the others must not be in the copy of one without them either.
NAMES = set("affero apache boost bsd cc0 commons eclipse gnu isc mit mozilla unlicense zlib".split())
KINDS = set("affero alike derivatives derivs lesser library nc nd noderivatives noderivs noncommercial commercial sa "
            "sharealike".split())
VERSION = re.compile(r"(?<![a-z0-9.])v?(\d{1,2}(?:\.\d+)*)(?![a-z0-9])")
# Words of a fingerprint, and fingerprints of which the smallest is kept. A
# shared run of GRAM + WINNOW - 1 words is sure to share a fingerprint.
GRAM, WINNOW = 3, 3
# Words that may be missing or added between a notice and its copy.
BAND = 4
MIN_COVERAGE = 0.85
WORD = re.compile(r"[a-z0-9]+")


def lower_in_place(text: str) -> str:
    """The text in lower case with every character in its place; a few capitals would become two characters."""
    lowered = text.lower()
    return lowered if len(lowered) == len(text) else "".join(c.lower() if c.isascii() else c for c in text)


def versions(text: str) -> set[str]:
    """Version numbers in a text in lower case; 2.0 is 2."""
    return {re.sub(r"(\.0)+$", "", number) for number in VERSION.findall(text)}


class NoticeIndex:
    """Inverted index from winnowed fingerprints to the notices that have them."""

    def __init__(self, notices: dict[str, list[str]]):
        self.notices = [(name, WORD.findall(text.lower())) for name, texts in sorted(notices.items())
                        for text in texts]
        self.versions = [versions(text.lower()) for _, texts in sorted(notices.items()) for text in texts]
        self.numbers = {word: i + 1 for i, word in enumerate(sorted({w for _, ws in self.notices for w in ws}))}
        self.coded = [np.array([self.numbers[word] for word in words]) for _, words in self.notices]
        self.postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for notice, coded in enumerate(self.coded):
            grams = self.grams(coded)
            keep = {int(np.argmin(grams[i:i + WINNOW])) + i for i in range(max(1, len(grams) - WINNOW + 1))}
            for place in sorted(keep):
                self.postings[int(grams[place])].append((notice, place))
        self.known = np.array(sorted(self.postings), dtype=np.uint64)

    def grams(self, numbers: np.ndarray) -> np.ndarray:
        """A fingerprint for each run of ``GRAM`` word numbers."""
        n = max(0, len(numbers) - GRAM + 1)
        code = np.zeros(n, dtype=np.uint64)
        for i in range(GRAM):
            code = (code + numbers[i:i + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        return code

    def align(self, notice: np.ndarray, words: np.ndarray, start: int) -> tuple[int, int, int]:
        """Most words the notice shares in order with the text near ``start``; the first and last of them.

        Notice word i is compared with the text's words from ``start + i -
        BAND`` to ``start + i + BAND`` only.
        """
        tightest = lambda state: (state[0], state[1], -state[2])
        best: list[tuple[int, int, int] | None] = [None] * (2 * BAND + 2)
        for i, word in enumerate(notice):
            row: list[tuple[int, int, int] | None] = [None]
            for shift in range(2 * BAND + 1):
                at = start + i + shift - BAND
                states = [best[shift], best[shift + 1], row[-1]]
                if 0 <= at < len(words) and words[at] == word:
                    count, first, _ = best[shift] or (0, at, at)
                    states.append((count + 1, first, at))
                row.append(max(filter(None, states), key=tightest, default=None))
            best = [*row[1:], None]
        return max(filter(None, best), key=tightest, default=(0, 0, 0))

    def same_license(self, notice: int, words: list[str], passage: str) -> bool:
        """Whether the passage has the notice's version and the words that tell its licence apart."""
        wanted, found = set(self.notices[notice][1]), set(words)
        return (wanted & NAMES <= found and wanted & KINDS == found & KINDS
                and self.versions[notice] <= versions(passage))

    def scan(self, text: str | None) -> list[tuple[str, int, int, float]]:
        """Licence, start, end and coverage of every notice in the text, the best where several overlap."""
        words = WORD.findall(lowered := lower_in_place(text or ""))
        numbers = np.fromiter((self.numbers.get(word, 0) for word in words), dtype=np.int64, count=len(words))
        grams = self.grams(numbers)
        places = [match.span() for match in WORD.finditer(lowered)]
        matches = []
        candidates = {(notice, at - place) for at in np.flatnonzero(np.isin(grams, self.known)).tolist()
                      for notice, place in self.postings[int(grams[at])]}
        for notice, start in candidates:
            name, wanted = self.notices[notice]
            # Most candidates share too few words with the text around to be worth aligning.
            around = set(numbers[max(0, start - BAND):max(0, start + len(wanted) + BAND)].tolist())
            if sum(word in around for word in self.coded[notice].tolist()) < MIN_COVERAGE * len(wanted):
                continue
            count, first, last = self.align(self.coded[notice], numbers, start)
            if count < MIN_COVERAGE * len(wanted):
                continue
            # A version number may go on after the last word that matches.
            end = re.compile(r"(?:\.\d+)*").match(lowered, places[last][1]).end()
            if self.same_license(notice, words[first:last + 1], lowered[places[first][0]:end]):
                matches.append((-count, -count / len(wanted), first, last, name))
        if not matches:
            return []
        kept: list[tuple[str, int, int, float]] = []
        taken = np.zeros(len(places), dtype=bool)
        for _, coverage, first, last, name in sorted(matches):
            if not taken[first:last + 1].any():
                taken[first:last + 1] = True
                kept.append((name, places[first][0], places[last][1], -coverage))
        return sorted(kept, key=lambda match: match[1])


@lru_cache(maxsize=4)
def notice_index(notices: tuple[tuple[str, tuple[str, ...]], ...]) -> NoticeIndex:
    """The worker's index of these notices, kept from task to task."""
    return NoticeIndex({name: list(texts) for name, texts in notices})


def license_matches(docs: DataFrame, notices: dict[str, list[str]] | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices found in whole texts, one row for each.

    ``notices`` maps a licence's name to texts of its notice. Fingerprints
    pick the candidates; each is aligned with the text around its fingerprint
    and reported if ``MIN_COVERAGE`` of its words are there in order, with its
    version and the words that tell its licence from others. Returns
    ``id_col``, ``license``, ``start`` and ``end`` (characters of the text) and
    ``coverage``. Where notices overlap, the one with most
    matching words is reported. Null and empty texts have none.
    """
    fixed = tuple((name, tuple(texts)) for name, texts in (notices or NOTICES).items())

    @F.pandas_udf("array<struct<license:string,start:long,end:long,coverage:double>>")
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = notice_index(fixed)
        for batch in texts:
            yield pd.Series([[dict(zip(("license", "start", "end", "coverage"), match))
                              for match in index.scan(text)] for text in batch])

    return docs.select(id_col, F.explode(scan(text_col)).alias("found")).select(id_col, "found.*")
