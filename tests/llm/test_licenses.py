from adoption_mart.llm.licenses import FULL_TEXTS, NOTICES, NoticeIndex, license_matches


def test_notices_and_near_misses(spark):
    texts = ["Some text.\nReleased under the MIT License. More text.", "Licensed under the Apache License, Version 2.0",
             "This work is licensed under the GNU General Public License, version 3.",
             "licensed under the new GNU General Public Licence License, version 3", "Licensed under CC BY-NC 4.0.",
             "Licensed under the Other License.", "The license is under discussion.", "", None, "MIT",
             "Released under the MIT License. " * 2]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, license string")
    got = sorted((r.doc_id, r.license, texts[r.doc_id][r.start:r.end]) for r in license_matches(docs).collect())
    assert got == [
        (0, "MIT", "Released under the MIT License"), (1, "Apache-2.0", texts[1]), (2, "GPL-3.0", texts[2][13:-1]),
        (3, "GPL-3.0", texts[3]), (4, "CC-BY-NC-4.0", texts[4][:-1]),
        (10, "MIT", "Released under the MIT License"), (10, "MIT", "Released under the MIT License")]
    assert license_matches(docs.limit(0)).count() == 0


def test_headers_and_versions():
    index = NoticeIndex(NOTICES)
    header = ("you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software "
              "Foundation, either version {} of the License, or (at your option) any later version.")
    wanted = {
        header.format("General Public License", 3): ["GPL-3.0"], header.format("General Public License", 2): ["GPL-2.0"],
        header.format("Lesser General Public License", 2.1): ["LGPL-2.1"],
        header.format("Affero General Public License", 3): ["AGPL-3.0"], header.format("General Public License", 7): [],
        "Licensed under CC BY-SA 3.0": ["CC-BY-SA-3.0"], "Licensed under CC BY-NC-ND 2.5.": ["CC-BY-NC-ND-2.5"],
        "Licensed under CC BY-SA 9.0": [], "Licensed under the GNU General Public License, version 2.7": [],
        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License":
            ["CC-BY-NC-SA-4.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "made available under the terms of the Eclipse Public License v2.0": ["EPL-2.0"],
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.": ["ISC"],
        "CC0 1.0 Universal Public Domain Dedication": ["CC0-1.0"]}
    assert {text: [match[0] for match in index.scan(text)] for text in wanted} == wanted
    assert all(index.scan(text)[0][0] == name for name, texts in NOTICES.items() for text in texts)


def test_identifiers_and_short_forms():
    index = NoticeIndex(NOTICES)
    wanted = {"Distributed under the terms of the MIT License": "MIT", "Licensed under GPLv2": "GPL-2.0",
              "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0", "# SPDX-License-Identifier: MIT": "MIT",
              "SPDX-License-Identifier: BSD-3-Clause": "BSD", "SPDX-License-Identifier: LGPL-2.1-only": "LGPL-2.1",
              "SPDX-License-Identifier: CC-BY-NC-SA-4.0": "CC-BY-NC-SA-4.0", "SPDX-License-Identifier: Apache-2.0": "Apache-2.0"}
    assert {text: [match[0] for match in index.scan(text)] for text in wanted} == {t: [name] for t, name in wanted.items()}
    assert index.scan("SPDX-License-Identifier: Other-7.0") == []


def test_whole_licenses_at_their_real_place():
    index = NoticeIndex(NOTICES)
    for name, texts in FULL_TEXTS.items():
        for text in texts:
            wrapped = text.replace(". ", ".\n\n")
            (found, start, end, coverage), = index.scan(f"\u0130\u0130\u0130 {wrapped} More text follows here.")
            assert (found, start, coverage) == (name, 4, 1.0) and end == 4 + len(wrapped) - 1
