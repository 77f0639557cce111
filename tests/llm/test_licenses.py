from __future__ import annotations

from claimcheck.llm.licenses import BSD_BINARY, BSD_REST, BSD_START, TEMPLATES, TEXTS, find_licenses, patience_matches

NOISE = " ".join(f"under the license noise{i}" for i in range(300))
MIT = TEMPLATES[0][2]


def test_alignment():
    assert patience_matches([1, 2, 3], [0, 1, 9, 2, 3]) == [(0, 1), (1, 3), (2, 4)]
    assert patience_matches([1, 5, 1, 2], [1, 1, 2, 5]) == [(0, 0), (2, 1), (3, 2)]
    assert patience_matches([], [1]) == patience_matches([1], [2]) == []


def test_notices(spark):
    long = TEMPLATES[1][2]
    rows = [(1, f"é {MIT}"), (2, f"{NOISE}\n{MIT.upper()} {NOISE} {MIT}"), (3, NOISE), (4, None), (5, ""),
            (6, "Released under the terms license."), (None, long.replace("merge", "join")), (1, f"é {MIT}"),
            *[(10 + i, f"{NOISE} {t[2]} {NOISE}") for i, t in enumerate(TEMPLATES)]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id int, text string, license int")
    found = [tuple(r) for r in find_licenses(docs).collect()]
    assert [f for f in found if f[0] == 1] == [(1, "MIT", 1.0, 2, 2 + len(MIT) - 1)] * 2
    assert [f[:3] for f in found if f[0] == 2] == [(2, "MIT", 1.0)] * 2
    assert not {3, 4, 5, 6} & {f[0] for f in found}
    assert [0.9 < f[2] < 1 for f in found if f[0] is None] == [True]
    assert [(f[0] - 10, f[1]) for f in sorted(f for f in found if f[0] and f[0] >= 10)] == [
        (i, t[0]) for i, t in enumerate(TEMPLATES)]
    assert find_licenses(docs.limit(0)).count() == 0


def test_headers_whole_texts_and_identifiers(spark):
    header = ("This file is part of it. It is free software: you can redistribute it and/or modify\n# it under the terms of "
              "the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the "
              "License, or\n# (at your option) any later version.")
    rows = [("GPL-3.0", header), ("LGPL-2.1", header.replace("General", "Lesser General").replace("version 3", "version 2.1")),
            ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nCopyright"),
            ("Apache-2.0", "// SPDX-License-Identifier: Apache-2.0\nint x;"),
            ("GPL-2.0", "SPDX-License-Identifier: GPL-2.0-only"), ("BSD-2-Clause", BSD_START + BSD_BINARY + BSD_REST),
            *[(path.stem, path.read_text("utf-8")) for path in TEXTS.glob("*.txt")]]
    docs = spark.createDataFrame([(i, f"{NOISE} {text} {NOISE}") for i, (_, text) in enumerate(rows)], "doc_id int, text string")
    assert sorted((r.doc_id, r.license) for r in find_licenses(docs).collect()) == [(i, n) for i, (n, _) in enumerate(rows)]


def test_identifiers_joined_in_one_line(spark):
    rows = {"MIT OR Apache-2.0": ["Apache-2.0", "MIT"], "Apache-2.0 OR MIT": ["Apache-2.0", "MIT"],
            "(GPL-2.0-or-later AND BSD-3-Clause) OR MPL-2.0": ["BSD-3-Clause", "GPL-2.0", "MPL-2.0"],
            "GPL-2.0-only OR GPL-3.0-only": ["GPL-2.0", "GPL-3.0"], "CC-BY-NC-SA-4.0": ["CC-BY-NC-SA-4.0"], "MIT or so": ["MIT"]}
    docs = spark.createDataFrame([(k, f"é // SPDX-License-Identifier: {k}\nimport os") for k in rows], "doc_id string, text string")
    found = find_licenses(docs).join(docs, "doc_id").selectExpr(
        "doc_id", "license", "substring(text, start + 1, end - start) AS named").collect()
    assert {k: sorted(r.license for r in found if r.doc_id == k) for k in rows} == rows
    assert all(r.named == r.license for r in found if " OR " in r.doc_id)
