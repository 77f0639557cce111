"""Finds license notices in texts by patience alignment with templates.

Around each word that names a license, the text is aligned with that
license's template: words that both have exactly once are anchors, the longest
increasing run of anchors is kept, and the gaps between them are aligned in
the same way.  The share of the template that is covered decides.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from claimcheck.llm.arrays import find_words, limit_batches, slices, text_bytes

COVERAGE = 0.8

#: Word characters in lower case; everything else in ASCII becomes a space.
FOLD = np.array([c if c >= 128 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256)], np.uint8)

#: Whole license texts, each named by its license.
TEXTS = Path(__file__).with_name("license_texts")

MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files, to deal in the Software without restriction, including without limitation the rights to use, "
    "copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software")
MIT_REST = (
    ", and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
    "copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
    "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
    "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
    "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice")
BSD_BINARY = (
    ", this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution. ")
BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission. ")
BSD_REST = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")


def _gnu(license: str, names: str, kind: str, version: str, date: str) -> list[tuple[str, str, str]]:
    """Notice, file header and title of a GNU license."""
    return [(license, names, f"This work is licensed under the GNU {kind} Public License, version {version}."),
            (license, names, "This program is free software: you can redistribute it and/or modify it under the terms of "
             f"the GNU {kind} Public License as published by the Free Software Foundation, either version {version} of "
             "the License"),
            (license, names, f"GNU {kind} Public License Version {version}, {date}")]


#: (license, words that name it, template).  Each template is aligned around
#: every place of its first naming word and must have all of them.
TEMPLATES = [
    ("MIT", "mit", "Released under the MIT License."),
    ("MIT", "sublicense", MIT_GRANT),
    ("MIT", "sublicense", MIT_GRANT + MIT_REST),
    ("Apache-2.0", "apache 2", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "apache 2 january", "Apache License Version 2.0, January 2004"),
    *_gnu("GPL-3.0", "gnu general 3", "General", "3", "29 June 2007"),
    *_gnu("GPL-2.0", "gnu general 2", "General", "2", "June 1991"),
    *_gnu("LGPL-3.0", "lesser 3", "Lesser General", "3", "29 June 2007"),
    *_gnu("LGPL-2.1", "lesser 2 1", "Lesser General", "2.1", "February 1999"),
    *_gnu("AGPL-3.0", "affero 3", "Affero General", "3", "19 November 2007"),
    ("MPL-2.0", "mozilla 2", "This file is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "nc by 4", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "sa by 4", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-SA-4.0", "nc sa by 4", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-4.0", "noncommercial 4", "Creative Commons Attribution-NonCommercial 4.0 International"),
    ("CC-BY-SA-4.0", "sharealike 4", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("CC-BY-NC-SA-4.0", "noncommercial sharealike 4",
     "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"),
    # the start that both have doesn't tell how many clauses follow
    ("BSD", "redistributions", BSD_START),
    ("BSD-2-Clause", "disclaimed", BSD_START + BSD_BINARY + BSD_REST),
    ("BSD-3-Clause", "endorse disclaimed", BSD_START + BSD_BINARY + BSD_NAMES + BSD_REST),
]
TEMPLATES += [(name, "spdx " + re.sub(r"\W", " ", name.lower()), f"SPDX-License-Identifier: {name}")
              for name in sorted({t[0] for t in TEMPLATES} - {"BSD"})]


class Template(NamedTuple):
    license: str
    names: list[int]
    words: list[int]


def _hashed(text: str) -> list[int]:
    data, offsets = text_bytes(pa.array([text]))
    return find_words(FOLD[data], offsets).hash.tolist()


def whole_texts() -> list[Template]:
    """A template of each whole license text, named by its longest word that occurs once and in no other."""
    texts = {path.stem: path.read_text("utf-8") for path in sorted(TEXTS.glob("*.txt"))}
    count = Counter(w for text in texts.values() for w in re.findall(r"[a-z]+", text.lower()))
    out = []
    for name, text in texts.items():
        own = {w for w in re.findall(r"[a-z]+", text.lower()) if count[w] == 1}
        out.append(Template(name, _hashed(max(sorted(own), key=len)), _hashed(text)))
    return out


def templates() -> list[Template]:
    return [Template(name, _hashed(words), _hashed(text)) for name, words, text in TEMPLATES] + whole_texts()


@lru_cache(maxsize=1)
def identifiers() -> list[Template]:
    """The SPDX name of each license, as words."""
    return [Template(name, _hashed(name), _hashed(name)) for name in sorted({t[0] for t in TEMPLATES} - {"BSD"})]


def patience_matches(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Pairs of equal places in ``a`` and ``b``, both increasing."""
    head = 0
    while head < min(len(a), len(b)) and a[head] == b[head]:
        head += 1
    out = [(i, i) for i in range(head)]
    a, b = a[head:], b[head:]
    once = {w for w, n in Counter(a).items() if n == 1} & {w for w, n in Counter(b).items() if n == 1}
    places = {w: i for i, w in enumerate(b)}
    tails: list[int] = []
    piles: list[tuple[int, int, tuple | None]] = []
    for i, word in enumerate(a):
        if word in once:
            at = bisect_left(tails, places[word])
            link = (i, places[word], piles[at - 1] if at else None)
            tails[at:at + 1], piles[at:at + 1] = [places[word]], [link]
    anchors, link = [], piles[-1] if piles else None
    while link:
        anchors.append(link[:2])
        link = link[2]
    if not anchors:
        return out
    since = (0, 0)
    for i, j in [*reversed(anchors), (len(a), len(b))]:
        inner = patience_matches(a[since[0]:i], b[since[1]:j]) if i > since[0] and j > since[1] else []
        out += [(x + since[0] + head, y + since[1] + head) for x, y in inner]
        if i < len(a):
            out.append((i + head, j + head))
        since = (i + 1, j + 1)
    return out


def find_notices(words: list[int], places: np.ndarray, template: Template) -> list[tuple[int, int, int, Template]]:
    """(covered words, first word, last word, template) of all notices of a template."""
    wanted, names = template.words, set(template.names)
    at, slack = wanted.index(template.names[0]), len(wanted) // 4 + 1
    found = []
    for place in places.tolist():
        low = max(0, place - at - slack)
        pairs = patience_matches(wanted, words[low:place - at + len(wanted) + slack])
        matched = {wanted[i] for i, _ in pairs}
        if len(pairs) >= COVERAGE * len(wanted) and names <= matched:
            found.append((len(pairs), pairs[0][1] + low, pairs[-1][1] + low, template))
    return found


def joined_licenses(words: list[int], first: int) -> list[tuple[int, int, int, Template]]:
    """Notices of all licenses in the SPDX line that begins at ``first``, if two or more are joined by OR or AND.

    A line such as ``MIT OR Apache-2.0`` names its licenses one after the
    other; -only and -or-later belong to the name before them.
    """
    only, or_, and_, later = _hashed("only or and later")
    at, found = first + 3, []
    while True:
        fits = [t for t in identifiers() if words[at:at + len(t.words)] == t.words]
        if not fits:
            break
        name = max(fits, key=lambda t: len(t.words))
        found.append((len(name.words), at, at + len(name.words) - 1, name))
        at += len(name.words)
        at += 1 if words[at:at + 1] == [only] else 2 if words[at:at + 2] == [or_, later] else 0
        if words[at:at + 1] not in ([or_], [and_]):
            break
        at += 1
    return found if len(found) > 1 else []


def without_overlaps(found: list[tuple[int, int, int, Template]]) -> list[tuple[int, int, int, Template]]:
    """Of notices that share words, the one that covers most."""
    kept: list[tuple[int, int, int, Template]] = []
    for notice in sorted(found, key=lambda n: (-n[0], n[1])):
        if all(notice[2] < k[1] or k[2] < notice[1] for k in kept):
            kept.append(notice)
    return sorted(kept, key=lambda n: n[1])


def find_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, license, coverage, start, end) of every license notice.

    Places count code points, the end is exclusive.  Letters match in either
    case, and punctuation is ignored.  An SPDX line that joins licenses by OR or
    AND has a row for each, at its name.  Documents without a notice, null and
    empty ones have no row; a notice given twice has two.
    """
    known, spdx = templates(), _hashed("spdx")[0]
    schema = T.StructType([docs.schema["doc_id"], T.StructField("license", T.StringType()),
                           T.StructField("coverage", T.DoubleType()), T.StructField("start", T.LongType()),
                           T.StructField("end", T.LongType())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            words = find_words(FOLD[data], offsets)
            chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
            rows, out = [], []
            found = defaultdict(list)
            for template in known:
                places = np.flatnonzero(words.hash == np.uint64(template.names[0]))
                for text in np.unique(words.text[places]).tolist():
                    lo, hi = np.searchsorted(words.text, [text, text + 1])
                    own = places[(places >= lo) & (places < hi)] - lo
                    found[text] += find_notices(words.hash[lo:hi].tolist(), own, template)
            for text in sorted(found):
                lo = np.searchsorted(words.text, text)
                notices = []
                for notice in without_overlaps(found[text]):
                    joined = notice[3].names[0] == spdx and joined_licenses(
                        words.hash[lo:np.searchsorted(words.text, text + 1)].tolist(), notice[1])
                    notices += joined or [notice]
                for covered, first, last, template in notices:
                    rows.append(text)
                    out.append((template.license, covered / len(template.words),
                                int(chars[words.start[lo + first]] - chars[offsets[text]]),
                                int(chars[words.end[lo + last]] - chars[offsets[text]])))
            kinds = [pa.string(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())),
                 *[pa.array([r[k] for r in out], kind) for k, kind in enumerate(kinds)]], schema.names)

    return limit_batches(docs).select("doc_id", "text").mapInArrow(scan, schema)


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
