"""Delimited files are read in parts, and no part breaks a record."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from claimcheck.session import materialize
from claimcheck.sources import delimited


def test_one_file_is_read_by_many_tasks(spark, tmp_path, monkeypatch):
    # fields made up for the test
    rnd = random.Random(4)
    pieces = ["road", ",", '""', "\n", "\r\n", "학교", " ", "\n\n"]
    rows = [[str(i), "".join(rnd.choices(pieces, k=rnd.choice([1, 5, 90_000]))), "end"] for i in range(100)]
    text = "﻿a,b,c\n" + "".join(f'{a},"{b}",{c}\n' + "\n" * (int(a) % 50 == 0) for a, b, c in rows)
    (tmp_path / "one.csv").write_bytes(text.encode())
    (tmp_path / "two.csv").write_bytes('﻿a,b,c\r\nx,"y\r\nz",end\r\n'.encode())
    written = []
    monkeypatch.setattr(delimited, "materialize", lambda df: written.append(materialize(df)) or written[-1])
    records = delimited.read_records(spark, str(tmp_path))
    fields = F.from_csv("text", "a string, b string, c string", {"escape": '"', "multiLine": "true"})
    got = records.select(fields.alias("r")).select("r.*").collect()
    assert written[0].filter("file like '%one.csv' and open").count() > 0
    want = [(a, b.replace('""', '"'), c) for a, b, c in rows] + [("x", "y\r\nz", "end")]
    assert sorted(map(tuple, got)) == sorted(want)
