"""Links between similar projects against a comparison of all pairs."""

from __future__ import annotations

import random

from claimcheck.operators import co_reports as CR


def test_links_and_groups_equal_all_pairs(spark):
    rnd = random.Random(2)
    words = "solar road school clinic port".split()
    rows = [(i, rnd.randint(1, 3), rnd.randint(1, 2), rnd.choice([None, 2019, 2020, 2021, 2022]),
             rnd.choice([95.0, 100.0, 100.0, 105.0, 110.2, 1e300]), rnd.sample(words, rnd.randint(0, 5))) for i in range(150)]
    projects = spark.createDataFrame(rows, "id bigint, donor_code bigint, recipient_code bigint, Year int, "
                                           "USD_Commitment double, words array<string>")
    want = {}
    for a in rows:
        for b in rows:
            common = len(set(a[5]) & set(b[5]))
            if (a[0] < b[0] and a[1] != b[1] and a[2] == b[2] and None not in (a[3], b[3]) and abs(a[3] - b[3]) <= 1
                    and min(a[4], b[4]) >= 0.95 * max(a[4], b[4]) and common and common / len(set(a[5] + b[5])) >= 0.6):
                want[a[0], b[0]] = common / len(set(a[5] + b[5]))
    links = CR.project_links(projects)
    got = links.collect()
    assert {(min(r.a, r.b), max(r.a, r.b)): r.similarity for r in got} == want and len(got) == len(want) > 100
    group = {i: i for pair in want for i in pair}
    for _ in group:
        for a, b in want:
            group[a] = group[b] = min(group[a], group[b])
    assert {r["id"]: r["group"] for r in CR.linked_groups(links).collect()} == group


def test_long_chains_and_no_links(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)], "a bigint, b bigint")
    assert {r["group"] for r in CR.linked_groups(chain).collect()} == {0}
    assert CR.linked_groups(chain.limit(0)).collect() == []


def test_growing_tables_are_not_broadcast(spark, capsys):
    projects = spark.createDataFrame([(i, i % 2, 1, 2020, 100.0, ["solar", "road"]) for i in range(6)],
                                     "id bigint, donor_code bigint, recipient_code bigint, Year int, USD_Commitment double, words array<string>")
    links = CR.project_links(CR.materialize(projects))
    assert links.count() == 9
    links.explain()
    assert "Broadcast" not in capsys.readouterr().out
