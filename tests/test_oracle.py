"""Every query with a SQL statement is compared with DuckDB running that SQL
over the same tables (as multisets, floats to 1e-6 relative)."""

from __future__ import annotations

import os

import pytest
from claimcheck.operators import score as S
from claimcheck.operators import text_vectors as TV
from claimcheck.plans import jobs
from tests.oracle import assert_same, duck


def test_risk_report_matches_sql(spark, sf001):
    got = jobs.risk_report(spark, sf001).drop("generated_at")
    assert_same(got, duck(sf001), RISK_REPORT_SQL)


RISK_REPORT_SQL = "WITH " + S.scoring_ctes() + """,
lv AS (SELECT * FROM (VALUES ('위험'), ('주의'), ('정상')) t(risk_level)),
n AS (SELECT count(*) AS n, sum(CAST(USD_Commitment AS DECIMAL(38,10))) AS s FROM scored_full),
per AS (
  SELECT lv.risk_level, count(f.risk_level) AS c,
    sum(CAST(f.USD_Commitment AS DECIMAL(38,10))) AS m
  FROM lv LEFT JOIN scored_full f ON f.risk_level = lv.risk_level GROUP BY lv.risk_level)
SELECT n.n AS total_projects, CAST(trunc(n.s) AS BIGINT) AS total_investment,
  CAST(trunc(n.s / n.n) AS BIGINT) AS average_investment,
  (SELECT map_from_entries(list({'k': risk_level, 'v': {'count': c,
      'percentage': round_even(100.0 * c / n.n, 1),
      'investment': coalesce(CAST(trunc(m) AS BIGINT), 0),
      'avg_investment': CASE WHEN c = 0 THEN 0 ELSE CAST(trunc(m / c) AS BIGINT) END}}))
   FROM per) AS risk_distribution,
  (SELECT {'text_inconsistency': count(*) FILTER (WHERE text_inconsistency),
           'investment_inconsistency': count(*) FILTER (WHERE investment_inconsistency),
           'excessive_markers': count(*) FILTER (WHERE excessive_markers)} FROM scored_full)
    AS pattern_statistics
FROM n
"""
