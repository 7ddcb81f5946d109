"""Every query that has a DuckDB statement returns the same rows as the statement."""

from __future__ import annotations

import pytest

from tarmac.plans import (
    daily_jobs,
    daily_sql,
    file_jobs,
    file_sql,
    flight_jobs,
    flight_sql,
    table_jobs,
    table_sql,
    text_jobs,
    text_sql,
)
from tests import oracle

PAIRS = [(jobs, sqls, name) for jobs, sqls in
         [(flight_jobs, flight_sql), (text_jobs, text_sql), (file_jobs, file_sql),
          (table_jobs, table_sql), (daily_jobs, daily_sql)]
         for name in sorted(dir(sqls)) if name.endswith("_SQL") and not name.startswith("_")]


@pytest.mark.parametrize("jobs,sqls,name", PAIRS, ids=[p[2][:-4].lower() for p in PAIRS])
def test_query_matches_statement(spark, sf001, jobs, sqls, name):
    query = getattr(jobs, name[:-4].lower())
    df = query(spark, sf001)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = oracle.duckdb_rows(sf001, getattr(sqls, name))
    assert cols == df.columns
    assert oracle.same(rows, expected), oracle.diff(rows, expected)
