"""Every query with a SQL restatement returns the same rows as the SQL on the same tables."""

from __future__ import annotations

import pytest

from taxoprofile import jobs, oracles

from .compare import same_rows

SQL = oracles.all_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    ok, detail = same_rows(df, sf001, SQL[name])
    assert ok, detail
