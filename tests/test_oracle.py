"""Every query with SQL beside its code returns what DuckDB returns for that SQL."""

from __future__ import annotations

import os

import pytest

from cadlake import jobs
from oracle import assert_same, sql_files

SQL = sql_files()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    with open(SQL[name], encoding="utf-8") as f:
        sql = f.read()
    assert_same(getattr(jobs, name)(spark, root), sql, root)


def test_every_sql_names_a_job():
    assert all(hasattr(jobs, n) for n in SQL)
