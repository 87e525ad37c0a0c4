"""Every job with SQL of its own returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from banklap import jobs
from banklap.oracle import ORACLE_SQL
from conftest import TABLES, data_dir
from compare import diff, duck

# The regular tables, and a copy with nulls, repeated rows and repeated keys.
FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_sql(spark, name, folder):
    tables_dir = data_dir() / folder
    df = getattr(jobs, name)(spark, str(tables_dir))
    expected = duck(tables_dir, TABLES).sql(ORACLE_SQL[name])
    assert df.columns == expected.columns, (df.columns, expected.columns)
    problem = diff(df.collect(), expected.fetchall())
    assert not problem, problem
