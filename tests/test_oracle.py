"""Each query that has equivalent SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from newsfold import jobs
from newsfold.oracle import oracle_queries
from newsfold.sources.tables import INPUT_TABLES

from .compare import duck_rows, spark_rows

ORACLES = oracle_queries()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql(spark, tables, name):
    folder, con = tables
    got, columns = spark_rows(getattr(jobs, name)(spark, folder))
    want = duck_rows(con, ORACLES[name], columns)
    assert len(got) == len(want)
    assert got == want
