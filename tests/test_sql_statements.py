"""Compare each query that has an equivalent SQL statement with DuckDB's result for that statement."""

import duckdb
import pytest

from tests.comparing import assert_same_rows
from tests.running import QUERIES, prefetch_query_results
from tillstats.queries import sql
from tillstats.sources.tables import FEED, SALES


@pytest.fixture(scope="module")
def database(small):
    with duckdb.connect() as connection:
        for table in (SALES, FEED):
            connection.sql(
                f"CREATE VIEW {table.name} AS FROM '{table.path(small.folder)}'"
            )
        yield connection


@pytest.fixture(scope="module")
def on_small_tables(request, spark, small):
    return prefetch_query_results(request, spark, small.folder)


@pytest.mark.parametrize("name", [name for name in sql.names() if name in QUERIES])
def test_query_matches_duckdb(on_small_tables, database, name):
    assert_same_rows(
        on_small_tables[name].result(),
        database.sql(sql.get_statement(name)).to_arrow_table().to_pylist(),
    )
