"""Tests that corpus queries expressible in SQL match their DuckDB reference results."""

import duckdb
import pyarrow as pa
import pytest

from epimart.llm import queries, statements
from tests.compare import assert_rows

SQL_BY_QUERY = {
    queries.exact_duplicates: statements.EXACT_DUPLICATES_SQL,
    queries.near_duplicates: statements.NEAR_DUPLICATES_SQL,
    queries.repeated_lines: statements.REPEATED_LINES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, medium_dir, query):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
        expected = pa.table(conn.sql(SQL_BY_QUERY[query]))
    actual = query(spark, medium_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, expected)
