"""Check that every named query with a DuckDB reference statement returns exactly the same rows."""

from pathlib import Path

import pytest

from tests.support.tables import assert_same_rows, run_duckdb
from vacansift.plans import named_queries, sql

QUERIES = named_queries()
QUERIES_WITH_SQL = sorted(
    path.stem
    for path in Path(sql.__file__).parent.glob("*.sql")
    if path.stem in QUERIES
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = run_duckdb(data_dir, sql.duckdb_sql(name))
    result_df = QUERIES[name](spark, data_dir)

    assert expected, "the comparison needs rows to mean anything"
    assert result_df.columns == list(expected[0])
    assert_same_rows(result_df, expected)
