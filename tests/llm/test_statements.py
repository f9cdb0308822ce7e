"""Check that corpus queries return the same rows as their DuckDB reference SQL, where one exists."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.tables import assert_same_rows
from vacansift.llm import queries, statements

SQL_BY_QUERY = {
    queries.common_lines: statements.COMMON_LINES_SQL,
    queries.repeated_words: statements.REPEATED_WORDS_SQL,
    queries.contamination: statements.CONTAMINATION_SQL,
}


@pytest.mark.parametrize("folder", ["sample_dir", "uniquely_numbered_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_duckdb_reference(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        expected = pa.table(connection.sql(SQL_BY_QUERY[query]))

    result = query(spark, data_dir)

    assert result.columns == expected.column_names
    assert_same_rows(result, expected.to_pylist())
