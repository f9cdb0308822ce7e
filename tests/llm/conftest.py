import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    BENCHMARK_SCHEMA,
    make_edge_case_benchmark,
    make_edge_case_documents,
    with_conflicting_columns,
)
from vacansift.llm.tables import read_documents


def _write_data_dir(path_factory, documents: list[dict], benchmark: list[dict]) -> str:
    data_dir = path_factory.mktemp("corpus")
    (data_dir / "documents.parquet").mkdir()
    for part in range(3):
        pq.write_table(
            pa.Table.from_pylist(documents[part::3], DOCUMENT_SCHEMA),
            data_dir / f"documents.parquet/{part}.parquet",
        )
    pq.write_table(
        pa.Table.from_pylist(benchmark, BENCHMARK_SCHEMA),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_rows():
    return make_edge_case_documents()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_rows):
    return _write_data_dir(tmp_path_factory, odd_rows, make_edge_case_benchmark())


@pytest.fixture(scope="session")
def uniquely_numbered_dir(tmp_path_factory, odd_rows):
    rows = [row | {"doc_id": doc_id} for doc_id, row in enumerate(odd_rows)]
    return _write_data_dir(tmp_path_factory, rows, make_edge_case_benchmark())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return _write_data_dir(tmp_path_factory, [], [])


@pytest.fixture(scope="session")
def null_dir(tmp_path_factory):
    return _write_data_dir(tmp_path_factory, [{}, {}, {"doc_id": 1}], [{}])


@pytest.fixture
def odd(spark, odd_dir):
    """Return a factory for the edge-case documents with `CONFLICTING_COLUMNS` and any extra columns added."""
    return lambda *extra_columns: with_conflicting_columns(
        read_documents(spark, odd_dir), *extra_columns
    )
