"""Helpers for building small input tables and comparing results."""

from datetime import UTC, datetime, timedelta
from html import escape
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from vacansift.schemas import TABLE_SCHEMAS

START_TIME = datetime(2024, 6, 3, tzinfo=UTC)
BASE_URL = "https://jobs.example.org"
PROFILE = {
    "site_id": 1,
    "source": "Example jobs",
    "base_url": BASE_URL,
    "unwanted_text": "[promo]",
    "logo": f"{BASE_URL}/logo.png",
    "country": "Canada",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def time_at(**elapsed) -> datetime:
    return START_TIME + timedelta(**elapsed)


def _make_snapshot(page_id: int) -> dict:
    timestamp = time_at(minutes=page_id)
    return {
        "crawl_id": 1,
        "site_id": 1,
        "step_no": 1,
        "captured_at": timestamp,
        "landed_at": timestamp,
    }


def make_card(page_id: int = 1, card_pos: int = 0, **values) -> dict:
    """Build a valid raw card, captured `page_id` minutes after `START_TIME`."""
    defaults = {
        "title": "cook",
        "date": "June 1, 2024",
        "business": "Diner",
        "location_parts": ["Laval (QC)"],
        "salary": "$20 hourly",
        "href": "/p/1",
    }
    return (
        {"page_id": page_id, "card_pos": card_pos}
        | _make_snapshot(page_id)
        | defaults
        | values
    )


def card_markup(values: dict) -> str:
    def render_optional(template: str, value: str | None) -> str:
        return "" if value is None else template.format(escape(value))

    parts = [
        escape(part) for part in values["location_parts"] or [] if part is not None
    ]
    return "".join(
        [
            '<article class="result action-buttons"><a class="resultJobItem"',
            render_optional(' href="{}"', values["href"]),
            '><h3 class="title">',
            render_optional(
                '<span class="noctitle">{}<span class="flag">New</span></span>',
                values["title"],
            ),
            '</h3><ul class="list-unstyled">',
            render_optional('<li class="date">{}</li>', values["date"]),
            render_optional('<li class="business">{}</li>', values["business"]),
            f'<li class="location">{"<br>".join(parts)}</li>',
            render_optional(
                '<li class="salary"><span class="label">Salary</span>{}</li>',
                values["salary"],
            ),
            "</ul></a></article>",
        ]
    )


def make_page(page_id: int, *cards: dict, **values) -> dict:
    """Build a result page containing the given cards, captured `page_id` minutes after `START_TIME`."""
    html = f"<html><body>{''.join(map(card_markup, cards))}</body></html>"
    return (
        {"page_id": page_id, "url": f"{BASE_URL}/search", "html": html}
        | _make_snapshot(page_id)
        | values
    )


def make_item(item_id: int, payload: str | None, **values) -> dict:
    return {"item_id": item_id, "payload": payload} | _make_snapshot(item_id) | values


def make_document(doc_id: int, **values) -> dict:
    defaults = {
        "title": "cook",
        "date": START_TIME.date(),
        "business": "Diner",
        "location": "Laval (QC)",
    }
    return (
        {
            "doc_id": doc_id,
            "job_link": f"{BASE_URL}/p/{doc_id}",
            "captured_at": START_TIME,
        }
        | defaults
        | values
    )


def to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the declared schema of `table`, filling missing columns with null."""
    columns = (column.split(" ") for column in TABLE_SCHEMAS[table].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema({name: _ARROW_TYPES[data_type] for name, data_type in columns})
    )


def frame(spark, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows))


def write_table(
    output_dir: Path, table: str, rows: list[dict], name: str | None = None
) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    path = output_dir / f"{name or table}.parquet"
    pq.write_table(to_arrow_table(table, rows), path)
    return str(path)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_rows(result) -> list[dict]:
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def evaluate_expression(spark, expression: str, **columns: list) -> list:
    """Evaluate a SQL expression for each row of the given columns, preserving input order."""
    inputs = pa.table(columns)
    indexed_df = spark.createDataFrame(
        inputs.append_column("n", pa.array(range(len(inputs))))
    )
    values = indexed_df.repartition(2).selectExpr("n", f"{expression} AS value")
    return [
        row["value"] for row in sorted(collect_rows(values), key=lambda row: row["n"])
    ]


def run_duckdb(data_dir: str, statement: str, **overrides: pa.Table) -> list[dict]:
    """Run SQL in DuckDB over the tables in `data_dir`; `overrides` replaces or adds tables by name."""
    with duckdb.connect() as connection:
        stored_tables = {
            table: pq.read_table(f"{data_dir}/{table}.parquet")
            for table in TABLE_SCHEMAS
        }
        for table, rows in (stored_tables | overrides).items():
            connection.register(table, rows)
        return pa.table(connection.sql(statement)).to_pylist()


def assert_same_rows(actual, expected) -> None:
    """Assert that two row collections match by column name, ignoring order and floating-point rounding."""

    def sort_key(row: dict) -> str:
        values = (row[name] for name in sorted(row) if not isinstance(row[name], float))
        return repr(
            [
                value - START_TIME if isinstance(value, datetime) else value
                for value in values
            ]
        )

    actual = sorted(collect_rows(actual), key=sort_key)
    expected = sorted(collect_rows(expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        approx_floats = {
            name: pytest.approx(value, rel=1e-12)
            for name, value in expected_row.items()
            if type(value) is float
        }
        assert (
            actual_row == expected_row | approx_floats
        ), f"\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)
