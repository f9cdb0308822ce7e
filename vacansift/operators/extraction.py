"""Explode a table of pages into a table of records, parsing each page once and without a shuffle."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from vacansift.layouts import JOB_CARD, Layout
from vacansift.operators.matching import RecordReader

_PAGES_PER_BATCH = 256


def explode_pages(
    pages: DataFrame,
    parse_page: Callable[..., Sequence[Sequence] | None],
    schema: str,
    *,
    mark_bad_pages: bool = False,
    arguments: Sequence[str] = (),
) -> DataFrame:
    """Return one row per record that `parse_page` extracts from `html`, preceded by the page's other columns.

    `schema` is the DDL of the record's 0-based position in its page, followed by its values. With
    `mark_bad_pages`, a page that is null, or for which `parse_page` returns None, produces one row in which
    all of these are null. The `arguments` columns are also passed to `parse_page` and are dropped from the output.
    Spark cannot prune columns or push filters through this step, so select and filter `pages` beforehand.
    """
    input_columns = ["html", *arguments]
    passthrough_fields = [
        field for field in pages.schema if field.name not in input_columns
    ]
    record_fields = StructType.fromDDL(schema).fields
    names = [field.name for field in passthrough_fields + record_fields]
    arrow_types = [to_arrow_type(field.dataType) for field in record_fields]
    bad_page_rows = [[None] * len(arrow_types)] if mark_bad_pages else []

    def extract_rows(html: bytes | None, *args) -> list:
        records = (
            None if html is None else parse_page(html.decode(errors="replace"), *args)
        )
        return (
            bad_page_rows
            if records is None
            else [(position, *row) for position, row in enumerate(records)]
        )

    def explode_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        page_indices, rows = [], []
        input_arrays = [
            batch["html"].cast(pa.large_binary()),
            *(batch[name] for name in arguments),
        ]
        for page_index, page_rows in enumerate(
            map(extract_rows, *(column.to_pylist() for column in input_arrays))
        ):
            page_indices += [page_index] * len(page_rows)
            rows += page_rows
        if rows:
            columns = map(pa.array, zip(*rows, strict=True), arrow_types)
            yield pa.record_batch(
                [
                    *batch.drop_columns(input_columns).take(page_indices).columns,
                    *columns,
                ],
                names=names,
            )

    def explode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _PAGES_PER_BATCH):
                yield from explode_batch(batch.slice(start, _PAGES_PER_BATCH))

    return pages.mapInArrow(
        explode_partition, StructType(passthrough_fields + record_fields)
    )


def record_schema(layout: Layout, position: str) -> str:
    """Return the DDL schema for a record's position column followed by the layout's fields."""
    columns = [
        f"`{name}` {'array<string>' if field.many else 'string'}"
        for name, field in layout.fields.items()
    ]
    return ", ".join([f"`{position}` int", *columns])


def extract_records(
    pages: DataFrame,
    layout: Layout,
    position: str = "position",
    *,
    mark_bad_pages: bool = False,
) -> DataFrame:
    """Extract one row per container of `layout`, with one column per field. Values are not trimmed."""
    return explode_pages(
        pages,
        RecordReader(layout),
        record_schema(layout, position),
        mark_bad_pages=mark_bad_pages,
    )


def extract_cards(
    pages: DataFrame, layout: Layout = JOB_CARD, *, mark_bad_pages: bool = False
) -> DataFrame:
    """Extract one row per job card, with its position in `card_pos`.

    A page delivered twice produces duplicate cards. Deduplicating the small card rows afterwards
    is far cheaper than shuffling the HTML to deduplicate the pages first.
    """
    return extract_records(pages, layout, "card_pos", mark_bad_pages=mark_bad_pages)
