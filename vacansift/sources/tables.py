"""Read the Parquet input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from vacansift.operators.joins import repartition_if_small
from vacansift.schemas import TABLE_SCHEMAS, check_schema

# Evenly distributed partition keys for tables whose rows are expensive to process.
_REPARTITION_KEYS = {
    "result_pages": "page_id",
    "layout_pages": "page_id",
    "pages": "page_id",
    "raw_cards": "page_id",
    "queued_items": "item_id",
}


def read_input(
    spark: SparkSession, path: str, table: str, *, verify: bool = True
) -> DataFrame:
    """Read Parquet files using the schema declared for `table` in `TABLE_SCHEMAS`.

    Spark fills missing columns with nulls. With `verify`, a missing column or a type mismatch
    raises `SchemaError` instead.
    """
    if verify:
        check_schema(spark.read.parquet(path), TABLE_SCHEMAS[table])
    df = spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)
    return (
        repartition_if_small(df, _REPARTITION_KEYS[table])
        if table in _REPARTITION_KEYS
        else df
    )


def table_path(data_dir: str, table: str) -> str:
    """Return the Parquet path of `table` under `data_dir`."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Lazily read a table from `data_dir` without validating its schema."""
    return read_input(spark, table_path(data_dir, table), table, verify=False)
