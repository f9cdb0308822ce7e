"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from vacansift.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: `doc_id`, `text`, `lang`, `source` and any additional columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (`item_id`, `text`) that must not leak into the corpus."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))
