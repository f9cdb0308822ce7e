"""SparkSession defaults and library-specific Spark settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from math import ceil

from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.vacansift.broadcastBytes"
ROWS_PER_TASK_KEY = "spark.vacansift.rowsPerTask"
OUTPUT_DIR_KEY = "spark.vacansift.outputDir"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # An HTML page can be hundreds of kilobytes, so the default batch of 4,096 rows would not fit in task memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "vacansift", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended defaults, which affect performance but not results."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings. A stream started inside the context keeps the overrides."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for lookup tables, in bytes on disk."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(8 << 20)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a single key's rows are split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "500000"))


def num_partitions_for(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that is a multiple of the parallelism and averages at most `rows_per_task` rows each.

    Spark's own count is fixed, or coalesced based on compressed size, so its partitions grow with the input.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return parallelism * max(1, ceil(row_count / (parallelism * rows_per_task(spark))))


def output_dir(spark: SparkSession) -> str | None:
    """Return the directory where named queries write tables and models, or None if unset."""
    return spark.conf.get(OUTPUT_DIR_KEY, None) or None
