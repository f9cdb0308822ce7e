"""Intermediate results, kept in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from vacansift.session import configured, num_partitions_for
from vacansift.sources.files import TemporaryFolder

# Tasks read whole row groups, and a default 128 MB row group can hold millions of records.
_SMALL_ROW_GROUPS = {"parquet.block.size": str(4 << 20)}


def shared_folder(spark: SparkSession) -> str:
    """Set and return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    spark_context = spark.sparkContext
    checkpoint_dir = spark_context.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if not spark_context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="vacansift-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if checkpoint_dir is None or urlsplit(folder).path not in checkpoint_dir:
        spark_context.setCheckpointDir(folder)
    return folder


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty subdirectory of the shared directory. It is deleted on application exit."""
    return TemporaryFolder(spark, shared_folder(spark), prefix).path


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage. The result survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_parquet(
    frame: DataFrame, partition_by: str | None = None
) -> DataFrame:
    """Materialize a DataFrame as Parquet, enabling pruning on reads and accurate size estimates for joins."""
    return _round_trip_parquet(
        frame, create_scratch_dir(frame.sparkSession, "table"), partition_by
    )


@contextmanager
def temporary_table(frame: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize_as_parquet`, but delete the files on context exit, as long-running streams require."""
    folder = TemporaryFolder(
        frame.sparkSession, shared_folder(frame.sparkSession), "batch"
    )
    try:
        yield _round_trip_parquet(frame, folder.path, **_SMALL_ROW_GROUPS)
    finally:
        folder.remove()


def partition_reads_by_row_count(df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily set the minimum number of read partitions based on the row count of a `temporary_table`."""
    spark = df.sparkSession
    return configured(
        spark,
        {"spark.sql.files.minPartitionNum": str(num_partitions_for(spark, df.count()))},
    )


def _round_trip_parquet(
    frame: DataFrame, folder: str, partition_by: str | None = None, **options: str
) -> DataFrame:
    frame.write.options(**options).parquet(f"{folder}/rows", partitionBy=partition_by)
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{folder}/rows")
