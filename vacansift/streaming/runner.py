"""Shared streaming setup: file sources, rate limits, triggers and batch labels."""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from vacansift.schemas import TABLE_SCHEMAS
from vacansift.sources.files import Folder
from vacansift.sources.versioned import batch_label

_STREAM_ID_FILE = "stream_id"


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming query.

    Progress is saved in `checkpoint`. With a trigger `interval` such as '1 minute', the query runs
    indefinitely; without one, it processes all available files and stops.
    """

    checkpoint: str
    files_per_batch: int = 1000
    interval: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a file stream reader limited to `files_per_batch` files per trigger."""
        # By default Spark skips files over a week older than the newest one, which can exclude copied files.
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )

    def read(self, spark: SparkSession, path: str, table_name: str) -> DataFrame:
        """Stream Parquet files from `path` using the declared schema for `table_name`."""
        return self.reader(spark).schema(TABLE_SCHEMAS[table_name]).parquet(path)

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, str], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start the query, passing `write_batch` each micro-batch and a unique label that is stable across replays."""
        checkpoint_dir = Folder(stream_df.sparkSession, self.checkpoint)
        stream_id = checkpoint_dir.read_text(_STREAM_ID_FILE)
        if stream_id is None:
            stream_id = uuid4().hex
            checkpoint_dir.publish_text(_STREAM_ID_FILE, stream_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(
                lambda df, batch_id: write_batch(df, batch_label(stream_id, batch_id))
            )
            .outputMode(output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
