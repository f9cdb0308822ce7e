"""Collect task-level shuffle metrics for a block of code from Spark's event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from tempfile import TemporaryDirectory


@dataclass
class WorkloadMetrics:
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    most_rows_in_a_task: int = 0


@contextmanager
def measured(spark) -> Iterator[WorkloadMetrics]:
    """Yield a `WorkloadMetrics` object that is populated when the block exits."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = WorkloadMetrics()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        context.listenerBus().waitUntilEmpty(60_000)
        context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            context.listenerBus().waitUntilEmpty(60_000)
            context.removeSparkListener(listener)
            listener.stop()
        for line in Path(log_dir, "work").read_bytes().splitlines():
            if task_metrics := json.loads(line).get("Task Metrics"):
                shuffle_write, shuffle_read = (
                    task_metrics["Shuffle Write Metrics"],
                    task_metrics["Shuffle Read Metrics"],
                )
                metrics.shuffled_rows += shuffle_write["Shuffle Records Written"]
                metrics.shuffled_bytes += shuffle_write["Shuffle Bytes Written"]
                metrics.most_rows_in_a_task = max(
                    metrics.most_rows_in_a_task, shuffle_read["Total Records Read"]
                )
