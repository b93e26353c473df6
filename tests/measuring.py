"""Collect task metrics from the Spark event log."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Task:
    rows_scanned: int
    rows_shuffled: int
    bytes_received: int
    rows_written: int
    peak_bytes: int


@contextmanager
def recorded_tasks(spark: SparkSession) -> Iterator[list[Task]]:
    """Yield a list that is populated on exit with metrics for the tasks run inside the block."""
    jvm, sc, tasks = spark._jvm, spark._jsc.sc(), []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield tasks
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "events").open() as lines:
            tasks += [
                _parse_task_metrics(event["Task Metrics"])
                for event in map(json.loads, lines)
                if "Task Metrics" in event
            ]


def _parse_task_metrics(metrics: dict) -> Task:
    shuffle_read = metrics["Shuffle Read Metrics"]
    return Task(
        rows_scanned=metrics["Input Metrics"]["Records Read"],
        rows_shuffled=metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
        bytes_received=shuffle_read["Local Bytes Read"]
        + shuffle_read["Remote Bytes Read"],
        rows_written=metrics["Output Metrics"]["Records Written"],
        peak_bytes=metrics["Peak Execution Memory"],
    )
