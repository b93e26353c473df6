"""SparkSession setup and helpers for configuration, caching and parallelism."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from datetime import datetime
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings do not affect results; every job also runs on an externally created session.
_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # An hourly row compresses to a few bytes, so even small files are worth splitting across cores.
    "spark.sql.files.openCostInBytes": "512k",
    # Loads and micro-batches repeat their plans. A shared class loader and larger cache let them reuse generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark sizes tasks by compressed bytes. An hourly row is about 4 bytes on disk and 30 in a shuffle, but 200 in memory.
SHUFFLE_BYTES_PER_TASK = 32 * 2**20
_SMALL_TASKS_CONF = {
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_BYTES_PER_TASK,
}

# Active overrides per session and config key, newest first, followed by the original value.
_conf_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_CONF_LOCK = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("skyledger").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark performance settings.

    Contexts may overlap across threads. A setting is restored to its original value only after the last
    context overriding it exits.
    """
    with _CONF_LOCK:
        for key, value in settings.items():
            if (spark, key) not in _conf_overrides:
                _conf_overrides[spark, key] = [spark.conf.get(key, None)]
            _conf_overrides[spark, key].insert(0, str(value))
            spark.conf.set(key, str(value))
    try:
        yield
    finally:
        with _CONF_LOCK:
            for key, value in settings.items():
                _remove_conf_override(spark, key, str(value))


def _remove_conf_override(spark: SparkSession, key: str, value: str) -> None:
    values = _conf_overrides[spark, key]
    values.remove(value)
    if values[0] is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, values[0])
    if len(values) == 1:
        del _conf_overrides[spark, key]


def small_tasks(spark: SparkSession) -> AbstractContextManager:
    """Temporarily size tasks to about a million hourly rows, so sorts and aggregations do not spill."""
    return tuned(spark, _SMALL_TASKS_CONF)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def task_slots(spark: SparkSession) -> int:
    """Return the target parallelism. Clusters may autoscale, so they get at least the shuffle partition count."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def local_now(spark: SparkSession) -> datetime:
    """Return the current timestamp in the session time zone, which the warehouse uses."""
    return spark.sql("VALUES (localtimestamp())").first()[0]


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with expensive per-row processing if it has fewer partitions than cores.

    JSON compresses so well that a few input splits can take minutes to parse. A scan that already has a
    split per active core is returned unchanged. This avoids shuffling large inputs, since round-robin
    repartitioning first sorts each task's entire uncompressed split.
    """
    spark = df.sparkSession
    has_enough_partitions = (
        df.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    )
    return df if has_enough_partitions else df.repartition(task_slots(spark))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently; return their results or raise the first failure."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
