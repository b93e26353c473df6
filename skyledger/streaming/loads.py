"""Streaming versions of the bronze and silver loads. They share their processing state with the nightly load.

Spark's file source would list the whole landing tree on one machine and skip empty and hidden files. Instead, tasks
list the tree and queue new files in the arrivals table, which serves as the streaming source.
"""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.plans.bronze import load_new_files, find_unseen_files
from skyledger.plans.silver import merge_pending
from skyledger.schemas import BRONZE_TASK, HOUR_KEY, SILVER_TASK
from skyledger.session import local_now
from skyledger.sources.folders import batched_listing
from skyledger.sources.landing import LandingFolder, ListedFiles
from skyledger.sources.publishing import publishing
from skyledger.sources.scratch import scratch_scope
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.runner import StreamSettings


def run_load_streams(
    landing: LandingFolder,
    warehouse: Warehouse,
    keys: Sequence[str] = HOUR_KEY,
    interval: str | None = None,
) -> None:
    """Queue newly landed files and run both streams until idle, or indefinitely if ``interval`` is set.

    Checkpoints are stored in the warehouse.
    """
    bronze_settings, silver_settings = (
        StreamSettings(warehouse.checkpoint(task), interval)
        for task in (BRONZE_TASK, SILVER_TASK)
    )
    announce_new_files(landing, warehouse)
    with batched_listing(warehouse.spark), ExitStack() as stack:
        bronze_query = stream_files_to_bronze(landing, warehouse, bronze_settings)
        stack.callback(bronze_query.stop)
        if not interval:
            bronze_query.awaitTermination()
        silver_query = stream_bronze_to_silver(warehouse, silver_settings, keys)
        stack.callback(silver_query.stop)
        poll_seconds = (
            interval
            and warehouse.spark.sql(f"VALUES (INTERVAL {interval})")
            .first()[0]
            .total_seconds()
        )
        while silver_query.awaitTermination(poll_seconds) is False:
            bronze_query.processAllAvailable()
            announce_new_files(landing, warehouse)


@scratch_scope()
def announce_new_files(landing: LandingFolder, warehouse: Warehouse) -> None:
    """Append unprocessed landing files to the arrivals table. Queuing a file twice is safe."""
    with publishing(warehouse.arrivals) as batch:
        batch.append(warehouse.arrivals, find_unseen_files(landing.files(), warehouse))


def stream_files_to_bronze(
    landing: LandingFolder,
    warehouse: Warehouse,
    settings: StreamSettings,
    trigger_bytes: int = 2**24,
) -> StreamingQuery:
    """Load each queued file into bronze exactly once, quarantining files that yield no documents.

    Each micro-batch reads about ``trigger_bytes`` of the arrivals table, so a backlog is processed in bounded batches.
    """

    def load_batch(batch_df: DataFrame) -> None:
        load_new_files(
            ListedFiles(batch_df, landing), warehouse, local_now(warehouse.spark)
        )

    return settings.start(
        warehouse.arrivals.stream(maxBytesPerTrigger=trigger_bytes), load_batch
    )


def stream_bronze_to_silver(
    warehouse: Warehouse, settings: StreamSettings, keys: Sequence[str] = HOUR_KEY
) -> StreamingQuery:
    """Merge bronze into silver in load order, keeping the first write for each key.

    Silver itself is the deduplication state. There is no watermark, so late rows are accepted and keys never expire.
    """

    def merge_batch(batch_df: DataFrame) -> None:
        merge_pending(
            warehouse,
            local_now(warehouse.spark),
            keys,
            load_by_load=True,
            streamed=batch_df,
        )

    return settings.start(warehouse.bronze.stream(), merge_batch)
