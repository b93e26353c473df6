"""Configure and start streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.sources.scratch import scratch_scope


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint and trigger settings for a streaming query.

    ``checkpoint`` is a directory on shared storage; restarting with the same directory resumes the query.
    Without a trigger ``interval`` such as "1 minute", the query processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self, stream_df: DataFrame, sink: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch of ``stream_df`` to ``sink``.

        A batch is committed only after the sink returns, so an interrupted batch is reprocessed on restart.
        All sinks in this package are idempotent, which makes reprocessing safe.
        """

        def process_batch(batch_df: DataFrame, _: int) -> None:
            with scratch_scope():
                sink(batch_df)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.option("checkpointLocation", self.checkpoint)
        return writer.trigger(**trigger).foreachBatch(process_batch).start()
