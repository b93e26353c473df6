"""Replay historical records through a streaming query."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.clock import timestamp_ntz_literal
from skyledger.sources.folders import batched_listing


def replay(
    df: DataFrame,
    arrival_time_col: str,
    write_batch: Callable[[DataFrame], object],
    start_query: Callable[[], StreamingQuery],
    n_batches: int,
) -> None:
    """Write all rows in ``n_batches`` batches ordered by arrival time, running the query after each batch.

    The query stops between batches and resumes from its checkpoint, as it does under a scheduler.
    """
    with batched_listing(df.sparkSession):
        for batch_df in split_into_waves(df, arrival_time_col, n_batches):
            write_batch(batch_df)
            start_query().awaitTermination()


def split_into_waves(
    df: DataFrame, arrival_time_col: str, n_batches: int
) -> Iterator[DataFrame]:
    """Split rows into batches covering equal arrival-time intervals. Each row belongs to exactly one batch."""
    min_ts, max_ts = df.agg(F.min(arrival_time_col), F.max(arrival_time_col)).first()
    if min_ts is not None:
        for i in range(1, n_batches):
            has_arrived = F.col(arrival_time_col) <= timestamp_ntz_literal(
                min_ts + (max_ts - min_ts) * i / n_batches
            )
            yield df.filter(has_arrived)
            df = df.filter(~has_arrived | F.isnull(arrival_time_col))
    yield df
