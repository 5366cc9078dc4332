"""Exactly-once incremental loading of a stream into a database table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from reelmill.sinks.database import Database
from reelmill.sinks.progress import BatchProgress, ProgressMeter, log_progress
from reelmill.streaming.batches import start_foreach_batch


def start_incremental_load(
    stream_df: DataFrame,
    database: Database,
    table_name: str,
    checkpoint_dir: str,
    every: str | None = None,
    on_progress: Callable[[BatchProgress], None] = log_progress,
) -> StreamingQuery:
    """Start a query that appends each micro-batch to a table and then reports progress.

    Each batch's idempotency key (its receipt) is committed together with its rows. A batch that was written
    just before an interruption, and is then replayed from the checkpoint, is skipped.
    """
    meter, is_first_batch = ProgressMeter(database.count(table_name), on_progress), True

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal is_first_batch
        # The query ID is stored in the checkpoint, so two streams writing to one table never share a key.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        idempotency_key = f"{query_id}:{batch_id}"
        is_replayed = (
            is_first_batch
            and not database.receipts(table_name)
            .filter(col("receipt") == idempotency_key)
            .isEmpty()
        )
        is_first_batch = False
        meter.add(
            batch_id,
            (
                0
                if is_replayed
                else database.append(batch_df, table_name, [idempotency_key])
            ),
        )

    return start_foreach_batch(stream_df, append_batch, checkpoint_dir, every)
