"""Idempotent micro-batch processing, so batches can be safely replayed after a failure."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.sources.storage import Folder, generate_unique_name
from tickloom.sources.tables import VersionedTable

log = logging.getLogger(__name__)

_STREAM_NAME_FILE = "stream-name.json"


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. ``stream`` identifies its checkpoint, since batch IDs reset with a new one."""

    rows: DataFrame
    stream: str
    number: int

    @property
    def label(self) -> str:
        """An idempotency key that is unique to this batch and stable across replays."""
        return f"{self.stream}-{self.number:010d}"

    @property
    def progress(self) -> dict:
        """The progress metadata to commit with this batch's changes to a versioned table."""
        return {"stream": self.stream, "batch": self.number}

    def is_in(self, table: VersionedTable) -> bool:
        """Return whether this batch has already been committed to ``table``."""
        metadata = table.notes()
        if metadata.get("stream", self.stream) != self.stream:
            raise ValueError(f"{table.path} was built from another checkpoint")
        return metadata.get("batch", -1) >= self.number


def create_stream_writer(
    stream: DataFrame, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    """Create a checkpointed writer that triggers every ``interval``, or ``availableNow`` if unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream.writeStream.option("checkpointLocation", str(checkpoint)).trigger(
        **trigger
    )


def has_started(spark: SparkSession, checkpoint: str) -> bool:
    """Return whether a stream has ever run with this checkpoint."""
    return Folder(spark, checkpoint).has(_STREAM_NAME_FILE)


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[MicroBatch], None],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch. Spark commits a batch only after the call returns."""
    checkpoint_dir = Folder(stream.sparkSession, checkpoint)
    if not checkpoint_dir.has(_STREAM_NAME_FILE):
        checkpoint_dir.write_json(_STREAM_NAME_FILE, generate_unique_name())
    stream_name = checkpoint_dir.read_json(_STREAM_NAME_FILE)
    writer = create_stream_writer(stream, checkpoint, interval)
    return writer.foreachBatch(
        lambda df, batch_id: handler(MicroBatch(df, stream_name, batch_id))
    ).start()


def start_incremental_aggregation(
    stream: DataFrame,
    table: VersionedTable,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    merge_partials: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that aggregates each micro-batch and merges the result into ``table``.

    The batch ID is committed atomically with the rows, so replays are never double-counted.
    """

    def combine(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return merge_partials(
            updates_df.unionByName(existing_df.selectExpr(*updates_df.columns))
        )

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_in(table):
            table.merge(aggregate_batch(batch.rows), combine, batch.progress)

    return for_each_batch(stream, process_batch, checkpoint, interval)


def run_with_restarts(
    start_query: Callable[[], StreamingQuery],
    max_restarts: int = 3,
    pause_seconds: float = 1.0,
) -> None:
    """Run a query to completion, restarting it from its checkpoint after each failure.

    Re-raise the error after ``max_restarts`` consecutive restarts without a completed batch.
    """
    consecutive_failures = 0
    while True:
        query = start_query()
        try:
            query.awaitTermination()
            return
        except StreamingQueryException as exc:
            has_progressed = any(
                "addBatch" in progress.durationMs for progress in query.recentProgress
            )
            consecutive_failures = 1 if has_progressed else consecutive_failures + 1
            if consecutive_failures > max_restarts:
                raise
            log.warning(
                "restarting after failure %d in a row: %.200s",
                consecutive_failures,
                exc,
            )
            time.sleep(pause_seconds)
