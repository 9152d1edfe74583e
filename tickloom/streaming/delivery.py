"""Reconcile the topic against the tick table to find messages that weren't stored in time."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import (
    DAY,
    EPOCH,
    MINUTE,
    bucket_days,
    bucket_number,
    longer_than,
    bucket_range_filter,
    shift_timestamp,
)
from tickloom.functions.columns import extend, aliased_columns
from tickloom.operators.messages import published_ticks
from tickloom.sources.storage import cached
from tickloom.sources.tables import DateIndexedTable, VersionedTable
from tickloom.streaming.batches import MicroBatch, for_each_batch

_MESSAGE_COLUMNS = ["partition", "offset", "symbol", "recorded_at", "sent_at"]
_RECEIPT_COLUMNS = ["symbol", "recorded_at", "stored_at"]
_RECEIPT_SCHEMA = "symbol string, recorded_at timestamp, stored_at timestamp"


def find_undelivered_messages(
    messages: DataFrame, receipts: DataFrame, deadline: timedelta
) -> DataFrame:
    """Return messages whose tick was not stored between ``sent_at`` and ``sent_at + deadline``.

    That interval spans two adjacent ``deadline``-sized buckets, so only the latest receipt in the
    first and the earliest in the second are needed. Duplicate ticks never cause join fan-out.
    """
    exploded_receipts = extend(receipts, is_next="explode(array(false, true))")
    bucket_columns = aliased_columns(
        bucket=f"{bucket_number('stored_at', deadline)} - int(is_next)"
    )
    receipt_bounds = exploded_receipts.groupBy(
        "symbol", "recorded_at", *bucket_columns
    ).agg(
        *aliased_columns(
            last_here="max(if(is_next, NULL, stored_at))",
            first_next="min(if(is_next, stored_at, NULL))",
        )
    )
    is_on_time = (
        f"last_here >= sent_at OR first_next <= {shift_timestamp('sent_at', deadline)}"
    )
    # A separate join key forces a plain shuffle after the aggregate, so Spark can split a skewed key.
    join_key = "struct(symbol, recorded_at, bucket)"
    return (
        extend(
            extend(messages, bucket=bucket_number("sent_at", deadline)), key=join_key
        )
        .join(
            receipt_bounds.selectExpr(f"{join_key} AS key", "last_here", "first_next"),
            "key",
            "left",
        )
        .filter(f"({is_on_time}) IS NOT TRUE")
        .selectExpr(*messages.columns)
    )


class DeliveryReconciler:
    """Tracks messages with no matching stored row yet, however the two streams interleave."""

    def __init__(self, spark: SparkSession, target: str, deadline: timedelta = MINUTE):
        if DAY % deadline:
            raise ValueError("the deadline must divide a day evenly")
        self.deadline = deadline
        self._waiting = VersionedTable(spark, f"{target}/waiting", split_by="sent_at")
        self._receipts = DateIndexedTable(
            spark, f"{target}/receipts", _RECEIPT_SCHEMA, "stored_at"
        )

    def watch(
        self,
        messages: DataFrame,
        ticks: DataFrame,
        checkpoint: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start reconciling a stream of messages against a stream of stored ticks."""
        sent_messages = extend(
            published_ticks(messages), recorded_at="timestamp"
        ).select(*_MESSAGE_COLUMNS)
        receipts = extend(
            ticks, recorded_at="timestamp", stored_at="processed_at"
        ).select(*_RECEIPT_COLUMNS)
        events = sent_messages.unionByName(receipts.dropna(), allowMissingColumns=True)
        return for_each_batch(events, self._add, checkpoint, interval)

    def settle(self) -> None:
        """Mark the input as complete, so all pending messages count as undelivered."""
        self._waiting.annotate({"settled": True})

    def undelivered(self) -> DataFrame:
        """Return pending messages overdue as of the latest ``stored_at``, or all once settled."""
        metadata = self._waiting.notes()
        pending_messages = self._waiting.read()
        if metadata["settled"]:
            return pending_messages
        max_stored_at = f"timestamp_micros({metadata['clock']}L)"
        return pending_messages.filter(
            longer_than("sent_at", max_stored_at, self.deadline)
        )

    def _add(self, batch: MicroBatch) -> None:
        if batch.is_in(self._waiting):
            return
        with cached(batch.rows) as events:
            buckets, max_stored_at = self._reach(events)
            receipts = events.filter("stored_at IS NOT NULL").selectExpr(
                *_RECEIPT_COLUMNS
            )
            self._receipts.append(receipts, batch.label)
            receipt_buckets = buckets | {n + 1 for n in buckets}
            candidate_receipts = self._receipts.read(
                days=bucket_days(receipt_buckets, self.deadline)
            )
            candidate_receipts = candidate_receipts.filter(
                bucket_range_filter("stored_at", receipt_buckets, self.deadline)
            )

            days = bucket_days(buckets, self.deadline)
            messages = events.filter("sent_at IS NOT NULL").selectExpr(
                *_MESSAGE_COLUMNS
            )
            if self._waiting.exists():
                messages = messages.unionByName(self._waiting.read(days))
            metadata = batch.progress | {"clock": max_stored_at, "settled": False}
            self._waiting.replace(
                find_undelivered_messages(messages, candidate_receipts, self.deadline),
                days,
                metadata,
            )

    def _reach(self, events: DataFrame) -> tuple[set[int], int]:
        """Return the ``sent_at`` buckets a batch may affect and the latest ``stored_at`` so far."""
        bucket_columns = aliased_columns(
            bucket=bucket_number("coalesce(sent_at, stored_at)", self.deadline)
        )
        aggregates = aliased_columns(
            messages="count(sent_at)", stored_at="unix_micros(max(stored_at))"
        )
        buckets = set()
        max_stored_at = self._waiting.notes().get("clock", 0)
        pending_days = set(self._waiting.days())
        for row in events.groupBy(*bucket_columns).agg(*aggregates).collect():
            if row.messages:
                buckets.add(row.bucket)
            if row.stored_at is not None:
                buckets |= {
                    n
                    for n in (row.bucket - 1, row.bucket)
                    if self._day(n) in pending_days
                }
                max_stored_at = max(max_stored_at, row.stored_at)
        return buckets, max_stored_at

    def _day(self, bucket: int) -> date:
        return (EPOCH + bucket * self.deadline).date()
