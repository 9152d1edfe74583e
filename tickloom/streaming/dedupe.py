"""Deduplicate a tick stream, regardless of how far apart duplicates arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import HOUR, bucket_days, bucket_range_filter
from tickloom.functions.numeric import PRICE_TYPE
from tickloom.operators.duplicates import dedupe_ticks
from tickloom.operators.lookups import occupied_buckets
from tickloom.sources.storage import cached
from tickloom.sources.tables import DateIndexedTable
from tickloom.streaming.batches import MicroBatch, for_each_batch

DEDUPE_STATE_SCHEMA = f"symbol string, recorded_at timestamp, id bigint, price {PRICE_TYPE}, volume bigint"


def open_dedupe_state(spark: SparkSession, path: str) -> DateIndexedTable:
    """Open the date-partitioned table of ticks that have already been emitted."""
    return DateIndexedTable(spark, path, DEDUPE_STATE_SCHEMA, split_by="recorded_at")


def append_first_copies(
    staged: DataFrame, target: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append ticks whose ``(symbol, recorded_at)`` key is not yet in the ``target`` table.

    ``dropDuplicates`` would hold every key in executor state forever. The target table serves as
    the state instead, and each batch reads only the date partitions and hours it has ticks for.
    """
    table = open_dedupe_state(staged.sparkSession, target)

    def process_batch(batch: MicroBatch) -> None:
        if table.has(batch.label):
            return
        with cached(batch.rows) as new_ticks:
            hours = occupied_buckets(new_ticks, "recorded_at", HOUR)
            existing_ticks = table.read(days=bucket_days(hours, HOUR))
            existing_ticks = existing_ticks.filter(
                bucket_range_filter("recorded_at", hours, HOUR)
            )
            deduped_ticks = dedupe_ticks(new_ticks, ["price", "volume"]).drop("copies")
            table.append(
                deduped_ticks.join(
                    existing_ticks, ["symbol", "recorded_at"], "left_anti"
                ),
                batch.label,
            )

    ticks = staged.select("symbol", "recorded_at", "id", "price", "volume")
    return for_each_batch(ticks, process_batch, checkpoint, interval)
