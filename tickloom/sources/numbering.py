"""Assign unique sequence numbers, such as IDs and offsets, to rows without a shuffle."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import extend, aliased_columns
from tickloom.sources.storage import CommitLog

MAX_LONG = 2**63 - 1

# The lower 33 bits of monotonically_increasing_id hold the row index within a partition.
_PARTITION_ROW_INDEX = f"(monotonically_increasing_id() & {2**33 - 1})"


class SequenceAllocator:
    """A persistent counter that allocates a range per batch. Values increase but may have gaps."""

    def __init__(self, spark: SparkSession, path: str):
        self._journal = CommitLog(spark, path)

    def number(
        self, df: DataFrame, column: str
    ) -> tuple[DataFrame, Callable[[], None]]:
        """Return the numbered rows and a callback to run after writing but before committing them.

        Sequence numbers are interleaved across the write tasks.
        """
        last_entry = self._journal.last()
        start = last_entry.get("next", 0)
        num_partitions = df.rdd.getNumPartitions()
        error_expr = "raise_error('more tasks than planned, so numbers would collide')"
        partition_id_expr = f"if(spark_partition_id() < {num_partitions}, spark_partition_id(), {error_expr})"
        observation = Observation()
        numbered_df = extend(
            df,
            **{
                column: f"{start}L + {_PARTITION_ROW_INDEX} * {num_partitions} + {partition_id_expr}"
            },
        )
        numbered_df = numbered_df.observe(
            observation, *aliased_columns(next=f"coalesce(max({column}) + 1, {start}L)")
        )
        return numbered_df, lambda: self._journal.follow(last_entry, **observation.get)

    def start_clear_of(self, existing_ids: DataFrame) -> None:
        """Initialize an unused counter in the largest gap in the single-column ``existing_ids``."""
        if self._journal.last():
            return
        buckets = existing_ids.toDF("n").filter("n >= 0").groupBy(F.shiftright("n", 48))
        bounds = sorted(
            row[1:] for row in buckets.agg(F.min("n"), F.max("n")).collect()
        )
        gaps = zip(
            [-1, *(high for _, high in bounds)], [*(low for low, _ in bounds), MAX_LONG]
        )
        lower_bound, _ = max(gaps, key=lambda gap: gap[1] - gap[0])
        self._journal.follow({}, next=lower_bound + 1)
