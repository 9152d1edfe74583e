"""Topic and consumer monitoring based on message offsets and committed offsets.

Messages are pre-aggregated by offset block or by hour before being combined with commits, and
message values are never decoded. An end offset or lag that overflows a bigint is null.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import HOUR, bucket_start, shift_timestamp
from tickloom.functions.columns import extend, aliased_columns
from tickloom.operators.series import CUMULATIVE_FRAME, Series
from tickloom.sources.storage import materialize

_CONSUMER_KEY = ["consumer_group", "partition"]
_LATEST_COMMIT = "max(struct(committed_at, next_offset)).next_offset"
_OFFSET_RANGE = {"start_offset": "min(offset)", "last_offset": "max(offset)"}
_LAG = "greatest(CAST(last_offset AS decimal(20, 0)) + 1 - coalesce(next_offset, start_offset), 0)"

# Offsets are unique, so a block holds at most 2**10 messages and a slice at most 2**20.
_BLOCK_BITS, _SLICE_BITS = 10, 20


def committed_positions(commits: DataFrame) -> DataFrame:
    """Return the latest committed offset per consumer group and partition, even if it is a rewind."""
    return commits.groupBy(*_CONSUMER_KEY).agg(
        *aliased_columns(next_offset=_LATEST_COMMIT)
    )


def filter_unread_messages(
    messages: DataFrame, next_offsets: Mapping[int, int]
) -> DataFrame:
    """Return the messages at or after each partition's next offset, or all of them if it has none.

    The filter uses simple comparisons so that predicate pushdown can skip Parquet row groups.
    """
    predicates = [
        f"(partition != {p}L OR offset > {n - 1}L)"
        for p, n in sorted(next_offsets.items())
    ]
    return messages.filter(" AND ".join(predicates) or "true")


def _cross_join_values(df: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """Cross join ``df`` with the distinct values of a low-cardinality column, such as group or hour."""
    distinct_values = values.agg(F.collect_set(column)).scalar()
    return df.withColumn(column, distinct_values).withColumn(column, F.explode(column))


def _with_backlog(positions: DataFrame, messages: DataFrame) -> DataFrame:
    """Add the count and oldest timestamp of the messages at or after each position's ``offset``.

    Blocks that contain no position are aggregated to one row before the shuffle. Running aggregates
    in descending offset order per partition then avoid a range join of positions to messages.
    """
    block = f"shiftleft(shiftright(offset, {_BLOCK_BITS}), {_BLOCK_BITS})"
    position_blocks = positions.selectExpr(
        "partition", f"{block} AS block", "true AS has_mark"
    ).distinct()
    message_counts = (
        extend(messages, block=block)
        .join(position_blocks, ["partition", "block"], "left")
        .groupBy("partition", *aliased_columns(offset="if(has_mark, offset, block)"))
        .agg(
            *aliased_columns(
                backlog="count(*)", oldest="min(timestamp)", is_mark="false"
            )
        )
    )
    flagged_positions = extend(positions, backlog="0L", is_mark="true")
    combined = flagged_positions.unionByName(message_counts, allowMissingColumns=True)
    with_sort_key = extend(
        combined, countdown="~offset", slice=f"shiftright(~offset, {_SLICE_BITS})"
    )
    series = Series(with_sort_key, ("partition",), ("countdown", "is_mark"))
    running = series.with_running(backlog=("sum", "backlog"), oldest=("min", "oldest"))
    return running.rows.filter("is_mark").select(
        *positions.columns, "backlog", "oldest"
    )


def consumer_lag(
    messages: DataFrame, commits: DataFrame, group: str | None = None
) -> DataFrame:
    """Compute the lag in each non-empty partition for every consumer group, or only for ``group``."""
    partitions = messages.groupBy("partition").agg(*aliased_columns(**_OFFSET_RANGE))
    if group is None:
        group_partitions = _cross_join_values(partitions, commits, "consumer_group")
    else:
        group_partitions = partitions.withColumn("consumer_group", F.lit(group))
    with_commits = group_partitions.join(
        committed_positions(commits), _CONSUMER_KEY, "left"
    )
    positions = materialize(
        extend(with_commits, offset="coalesce(next_offset, start_offset)"), "positions"
    )
    return _with_backlog(positions, messages).selectExpr(
        *_CONSUMER_KEY,
        "next_offset",
        "try_add(last_offset, 1) AS end_offset",
        f"try_cast({_LAG} AS bigint) AS lag",
        "backlog AS pending_messages",
        "oldest AS oldest_pending",
        "offset < start_offset AS behind_retention",
    )


def consumer_lag_history(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each consumer group's lag at the end of every hour in which a message was sent."""

    def hour_end(time_col: str) -> str:
        return shift_timestamp(bucket_start(time_col, HOUR), HOUR)

    hours = messages.groupBy(
        "partition", *aliased_columns(check_time=hour_end("timestamp"))
    )
    offsets = materialize(
        hours.agg(*aliased_columns(**_OFFSET_RANGE)), "hourly-offsets"
    )
    checks = _cross_join_values(
        offsets.selectExpr("partition", "true AS due").distinct(), offsets, "check_time"
    )
    per_group = _cross_join_values(
        offsets.unionByName(checks, allowMissingColumns=True), commits, "consumer_group"
    )
    hourly_commits = commits.groupBy(
        *_CONSUMER_KEY, *aliased_columns(check_time=hour_end("committed_at"))
    ).agg(*aliased_columns(next_offset=_LATEST_COMMIT))

    running_window = f"OVER (PARTITION BY consumer_group, partition ORDER BY check_time, due {CUMULATIVE_FRAME})"
    timeline = extend(
        per_group.unionByName(hourly_commits, allowMissingColumns=True),
        start_offset=f"min(start_offset) {running_window}",
        last_offset=f"max(last_offset) {running_window}",
        next_offset=f"last(next_offset, true) {running_window}",
    )
    lag_aggs = aliased_columns(
        total_lag=f"try_cast(sum({_LAG}) AS bigint)",
        max_lag=f"try_cast(max({_LAG}) AS bigint)",
        lagging_partitions=f"count_if({_LAG} > 0)",
    )
    snapshots = timeline.filter("due AND last_offset IS NOT NULL")
    return snapshots.groupBy("consumer_group", "check_time").agg(*lag_aggs)


def commit_rewinds(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Return commits that rewound a group's offset, with the count of retained messages to replay."""
    per_timestamp = commits.groupBy(*_CONSUMER_KEY, "committed_at").agg(
        *aliased_columns(to_offset="min(next_offset)", reached="max(next_offset)")
    )
    series = Series.over_time(per_timestamp, _CONSUMER_KEY, ["committed_at"])
    rewind_cols = [*_CONSUMER_KEY, "committed_at", "from_offset", "to_offset"]
    rewinds = series.with_previous(from_offset="reached").rows.filter(
        "to_offset < from_offset"
    )
    endpoints = rewinds.selectExpr(
        *rewind_cols, "explode(array(to_offset, from_offset)) AS offset"
    )
    replay_count = aliased_columns(
        replayed_messages="sum(if(offset = to_offset, backlog, -backlog))"
    )
    return (
        _with_backlog(materialize(endpoints, "rewinds"), messages)
        .groupBy(*rewind_cols)
        .agg(*replay_count)
    )


def _count_offset_gaps(messages: DataFrame) -> DataFrame:
    """Count the offset gaps in each partition, using bitmaps to avoid a sort.

    Each word stores 62 offsets in bits 1 to 62, and the previous word's last offset in bit 0. A set
    bit whose next lower bit is clear starts a run of consecutive offsets.
    """
    bit_positions = messages.selectExpr(
        "partition",
        "offset - pmod(offset, 62) AS word",
        "int(pmod(offset, 62)) + 1 AS bit",
    )
    carry_bits = bit_positions.filter("bit = 62").selectExpr(
        "partition", "word + 62 AS word", "0 AS bit"
    )
    bitmap = aliased_columns(bits="bit_or(shiftleft(1L, bit))")
    words = (
        bit_positions.unionByName(carry_bits).groupBy("partition", "word").agg(*bitmap)
    )
    run_count = "sum(bit_count(bits & ~shiftleft(bits, 1) & ~1L))"
    return words.groupBy("partition").agg(
        *aliased_columns(offset_gaps=f"{run_count} - 1")
    )


def partition_profile(messages: DataFrame) -> DataFrame:
    """Compute the size, offset gaps and key skew of each partition."""
    per_key = messages.groupBy("partition", "key").agg(
        *aliased_columns(
            messages="count(*)",
            lowest="min(offset)",
            highest="max(offset)",
            size="sum(coalesce(length(value), 0))",
        )
    )
    profile = per_key.groupBy("partition").agg(
        *aliased_columns(
            message_count="sum(messages)",
            first_offset="min(lowest)",
            last_offset="max(highest)",
            missing_offsets="max(highest) - min(lowest) - (sum(messages) - 1)",
            value_bytes="sum(size)",
            null_keys="sum(if(key IS NULL, messages, 0))",
            distinct_keys="count(key)",
            top_key="(min(struct(-messages, key)) FILTER (WHERE key IS NOT NULL)).key",
            top_key_messages="max(if(key IS NULL, 0, messages))",
        )
    )
    offset_cols = profile.columns[:5]
    content_cols = profile.columns[5:]
    return profile.join(_count_offset_gaps(messages), "partition").select(
        *offset_cols, "offset_gaps", *content_cols
    )
