"""Streaming aggregations for hourly bars, sliding windows and latest prices."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import (
    EPOCH,
    HOUR,
    MINUTE,
    bucket_offset,
    bucket_start,
    shift_timestamp,
)
from tickloom.functions.columns import extend, aliased_columns
from tickloom.functions.numeric import is_finite
from tickloom.functions.status import Thresholds
from tickloom.operators.bars import (
    SUMMARY_MEASURES,
    as_hourly_bars,
    merge_summaries,
    partial_summaries,
)
from tickloom.operators.messages import published_ticks
from tickloom.sources.tables import VersionedTable
from tickloom.streaming.batches import (
    start_incremental_aggregation,
    create_stream_writer,
)

# The watermark starts at 1970 and would drop earlier rows, so event time is counted from year 1.
_EVENT_TIME_SHIFT = EPOCH.date() - date.min


def build_finalized_hourly_bars(
    staged: DataFrame, wait: timedelta = 10 * MINUTE
) -> DataFrame:
    """Build a stream that emits each hourly bar once, when the watermark passes the end of its hour.

    ``wait`` is the watermark delay. An emitted bar's state is evicted and its late ticks are dropped.
    """
    # Pack time and id into one number to allow a hash aggregate; a struct would require a sort.
    sort_key = (
        f"CAST({bucket_offset('recorded_at', HOUR)} AS decimal(10,0)) * {2**64}BD + id"
    )
    ticks = extend(
        staged,
        event_time=shift_timestamp("recorded_at", _EVENT_TIME_SHIFT),
        place=sort_key,
    )
    watermarked_ticks = ticks.withWatermark(
        "event_time", f"{wait.total_seconds()} seconds"
    )
    bars = watermarked_ticks.groupBy("symbol", F.window("event_time", "1 hour")).agg(
        *aliased_columns(
            opening="struct(min_by(price, place) AS price)",
            closing="struct(max_by(price, place) AS price)",
            **SUMMARY_MEASURES,
        )
    )
    return as_hourly_bars(
        extend(bars, bar_start=shift_timestamp("window.start", -_EVENT_TIME_SHIFT))
    )


def append_closed_bars(
    staged: DataFrame,
    target: str,
    checkpoint: str,
    interval: str | None = None,
    wait: timedelta = 10 * MINUTE,
) -> StreamingQuery:
    """Append bars from :func:`build_finalized_hourly_bars` to ``target`` as Parquet, exactly once."""
    writer = create_stream_writer(
        build_finalized_hourly_bars(staged, wait), checkpoint, interval
    )
    return writer.format("parquet").start(str(target))


def upsert_hourly_bars(
    staged: DataFrame, target: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally upsert hourly bars, including open hours and arbitrarily late ticks.

    The table has the hourly mart's columns, plus each bar's mergeable state in ``summary``.
    """

    def aggregate_batch(ticks: DataFrame) -> DataFrame:
        partials = partial_summaries(ticks, HOUR)
        return partials.selectExpr("bar_start AS hour", "struct(*) AS summary")

    def merge_partials(partials: DataFrame) -> DataFrame:
        merged = merge_summaries(partials.select("summary.*"), "symbol", "bar_start")
        return as_hourly_bars(extend(merged, summary="struct(*)"), "summary")

    ticks = staged.select(
        "symbol",
        "recorded_at",
        "id",
        "price",
        "volume",
        "change_percent",
        "volatility_pct",
    )
    table = VersionedTable(staged.sparkSession, target, split_by="hour")
    return start_incremental_aggregation(
        ticks, table, aggregate_batch, merge_partials, checkpoint, interval
    )


def upsert_sliding_stats(
    staged: DataFrame,
    target: str,
    checkpoint: str,
    interval: str | None = None,
    length: timedelta = HOUR,
    slide: timedelta = 15 * MINUTE,
    thresholds: Thresholds = Thresholds(),
) -> StreamingQuery:
    """Upsert price statistics for sliding windows of ``length`` that start every ``slide``.

    Ticks are pre-aggregated per slide interval; only those aggregates are exploded into windows.
    """
    if length % slide:
        raise ValueError("the window length must be a multiple of the slide")
    window_starts = ", ".join(
        shift_timestamp("window_start", -step * slide)
        for step in range(length // slide)
    )

    def aggregate_batch(ticks: DataFrame) -> DataFrame:
        panes = ticks.groupBy("symbol", "window_start").agg(
            *aliased_columns(
                tick_count="count(*)",
                min_price="min(price)",
                max_price="max(price)",
                price_sum="sum(price)",
                large_moves="count_if(is_large)",
            )
        )
        return extend(panes, window_start=f"explode(array({window_starts}))")

    def merge_partials(partials: DataFrame) -> DataFrame:
        return partials.groupBy("symbol", "window_start").agg(
            *aliased_columns(
                tick_count="sum(tick_count)",
                min_price="min(min_price)",
                max_price="max(max_price)",
                mean_price="double(sum(price_sum)) / sum(tick_count)",
                large_moves="sum(large_moves)",
                price_sum="sum(price_sum)",
            )
        )

    derived_columns = aliased_columns(
        window_start=bucket_start("recorded_at", slide),
        is_large=thresholds.is_large_move("change_percent"),
    )
    ticks = staged.select("symbol", "price", *derived_columns)
    table = VersionedTable(staged.sparkSession, target, split_by="window_start")
    return start_incremental_aggregation(
        ticks, table, aggregate_batch, merge_partials, checkpoint, interval
    )


def upsert_latest_prices(
    messages: DataFrame, target: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each symbol's latest positive price and tick count directly from topic messages.

    The table also stores the latest message's ``partition`` and ``offset`` as tie-breakers.
    """
    latest_columns = [
        "recorded_at",
        "partition",
        "offset",
        "price",
        "volume",
        "change_percent",
    ]

    def merge_partials(partials: DataFrame) -> DataFrame:
        aggregates = aliased_columns(
            newest=f"max(struct({', '.join(latest_columns)}))",
            tick_count="sum(tick_count)",
        )
        return (
            partials.groupBy("symbol")
            .agg(*aggregates)
            .select("symbol", "newest.*", "tick_count")
        )

    valid_ticks = published_ticks(messages).filter(
        f"price > 0 AND {is_finite('price')}"
    )
    ticks = extend(valid_ticks, recorded_at="timestamp").selectExpr(
        "symbol", *latest_columns, "1 AS tick_count"
    )
    table = VersionedTable(messages.sparkSession, target)
    return start_incremental_aggregation(
        ticks, table, merge_partials, merge_partials, checkpoint, interval
    )
