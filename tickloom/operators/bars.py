"""Open, high, low and close (OHLC) bars.

Bars are built from a *summary*, a mergeable partial aggregate that holds the opening and closing
ticks and the sum and count for the mean. Merging the summaries of two sets of ticks gives the
summary of their union, so the same step handles map-side aggregation, rollups and streaming upserts.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    HOUR,
    MINUTE,
    bucket_offset,
    bucket_start,
    timestamp_literal,
    longer_than,
    micros,
)
from tickloom.functions.columns import extend, aliased_columns
from tickloom.functions.numeric import PRICE_TYPE, exact_ratio, rounded_percent_change
from tickloom.operators.staging import LOOKBACK, within_lookback
from tickloom.sources.storage import materialize

# Aggregates stored in a summary in addition to its opening and closing ticks.
SUMMARY_MEASURES = {
    "high": "max(price)",
    "low": "min(price)",
    "volume": "max(volume)",
    "change_sum": "sum(change_percent)",
    "change_count": "count(change_percent)",
    "tick_count": "count(*)",
    "max_volatility_pct": "max(volatility_pct)",
}


def partial_summaries(staged: DataFrame, interval: timedelta, *keys: str) -> DataFrame:
    """Pre-aggregate ticks into one or a few summaries per symbol, ``bar_start`` and ``keys``.

    Selecting a tick by ``(recorded_at, id)`` would force Spark to sort every tick. Instead, the
    time within the bar and the low bits of the id are packed into one long, which a hash aggregate
    can compare. The id's high bits are added to the grouping key, so the results still need to be
    merged.

    Ticks loaded from messages are ordered by partition and offset instead of id, and sort after
    ticks without a partition and offset.
    """
    source_cols = ["partition"] if "offset" in staged.columns else []
    if source_cols:
        staged = extend(staged, id="coalesce(offset, id)")
    id_bits = 63 - micros(interval).bit_length()
    id_mask = 2**id_bits - 1
    bucketed = extend(
        staged,
        bar_start=bucket_start("recorded_at", interval),
        id_block=f"shiftright(id, {id_bits})",
        place=f"shiftleft({bucket_offset('recorded_at', interval)}, {id_bits}) | (id & {id_mask})",
    )
    partials = bucketed.groupBy(
        "symbol", "bar_start", "id_block", *source_cols, *keys
    ).agg(
        *aliased_columns(
            first_place="min(place)",
            first_price="min_by(price, place)",
            last_place="max(place)",
            last_price="max_by(price, place)",
            **SUMMARY_MEASURES,
        )
    )

    def unpack_tick(sort_key_col: str, price_col: str) -> str:
        time_expr = f"timestamp_micros(unix_micros(bar_start) + shiftright({sort_key_col}, {id_bits}))"
        id_expr = f"shiftleft(id_block, {id_bits}) | ({sort_key_col} & {id_mask})"
        fields = [
            f"{time_expr} AS recorded_at",
            *source_cols,
            f"{id_expr} AS id",
            f"{price_col} AS price",
        ]
        return f"struct({', '.join(fields)})"

    return extend(
        partials,
        opening=unpack_tick("first_place", "first_price"),
        closing=unpack_tick("last_place", "last_price"),
    ).drop("id_block", "first_place", "first_price", "last_place", "last_price")


def merge_summaries(summaries: DataFrame, *keys: Column | str) -> DataFrame:
    """Merge summaries into one row per combination of ``keys``."""
    return summaries.groupBy(*keys).agg(
        *aliased_columns(
            opening="min(opening)",
            closing="max(closing)",
            high="max(high)",
            low="min(low)",
            volume="max(volume)",
            change_sum="CAST(sum(change_sum) AS decimal(30,4))",
            change_count="sum(change_count)",
            tick_count="sum(tick_count)",
            max_volatility_pct="max(max_volatility_pct)",
        )
    )


def summarize(staged: DataFrame, interval: timedelta) -> DataFrame:
    """Aggregate ticks into one summary per symbol and ``bar_start``."""
    return merge_summaries(partial_summaries(staged, interval), "symbol", "bar_start")


def as_hourly_bars(summaries: DataFrame, *extra_cols: str) -> DataFrame:
    """Project hourly summaries to the hourly mart schema. Volume is the maximum, not the sum."""
    return summaries.select(
        *aliased_columns(
            symbol="symbol",
            hour="bar_start",
            hour_open="opening.price",
            hour_high="high",
            hour_low="low",
            hour_close="closing.price",
            volume="volume",
            avg_change_percent=exact_ratio("change_sum", "change_count"),
            update_count="tick_count",
            max_volatility_pct="max_volatility_pct",
            hour_change=f"CAST(closing.price - opening.price AS {PRICE_TYPE})",
            hour_change_percent=rounded_percent_change(
                "opening.price", "closing.price"
            ),
        ),
        *extra_cols,
    )


def hourly_bars(staged: DataFrame) -> DataFrame:
    """Build one bar per symbol and UTC hour that has ticks."""
    return as_hourly_bars(summarize(staged, HOUR))


def hourly_prices(
    staged: DataFrame, as_of: datetime, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Build the hourly mart: bars for the lookback window, with a ``calculated_at`` timestamp."""
    bars = hourly_bars(within_lookback(staged, as_of, lookback))
    return extend(bars, calculated_at=timestamp_literal(as_of))


def hourly_closes(staged: DataFrame) -> DataFrame:
    """Return the last positive price per symbol and hour, safe for ratios and logarithms."""
    bars = summarize(staged.filter("price > 0"), HOUR)
    return bars.selectExpr("symbol", "bar_start AS hour", "closing.price AS close")


def sort_newest_first(mart: DataFrame, time_col: str) -> DataFrame:
    """Sort a mart newest first for reading. This costs a shuffle, so writes skip it."""
    return mart.orderBy(F.desc(time_col), "symbol")


def multi_resolution_bars(
    staged: DataFrame, minutes: Sequence[int] = (1, 5, 60, 1440)
) -> DataFrame:
    """Build bars at several resolutions by scanning ticks once and rolling up the finest bars."""
    partials = partial_summaries(staged, gcd(*minutes) * MINUTE)
    exploded = partials.withColumn("bar_minutes", F.explode(F.lit(list(minutes))))
    offset = f"pmod(unix_micros(bar_start), bar_minutes * {micros(MINUTE)}L)"
    aligned = extend(
        exploded, bar_start=f"timestamp_micros(unix_micros(bar_start) - {offset})"
    )
    return merge_summaries(aligned, "bar_minutes", "symbol", "bar_start").selectExpr(
        "bar_minutes",
        "symbol",
        "bar_start",
        "opening.price AS open",
        "high",
        "low",
        "closing.price AS close",
        "volume",
        "tick_count",
    )


def restated_bars(
    staged: DataFrame, grace_period: timedelta = 10 * MINUTE
) -> DataFrame:
    """Return the original and restated prices of hourly bars with late-arriving ticks.

    A tick is late if it was ingested more than ``grace_period`` after the end of its hour.
    """
    is_late = longer_than(
        bucket_start("recorded_at", HOUR), "ingested_at", HOUR + grace_period
    )
    partials = partial_summaries(
        extend(staged, late=f"{is_late} IS TRUE"), HOUR, "late"
    )
    on_time_filter = "FILTER (WHERE NOT late)"
    bars = partials.groupBy("symbol", *aliased_columns(hour="bar_start")).agg(
        *aliased_columns(
            on_time_ticks="sum(if(late, 0, tick_count))",
            late_ticks="sum(if(late, tick_count, 0))",
            first_open=f"(min(opening) {on_time_filter}).price",
            first_high=f"max(high) {on_time_filter}",
            first_low=f"min(low) {on_time_filter}",
            first_close=f"(max(closing) {on_time_filter}).price",
            final_open="min(opening).price",
            final_high="max(high)",
            final_low="min(low)",
            final_close="max(closing).price",
        )
    )
    is_unchanged = " AND ".join(
        f"first_{p} <=> final_{p}" for p in ("open", "high", "low", "close")
    )
    return extend(bars.filter("late_ticks > 0"), changed=f"NOT ({is_unchanged})")


def filter_ticks_by_bars(
    staged: DataFrame, bars: DataFrame, interval: timedelta
) -> DataFrame:
    """Materialize the ticks within the given bars in one scan, adding the bars' other columns.

    This lets an expensive tick-level step skip data already filtered out at the bar level.
    """
    bucketed = extend(staged, bar_start=bucket_start("recorded_at", interval))
    matched = bucketed.join(materialize(bars, "chosen-bars"), ["symbol", "bar_start"])
    return materialize(matched.drop("bar_start"), "chosen-ticks")
