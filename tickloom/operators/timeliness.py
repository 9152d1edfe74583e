"""Timeliness checks: gaps, outages, late arrivals, out-of-order ticks and freshness."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tickloom.functions.clock import (
    DAY,
    MINUTE,
    bucket_start,
    timestamp_literal,
    longer_than,
    seconds_between,
    utc_date,
)
from tickloom.functions.columns import extend, aliased_columns
from tickloom.functions.status import Thresholds
from tickloom.operators.bars import merge_summaries, partial_summaries
from tickloom.operators.series import PRECEDING_FRAME, CUMULATIVE_FRAME, Series


def tick_gaps(staged: DataFrame, max_gap: timedelta = Thresholds.max_gap) -> DataFrame:
    """Compute the time between each symbol's consecutive ticks and flag gaps over ``max_gap``."""
    series = Series.over_time(staged.select("id", "symbol", "recorded_at"))
    return series.with_previous(previous_at="recorded_at").rows.selectExpr(
        "id",
        "symbol",
        "recorded_at",
        "previous_at",
        f"{seconds_between('previous_at', 'recorded_at')} AS gap_seconds",
        f"{longer_than('previous_at', 'recorded_at', max_gap)} IS TRUE AS is_gap",
    )


def feed_outages(
    staged: DataFrame, max_gap: timedelta = Thresholds.max_gap
) -> DataFrame:
    """Find periods longer than ``max_gap`` with no ticks for any symbol.

    An outage cannot fit inside a bucket of that length, so only each bucket's first and last
    timestamps are compared. A week has about two thousand buckets, regardless of the tick count.
    """
    buckets = staged.groupBy(
        *aliased_columns(bucket=bucket_start("recorded_at", max_gap))
    ).agg(*aliased_columns(silent_to="min(recorded_at)", last_seen="max(recorded_at)"))
    duration = seconds_between("silent_from", "silent_to")
    return (
        extend(buckets, silent_from="lag(last_seen) OVER (ORDER BY bucket)")
        .filter(longer_than("silent_from", "silent_to", max_gap))
        .selectExpr("silent_from", "silent_to", f"{duration} AS silent_seconds")
    )


def session_fragments(
    staged: DataFrame, max_gap: timedelta = Thresholds.max_gap
) -> DataFrame:
    """Pre-aggregate ticks per symbol and ``max_gap`` bucket. A bucket never spans two sessions."""
    fragments = staged.groupBy(
        "symbol", *aliased_columns(bucket=bucket_start("recorded_at", max_gap))
    ).agg(
        *aliased_columns(
            session_start="min(recorded_at)",
            session_end="max(recorded_at)",
            tick_count="count(*)",
            min_price="min(price)",
            max_price="max(price)",
        )
    )
    return fragments.drop("bucket")


def merge_sessions(
    sessions: DataFrame, max_gap: timedelta = Thresholds.max_gap
) -> DataFrame:
    """Merge a symbol's sessions or fragments that overlap or are at most ``max_gap`` apart."""
    window = "PARTITION BY symbol ORDER BY session_start, session_end"
    max_previous_end = f"max(session_end) OVER ({window} {PRECEDING_FRAME})"
    flagged = extend(
        sessions, is_break=longer_than(max_previous_end, "session_start", max_gap)
    )
    sessionized = extend(
        flagged, session=f"count_if(is_break) OVER ({window} {CUMULATIVE_FRAME})"
    )
    merged = sessionized.groupBy("symbol", "session").agg(
        *aliased_columns(
            session_start="min(session_start)",
            session_end="max(session_end)",
            tick_count="sum(tick_count)",
            min_price="min(min_price)",
            max_price="max(max_price)",
        )
    )
    return merged.drop("session")


def late_arrivals(staged: DataFrame, allowed_lateness: timedelta = MINUTE) -> DataFrame:
    """Count ticks whose ingestion latency exceeds ``allowed_lateness``, per symbol and day."""
    return staged.groupBy(
        "symbol", *aliased_columns(trade_date=utc_date("recorded_at"))
    ).agg(
        *aliased_columns(
            tick_count="count(*)",
            late_count=f"count_if({longer_than('recorded_at', 'ingested_at', allowed_lateness)})",
            max_delay_seconds=f"max({seconds_between('recorded_at', 'ingested_at')})",
        )
    )


def out_of_order_profile(
    staged: DataFrame, delay_seconds: Sequence[int] = (0, 10, 60, 600, 3600, 86400)
) -> DataFrame:
    """Count the ticks that would have arrived behind the watermark for each candidate delay."""
    arrivals = staged.filter("ingested_at IS NOT NULL").select(
        "ingested_at", "id", "recorded_at"
    )
    series = Series.over_time(arrivals, keys=(), order=("ingested_at", "id"))
    count_structs = ", ".join(
        f"struct({delay} AS wait_seconds, count(*) AS tick_count,"
        f" count_if({longer_than('recorded_at', 'newest', timedelta(seconds=delay))}) AS late_ticks)"
        for delay in delay_seconds
    )
    with_max_time = series.with_running(newest=("max", "recorded_at")).rows
    profile = with_max_time.agg(
        *aliased_columns(waits=f"array({count_structs})")
    ).selectExpr("inline(waits)")
    return extend(profile, late_share="try_divide(late_ticks, tick_count)")


def symbol_freshness(
    staged: DataFrame,
    symbols: DataFrame,
    as_of: datetime,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return the latest price and its age for every symbol that is listed or has ticks."""
    latest = merge_summaries(partial_summaries(staged, DAY), "symbol").select(
        "symbol", "closing"
    )
    status = thresholds.freshness_status("closing.recorded_at", as_of)
    return latest.join(
        symbols.selectExpr("symbol", "true AS listed"), "symbol", "full"
    ).select(
        "symbol",
        *aliased_columns(
            listed="listed IS TRUE",
            last_record="closing.recorded_at",
            last_price="closing.price",
            age_seconds=seconds_between(
                "closing.recorded_at", timestamp_literal(as_of)
            ),
            freshness_status=f"if(closing IS NULL, 'NO_DATA', {status})",
        ),
    )
