"""Streaming feed health monitors: session tracking and the data quality report."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import (
    DAY,
    EPOCH,
    as_utc,
    bucket_days,
    bucket_number,
    micros,
    now,
)
from tickloom.functions.columns import aliased_columns
from tickloom.functions.status import Thresholds
from tickloom.jobs.models import Marts, build_metadata
from tickloom.jobs.refresh import Refresh, can_refresh
from tickloom.operators.lookups import occupied_buckets
from tickloom.operators.quality import SPAN_INPUTS
from tickloom.operators.staging import LOOKBACK, within_lookback
from tickloom.operators.timeliness import merge_sessions, session_fragments
from tickloom.sources.storage import cached
from tickloom.sources.tables import DateIndexedTable, VersionedTable
from tickloom.streaming.batches import MicroBatch, for_each_batch


def track_sessions(
    staged: DataFrame,
    target: str,
    checkpoint: str,
    interval: str | None = None,
    max_gap: timedelta = Thresholds.max_gap,
) -> StreamingQuery:
    """Sessionize ticks per symbol. A late tick may extend a session or merge two.

    Sessions are partitioned by end date, and the commit metadata holds each partition's time range.
    A batch rewrites its own partitions and those whose range is within ``max_gap`` of its ticks.
    """
    table = VersionedTable(staged.sparkSession, target, split_by="session_end")
    gap_micros = micros(max_gap)

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_in(table):
            return
        stored_bounds = table.notes().get("extents", {})
        with cached(session_fragments(batch.rows, max_gap)) as fragments:
            batch_bounds = _get_session_bounds_by_day(fragments)
            affected_days = batch_bounds.keys() | {
                day
                for day, (start, end) in stored_bounds.items()
                if any(
                    start - gap_micros <= batch_end and batch_start <= end + gap_micros
                    for batch_start, batch_end in batch_bounds.values()
                )
            }
            partition_dates = [EPOCH.date() + int(day) * DAY for day in affected_days]
            all_fragments = (
                fragments.unionByName(table.read(partition_dates))
                if table.exists()
                else fragments
            )
            with cached(merge_sessions(all_fragments, max_gap)) as sessions:
                updated_bounds = {
                    day: stored_bounds[day]
                    for day in stored_bounds.keys() - affected_days
                } | _get_session_bounds_by_day(sessions)
                table.replace(
                    sessions,
                    partition_dates,
                    batch.progress | {"extents": updated_bounds},
                )

    ticks = staged.select("symbol", "recorded_at", "price")
    return for_each_batch(ticks, process_batch, checkpoint, interval)


def _get_session_bounds_by_day(sessions: DataFrame) -> dict[str, tuple[int, int]]:
    """Return the earliest start and latest end, keyed by the epoch day of ``session_end``."""
    sessions_by_day = sessions.groupBy(
        *aliased_columns(day=bucket_number("session_end", DAY))
    )
    bounds = aliased_columns(
        start="unix_micros(min(session_start))", end="unix_micros(max(session_end))"
    )
    return {
        str(day): (start, end)
        for day, start, end in sessions_by_day.agg(*bounds).collect()
    }


def start_quality_monitor(
    staged: DataFrame,
    marts: Marts,
    checkpoint: str,
    interval: str | None = None,
    as_of: datetime | None = None,
    lookback: timedelta = LOOKBACK,
    thresholds: Thresholds = Thresholds(),
) -> StreamingQuery:
    """Refresh the quality mart on each batch, evaluated at ``as_of`` or else the current time.

    Exact distinct counts and gaps split by late ticks require tick-level data. The needed columns
    are kept in a date-partitioned table, from which each batch recomputes only the affected hours.
    """
    ticks = staged.select(*SPAN_INPUTS)
    tick_history = DateIndexedTable(
        staged.sparkSession, f"{checkpoint}/ticks", ticks.schema, "recorded_at"
    )

    def process_batch(batch: MicroBatch) -> None:
        tick_history.append(batch.rows, batch.label)
        reference_time = as_of or now()
        new_ticks = tick_history.read([batch.label])
        days = None
        if can_refresh(
            marts.quality_spans, build_metadata(reference_time, lookback, thresholds)
        ):
            recent_buckets = occupied_buckets(
                within_lookback(new_ticks, reference_time, lookback), "recorded_at", DAY
            )
            days = bucket_days(recent_buckets, DAY) | {
                (as_utc(reference_time) - lookback).date()
            }
        refresh = Refresh(
            tick_history.read(days=days),
            marts,
            reference_time,
            lookback,
            arrivals=new_ticks,
        )
        refresh.quality_mart(thresholds)

    return for_each_batch(ticks, process_batch, checkpoint, interval)
