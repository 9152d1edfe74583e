"""Time arithmetic on epoch microseconds. Buckets use UTC regardless of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(timezone.utc)


def micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_literal(dt: datetime) -> str:
    """Return a SQL timestamp literal for ``dt``."""
    return f"timestamp_micros({micros(as_utc(dt) - EPOCH)}L)"


def shift_timestamp(timestamp: str, duration: timedelta) -> str:
    """Shift ``timestamp`` by a fixed duration, unaffected by daylight saving time."""
    return f"timestamp_micros(unix_micros({timestamp}) + {micros(duration)}L)"


def bucket_offset(timestamp: str, width: timedelta) -> str:
    """Return the offset of ``timestamp`` from the start of its bucket, in microseconds."""
    return f"pmod(unix_micros({timestamp}), {micros(width)}L)"


def bucket_start(timestamp: str, width: timedelta) -> str:
    """Truncate ``timestamp`` to the start of its epoch-aligned bucket."""
    return f"timestamp_micros(unix_micros({timestamp}) - {bucket_offset(timestamp, width)})"


def bucket_number(timestamp: str, width: timedelta) -> str:
    """Return the bucket index of ``timestamp``, counted from the epoch and negative before it."""
    return f"((unix_micros({timestamp}) - {bucket_offset(timestamp, width)}) div {micros(width)}L)"


def utc_date(timestamp: str) -> str:
    """Return the UTC calendar date of ``timestamp``."""
    return f"date_from_unix_date(int({bucket_number(timestamp, DAY)}))"


def utc_text(timestamp: str) -> str:
    """Format ``timestamp`` like ``2024-01-02 09:30:00.12+00``, without trailing fractional zeros."""
    timestamp_ntz = f"TIMESTAMP_NTZ '1970-01-01' + unix_micros({timestamp}) * INTERVAL '0.000001' SECOND"
    return f"concat(string({timestamp_ntz}), '+00')"


def micros_between(start: str, end: str) -> str:
    """Return elapsed microseconds. The result is exact, so it is safe for threshold comparisons."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def seconds_between(start: str, end: str) -> str:
    """Return elapsed seconds, including the fractional part."""
    return f"({micros_between(start, end)} / 1e6)"


def longer_than(start: str, end: str, duration: timedelta) -> str:
    """Check whether the time from ``start`` to ``end`` strictly exceeds ``duration``."""
    return f"({micros_between(start, end)} > {micros(duration)}L)"


def bucket_days(bucket_numbers: Iterable[int], width: timedelta) -> set[date]:
    """Return the UTC start dates of the given buckets, skipping any outside the ``date`` range."""
    ordinals = {
        EPOCH.toordinal() + bucket * micros(width) // micros(DAY)
        for bucket in bucket_numbers
    }
    return {date.fromordinal(n) for n in ordinals if 1 <= n <= date.max.toordinal()}


def bucket_range_filter(
    timestamp: str, bucket_numbers: Iterable[int], width: timedelta, max_ranges: int = 8
) -> str:
    """Build a pushdown filter that matches at least every timestamp in the given buckets.

    The filter uses simple range predicates that Parquet can check against its statistics. If the
    buckets form more than ``max_ranges`` contiguous ranges, the closest ranges are merged.
    """
    buckets = sorted(set(bucket_numbers))
    if not buckets:
        return "false"
    gaps = [
        (low + 1, high) for low, high in zip(buckets, buckets[1:]) if high > low + 1
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    edges = sorted(
        [buckets[0], buckets[-1] + 1, *(edge for gap in largest_gaps for edge in gap)]
    )
    bounds = [f"timestamp_micros({edge * micros(width)}L)" for edge in edges]
    ranges = zip(bounds[::2], bounds[1::2])
    return (
        "("
        + " OR ".join(
            f"{timestamp} >= {low} AND {timestamp} < {high}" for low, high in ranges
        )
        + ")"
    )
