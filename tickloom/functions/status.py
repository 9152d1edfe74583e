"""Status labels and thresholds for the data quality report."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from tickloom.functions.clock import (
    HOUR,
    MINUTE,
    timestamp_literal,
    longer_than,
    micros,
)


@dataclass(frozen=True)
class Thresholds:
    """Data quality thresholds for a feed. A complete day has one tick per minute for 6.5 hours."""

    low_volume_ticks: int = 100
    complete_ticks: int = 390
    max_gap: timedelta = 5 * MINUTE
    large_move_percent: float = 10
    max_age: timedelta = HOUR

    def is_large_move(self, change_percent: str) -> str:
        """Check whether the absolute percent change from the previous close exceeds the threshold."""
        return f"abs({change_percent}) > {self.large_move_percent}BD"

    def completeness_status(self, tick_count: str) -> str:
        """Classify a tick count as ``LOW_VOLUME``, ``PARTIAL`` or ``COMPLETE``."""
        return (
            f"CASE WHEN {tick_count} < {self.low_volume_ticks} THEN 'LOW_VOLUME'"
            f" WHEN {tick_count} < {self.complete_ticks} THEN 'PARTIAL' ELSE 'COMPLETE' END"
        )

    def continuity_status(self, gap_micros: str) -> str:
        """Classify a gap as ``GAP_DETECTED`` or ``CONTINUOUS``. A null gap is ``CONTINUOUS``."""
        return (
            f"if({gap_micros} > {micros(self.max_gap)}L, 'GAP_DETECTED', 'CONTINUOUS')"
        )

    def anomaly_status(self, large_move_count: str) -> str:
        """Return ``ANOMALY_DETECTED`` if there are any large moves, otherwise ``NORMAL``."""
        return f"if({large_move_count} > 0, 'ANOMALY_DETECTED', 'NORMAL')"

    def freshness_status(self, last_timestamp: str, as_of: datetime) -> str:
        """Return ``STALE_DATA`` if the last record is older than ``max_age``, otherwise ``FRESH``."""
        is_stale = longer_than(last_timestamp, timestamp_literal(as_of), self.max_age)
        return f"if({is_stale}, 'STALE_DATA', 'FRESH')"
