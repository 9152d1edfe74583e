"""Skew-resistant window calculations, such as lag and running totals.

A standard window sends all rows of a key through one task, and one symbol may account for a third
of all ticks. A :class:`Series` splits a hot key's rows into consecutive *slices* and runs the window
within each slice. Cross-slice state is computed from one aggregated row per slice and joined back,
so the result is identical to that of the standard window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import DAY, micros
from tickloom.functions.columns import extend, aliased_columns
from tickloom.sources.storage import materialize

# Groups of up to this many rows are never worth splitting, regardless of their share of the input.
SMALL_GROUP_SETTING = "spark.tickloom.smallGroupRows"
SMALL_GROUP_ROWS = 50_000

# Groups above this size are always split, so that a slice's columns fit in a Python worker's memory.
LARGE_GROUP_ROWS = 2_000_000

# Hash partitioning only balances the load if each task gets several groups.
_GROUPS_PER_TASK = 8

# Above this many hot keys, split every key instead of listing the hot ones.
_MAX_HOT_KEYS = 1000

CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

# Null-safe SQL templates for merging two partial aggregates.
MERGE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
}

# A function name from MERGE_TEMPLATES and its input expression, such as ("max", "price").
Aggregate = tuple[str, str]


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class SkewProfile:
    """The distribution of rows across keys and across a proposed set of slices.

    ``busy`` is a SQL predicate matching the hot keys, those with more than ``group_rows`` rows.
    Splitting them costs a scan, so it is ``None`` unless a single key would fill half of a task.
    """

    busy: str | None
    slices_fit: bool
    group_rows: int

    @classmethod
    def take(cls, df: DataFrame, keys: Sequence[str], slice_by: str) -> SkewProfile:
        """Count rows in one pass over the key columns and compare with the target rows per task."""
        key_hash = f"xxhash64({', '.join(keys)})" if keys else "0L"
        slice_sizes = df.groupBy(*aliased_columns(key=key_hash, slice=slice_by)).agg(
            *aliased_columns(size="count(*)")
        )
        key_sizes = slice_sizes.rollup("key").agg(
            *aliased_columns(size="sum(size)", largest_slice="max(size)")
        )
        # The grand total comes first, then the largest keys.
        largest = key_sizes.orderBy(F.desc("size"), "key").take(_MAX_HOT_KEYS + 2)
        total_rows, max_slice_rows = largest[0][1:] if largest else (0, 0)

        min_group_rows = int(
            df.sparkSession.conf.get(SMALL_GROUP_SETTING, str(SMALL_GROUP_ROWS))
        )
        rows_per_task = min(total_rows / _shuffle_partitions(df), LARGE_GROUP_ROWS)
        group_rows = max(min_group_rows, ceil(rows_per_task / _GROUPS_PER_TASK))
        hot_keys = [f"{row.key}L" for row in largest[1:] if row.size > group_rows]
        if keys and (not hot_keys or largest[1].size <= rows_per_task / 2):
            hot_key_filter = None
        elif keys and len(hot_keys) <= _MAX_HOT_KEYS:
            hot_key_filter = f"{key_hash} IN ({', '.join(hot_keys)})"
        else:
            hot_key_filter = "true"
        return cls(
            hot_key_filter, max_slice_rows <= max(group_rows, rows_per_task), group_rows
        )


@dataclass(frozen=True)
class Series:
    """Rows partitioned by ``keys`` and totally ordered by ``order``. Neither may contain nulls.

    Unless every key is small enough to stay unsplit, ``rows`` has a ``slice`` column that is
    non-decreasing in sort order. Only keys matching the ``busy`` predicate have multiple slices.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    busy: str = "true"
    range_rows: int = SMALL_GROUP_ROWS
    has_carried: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        slice_by: str | None = None,
    ) -> Series:
        """Split hot keys by ``slice_by``, falling back to sorted ranges if that is too coarse."""
        profile = SkewProfile.take(df, keys, slice_by or "0L")
        series = cls(
            df, tuple(keys), tuple(order), profile.busy or "false", profile.group_rows
        )
        if not profile.slices_fit:
            return series.in_ranges()
        if not (profile.busy and slice_by):
            return series
        return series.extend(slice=f"if({profile.busy}, {slice_by}, 0)")

    @classmethod
    def over_time(
        cls,
        df: DataFrame,
        keys: Sequence[str] = ("symbol",),
        order: Sequence[str] = ("recorded_at", "id"),
        width: timedelta | None = None,
    ) -> Series:
        """Like :meth:`of`, but slice by time. The first ``order`` column must be a timestamp.

        The default slice ``width`` shrinks as the number of shuffle partitions grows.
        """
        width = width or DAY / _shuffle_partitions(df)
        return cls.of(df, keys, order, f"unix_micros({order[0]}) div {micros(width)}L")

    def in_ranges(self) -> Series:
        """Re-slice hot keys into ranges of up to ``range_rows`` rows with :func:`sort_and_slice`."""
        df = self._settled_rows().drop("slice")
        hot_rows = sort_and_slice(
            df.filter(self.busy), (*self.keys, *self.order), self.range_rows
        )
        other_rows = extend(df.filter(f"NOT {self.busy}"), slice="0L")
        return replace(self, rows=hot_rows.unionByName(other_rows), has_carried=False)

    @property
    def is_sliced(self) -> bool:
        """Whether a key may span multiple slices."""
        return "slice" in self.rows.columns

    @property
    def slice_keys(self) -> tuple[str, ...]:
        """The columns that identify a slice."""
        return (*self.keys, "slice") if self.is_sliced else self.keys

    def within_slice(self, frame: str = "") -> str:
        """Build an ``OVER`` clause for the ordered rows of one slice."""
        return _over_clause(self.slice_keys, self.order, frame)

    def across_slices(self, frame: str = "") -> str:
        """Build an ``OVER`` clause for the ordered slice summaries of one key."""
        return _over_clause(self.keys, ["slice"], frame)

    def extend(self, **expressions: str) -> Series:
        """Add or replace columns."""
        return replace(self, rows=extend(self.rows, **expressions))

    def reorder(self, *order: str) -> Series:
        """Return a series with the same rows and keys and a new sort order."""
        reordered = replace(self, order=order)
        return reordered.in_ranges() if self.is_sliced else reordered

    def subdivide(self, bucket_expr: str) -> Series:
        """Split slices further wherever ``bucket_expr``, a non-decreasing integer, changes."""
        subdivided = self.extend(
            slice=f"slice + {bucket_expr}" if self.is_sliced else bucket_expr
        )
        return replace(subdivided, busy="true")

    def carry(
        self,
        inside: Mapping[str, str],
        summary: Mapping[str, str],
        carried: Mapping[str, str],
    ) -> Series:
        """Add the per-slice windows ``inside`` and join ``carried`` values from slice summaries.

        The windows run first because they leave the rows partitioned and sorted as the join needs.
        """
        df = self._settled_rows()
        slice_summaries = (
            df.filter(self.busy)
            .groupBy(*self.slice_keys)
            .agg(*aliased_columns(**summary))
        )
        carried_values = slice_summaries.select(
            *self.slice_keys, *aliased_columns(**carried)
        )
        df = extend(df, **inside).join(carried_values, list(self.slice_keys), "left")
        return replace(self, rows=df, has_carried=True)

    def _settled_rows(self) -> DataFrame:
        """Return the rows, materializing them if they result from :meth:`carry`.

        Each carry reads its input twice, so chained calls would otherwise multiply recomputation.
        """
        return materialize(self.rows, "series") if self.has_carried else self.rows

    def with_previous(self, **columns: str) -> Series:
        """Add the previous row's value of non-null columns; null on a key's first row."""
        sort_key = f"struct({', '.join(self.order)})"
        last_values = {
            name: (
                f"max({column})"
                if column == self.order[0]
                else f"max_by({column}, {sort_key})"
            )
            for name, column in columns.items()
        }
        lags = {name: ("lag", column) for name, column in columns.items()}
        return self._window(
            lags, "", {"lag": "coalesce({0}, {1})"}, summary=last_values
        )

    def with_running(
        self, frame: str = CUMULATIVE_FRAME, **aggregates: Aggregate
    ) -> Series:
        """Add running aggregates per key over ``CUMULATIVE_FRAME`` or ``PRECEDING_FRAME``."""
        return self._window(
            aggregates, frame, MERGE_TEMPLATES, slice_frame=PRECEDING_FRAME
        )

    def with_totals(self, **aggregates: Aggregate) -> Series:
        """Add aggregates over all the rows of each key."""
        prefer_carried = dict.fromkeys(MERGE_TEMPLATES, "coalesce({1}, {0})")
        return self._window(
            aggregates, UNBOUNDED_FRAME, prefer_carried, slice_frame=UNBOUNDED_FRAME
        )

    def _window(
        self,
        calls: Mapping[str, tuple[str, str]],
        frame: str,
        merge_templates: Mapping[str, str],
        slice_frame: str = "",
        summary: Mapping[str, str] | None = None,
    ) -> Series:
        """Apply each function within slices and across slice summaries, then merge the results."""
        call_exprs = {
            name: f"{function}({value})" for name, (function, value) in calls.items()
        }
        window_exprs = {
            name: f"{call} {self.within_slice(frame)}"
            for name, call in call_exprs.items()
        }
        if not self.is_sliced:
            return self.extend(**window_exprs)
        carried_exprs, merged_exprs = {}, {}
        for name, (function, _) in calls.items():
            carried_exprs[f"{name}_carried"] = (
                f"{function}({name}) {self.across_slices(slice_frame)}"
            )
            merged_exprs[name] = merge_templates[function].format(
                name, f"{name}_carried"
            )
        series = self.carry(window_exprs, summary or call_exprs, carried_exprs)
        return replace(
            series, rows=extend(series.rows, **merged_exprs).drop(*carried_exprs)
        )


def _over_clause(keys: Sequence[str], order: Sequence[str], frame: str) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"OVER ({partition_clause}ORDER BY {', '.join(order)} {frame})"


def sort_and_slice(df: DataFrame, order: Sequence[str], max_rows: int) -> DataFrame:
    """Sort ``df`` and start a new ``slice`` after at most ``max_rows``, even within a timestamp.

    Spark resamples a sort's range partitions on every evaluation, so the result is materialized to
    keep the slice boundaries stable.
    """
    sliced = extend(
        df.orderBy(*order), slice=f"monotonically_increasing_id() div {max_rows}"
    )
    return materialize(sliced, "slices")


def as_of_join(
    left: DataFrame, ticks: DataFrame, time_column: str, columns: Sequence[str]
) -> DataFrame:
    """Join each ``left`` row to its symbol's latest tick at or before ``time_column``.

    The match is a ``tick`` struct of ``recorded_at``, ``id`` and ``columns``, or null. Both inputs
    are unioned into one series and scanned once, which avoids a many-to-many range join.
    """
    tick = f"struct({', '.join(['recorded_at', 'id', *columns])})"
    tick_rows = ticks.select(
        "symbol", *aliased_columns(moment="recorded_at", side="0", tie="id", tick=tick)
    )
    left_rows = extend(
        left, moment=time_column, side="1", tie="monotonically_increasing_id()"
    )
    combined = left_rows.unionByName(tick_rows, allowMissingColumns=True)
    series = Series.over_time(combined, order=("moment", "side", "tie"))
    matched = series.with_running(tick=("max", "tick")).rows
    return matched.filter("side = 1").select(*left.columns, "tick")


def with_doubled_median(series: Series, output_column: str, weight: str) -> Series:
    """Add the sum of each key's two middle values, which is exactly twice its median.

    Values come from the first order column, and each row is counted ``weight`` times.
    """
    value_column = series.order[0]
    ranked = series.with_running(rank=("sum", weight)).with_totals(
        ranks=("sum", weight)
    )
    middle_values = ranked.with_totals(
        lower=("min", f"if(2 * rank >= ranks, {value_column}, NULL)"),
        upper=("min", f"if(2 * rank > ranks, {value_column}, NULL)"),
    )
    df = extend(middle_values.rows, **{output_column: "lower + upper"})
    return replace(series, rows=df.drop("rank", "ranks", "lower", "upper"))
