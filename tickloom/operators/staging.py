"""The staging model: filters, renames and rounds stored ticks for all downstream models."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tickloom.functions.clock import DAY, as_utc, timestamp_literal
from tickloom.functions.columns import (
    explode_matches,
    extend,
    first_match,
    aliased_columns,
)
from tickloom.functions.numeric import PRICE_LIMIT, is_finite, to_price
from tickloom.functions.ticks import daily_range, price_id, volatility_pct
from tickloom.schemas import MAX_SYMBOL_LENGTH

LOOKBACK = 7 * DAY
REQUIRED_COLUMNS = ("symbol", "timestamp", "price")

IS_VALID = f"symbol IS NOT NULL AND timestamp IS NOT NULL AND price > 0 AND price < {PRICE_LIMIT}"

STAGED_COLUMNS = {
    "price_id": price_id("symbol", "timestamp"),
    "symbol": "symbol",
    "recorded_at": "timestamp",
    "ingested_at": "processed_at",
    "price": to_price("price"),
    "open_price": to_price("open_price"),
    "high": to_price("high"),
    "low": to_price("low"),
    "prev_close": to_price("prev_close"),
    "price_change": to_price("change"),
    "change_percent": to_price("change_percent"),
    "volume": "volume",
    "daily_range": daily_range("high", "low"),
    "volatility_pct": volatility_pct("high", "low", "price"),
}

# Violation predicates for the constraints of a relational tick table. Parquet enforces none of them.
CONSTRAINTS = {
    **{f"{name}_required": f"{name} IS NULL" for name in REQUIRED_COLUMNS},
    "symbol_length": f"char_length(symbol) > {MAX_SYMBOL_LENGTH}",
}


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Keep rows with a symbol, a timestamp and a positive price below ``PRICE_LIMIT``."""
    return ticks.filter(IS_VALID)


def filter_rejected_ticks(ticks: DataFrame) -> DataFrame:
    """Return the full rows that :func:`filter_valid_ticks` drops, with a ``reject_reason``."""
    reason = first_match(
        null_symbol="symbol IS NULL",
        null_timestamp="timestamp IS NULL",
        null_price="price IS NULL",
        price_not_finite=f"NOT {is_finite('price')}",
        price_not_positive="price <= 0",
        price_too_large=f"price >= {PRICE_LIMIT}",
    )
    return extend(ticks, reject_reason=reason).filter("reject_reason IS NOT NULL")


def stage_ticks(ticks: DataFrame) -> DataFrame:
    """Return one row per valid tick, including duplicates, with measures as scale-4 decimals.

    ``id`` is kept as a tiebreaker for equal timestamps, as are the ``partition`` and ``offset`` of
    loaded ticks. A partitioned table keeps ``trade_date`` for partition pruning in
    :func:`within_lookback`.
    """
    passthrough_columns = [
        name for name in ("partition", "offset", "trade_date") if name in ticks.columns
    ]
    return filter_valid_ticks(ticks).select(
        *aliased_columns(**STAGED_COLUMNS, id="id"), *passthrough_columns
    )


def within_lookback(
    staged: DataFrame, as_of: datetime, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Keep ticks recorded at or after ``as_of - lookback``. There is no upper bound."""
    start = as_utc(as_of) - lookback
    if "trade_date" in staged.columns:
        staged = staged.filter(f"trade_date >= DATE '{start.date()}'")
    return staged.filter(f"recorded_at >= {timestamp_literal(start)}")


def ingested_before(staged: DataFrame, cutoff: datetime) -> DataFrame:
    """Return a point-in-time snapshot of ticks with a known ingestion time before ``cutoff``."""
    return staged.filter(f"ingested_at < {timestamp_literal(cutoff)}")


def not_null_report(
    ticks: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return one row per column with its null count and a status of ``pass`` or ``warn``."""
    null_counts = ticks.agg(
        *aliased_columns(**{name: f"count_if(`{name}` IS NULL)" for name in columns})
    )
    report = null_counts.unpivot([], list(columns), "column_name", "failures")
    return extend(report, status="if(failures > 0, 'warn', 'pass')")


def constraint_violations(ticks: DataFrame) -> DataFrame:
    """Return each stored row once per ``violation`` of the table's ``CONSTRAINTS``."""
    return explode_matches(ticks, "violation", **CONSTRAINTS)
