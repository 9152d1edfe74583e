"""Tick deduplication and reconciliation: duplicates, missing ticks and revisions.

Duplicates are always reduced by an aggregate, so even a very large group shrinks before the shuffle.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tickloom.functions.clock import timestamp_literal, utc_date
from tickloom.functions.columns import extend, aliased_columns
from tickloom.functions.ticks import price_id
from tickloom.schemas import MEASURE_COLUMNS

TICK_KEY = ["symbol", "timestamp"]
_SEND_ORDER = "struct(sent_at, partition, offset)"


def _build_ordered_aggregates(
    agg_func: str, columns: Sequence[str], order_by: str
) -> dict[str, str]:
    return {name: f"{agg_func}({name}, {order_by})" for name in columns}


def dedupe_ticks(
    staged: DataFrame,
    columns: Sequence[str] = ("ingested_at", "price", "volume", "change_percent"),
) -> DataFrame:
    """Deduplicate by symbol and time, keeping the lowest id's ``columns`` and a ``copies`` count."""
    aggregates = aliased_columns(
        id="min(id)",
        **_build_ordered_aggregates("min_by", columns, "id"),
        copies="count(*)",
    )
    return staged.groupBy("symbol", "recorded_at").agg(*aggregates)


def find_duplicate_ticks(staged: DataFrame) -> DataFrame:
    """Find duplicate surrogate keys, labelled ``REPEAT`` if prices match, else ``CONFLICT``."""
    groups = staged.groupBy("symbol", "recorded_at").agg(
        *aliased_columns(
            copies="count(*)",
            first_id="min(id)",
            last_id="max(id)",
            distinct_prices="count(DISTINCT price)",
            min_price="min(price)",
            max_price="max(price)",
        )
    )
    return groups.filter("copies > 1").selectExpr(
        "symbol",
        "recorded_at",
        f"{price_id('symbol', 'recorded_at')} AS price_id",
        *groups.columns[2:],
        "if(distinct_prices > 1, 'CONFLICT', 'REPEAT') AS kind",
    )


def reconcile(published: DataFrame, stored: DataFrame, since: datetime) -> DataFrame:
    """Count published, stored, missing and surplus ticks per symbol and day."""
    combined = published.selectExpr(*TICK_KEY, "true AS sent").unionByName(
        stored.selectExpr(*TICK_KEY, "false AS sent")
    )
    tick_counts = (
        combined.filter(
            f"symbol IS NOT NULL AND timestamp >= {timestamp_literal(since)}"
        )
        .groupBy(*TICK_KEY)
        .agg(*aliased_columns(messages="count_if(sent)", copies="count_if(NOT sent)"))
    )
    return tick_counts.groupBy(
        "symbol", *aliased_columns(trade_date=utc_date("timestamp"))
    ).agg(
        *aliased_columns(
            published="sum(messages)",
            stored="sum(copies)",
            missing="sum(greatest(messages - copies, 0))",
            surplus="sum(greatest(copies - messages, 0))",
        )
    )


def get_first_publications(published: DataFrame) -> DataFrame:
    """Return the measures, partition and offset of the earliest message per symbol and time."""
    aggregates = _build_ordered_aggregates(
        "min_by", [*MEASURE_COLUMNS, "partition", "offset"], _SEND_ORDER
    )
    return published.groupBy(*TICK_KEY).agg(*aliased_columns(**aggregates))


def find_missing_ticks(first_publications: DataFrame, stored: DataFrame) -> DataFrame:
    """Return rows of :func:`get_first_publications` whose symbol and time are not in ``stored``."""
    return first_publications.join(
        stored.select(*TICK_KEY).distinct(), TICK_KEY, "left_anti"
    )


def build_keyed_ticks(stored: DataFrame) -> DataFrame:
    """Return the unrounded row with the lowest id per symbol and time, with action ``kept``."""
    valid = stored.filter("symbol IS NOT NULL AND timestamp IS NOT NULL")
    deduped = valid.groupBy(*TICK_KEY).agg(
        *aliased_columns(**_build_ordered_aggregates("min_by", MEASURE_COLUMNS, "id"))
    )
    return extend(deduped, action="'kept'")


def get_latest_revisions(published: DataFrame) -> DataFrame:
    """Return the latest published measures for each symbol and time."""
    return published.groupBy(*TICK_KEY).agg(
        *aliased_columns(
            **_build_ordered_aggregates("max_by", MEASURE_COLUMNS, _SEND_ORDER)
        )
    )


def find_corrections(revisions: DataFrame, keyed_ticks: DataFrame) -> DataFrame:
    """Return revisions that would change ``keyed_ticks``, marked ``inserted`` or ``updated``."""
    current = keyed_ticks.selectExpr(
        *TICK_KEY, f"struct({', '.join(MEASURE_COLUMNS)}) AS stored"
    )
    is_unchanged = " AND ".join(f"{name} <=> stored.{name}" for name in MEASURE_COLUMNS)
    changed = revisions.join(current, TICK_KEY, "left").filter(
        f"stored IS NULL OR NOT ({is_unchanged})"
    )
    return extend(changed, action="if(stored IS NULL, 'inserted', 'updated')").drop(
        "stored"
    )
