"""Plans for inspecting, maintaining and repairing the tick table."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.clock import timestamp_literal
from tickloom.jobs import maintenance
from tickloom.operators import duplicates, lookups, staging
from tickloom.operators.messages import published_ticks
from tickloom.plans.dataset import Dataset
from tickloom.schemas import LOADED_TICKS, MEASURE_COLUMNS, TICKS
from tickloom.sources.storage import generate_temp_path
from tickloom.sources.tables import AppendTable

RETENTION_START = datetime(2024, 1, 28, tzinfo=timezone.utc)
COMPACTION_CUTOFFS = (
    datetime(2024, 1, 29, 18, 30, tzinfo=timezone.utc),
    datetime(2024, 1, 30, 12, tzinfo=timezone.utc),
)


def preview_ticks(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return the first rows of the tick table."""
    return lookups.preview(Dataset(spark, data_dir).read("stock_prices"), rows)


def symbol_range_lookup(
    spark: SparkSession,
    data_dir: str,
    symbol: str = "ZORVAX",
    start: datetime = datetime(2024, 1, 25, 14, 30, tzinfo=timezone.utc),
    end: datetime = datetime(2024, 1, 26, 21, tzinfo=timezone.utc),
) -> DataFrame:
    """Return the stored ticks for one symbol within a time range."""
    ticks = Dataset(spark, data_dir).dated_ticks()
    return lookups.symbol_range(ticks, symbol, start, end).drop("trade_date")


def compact_tick_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the tick table into daily partitions sorted by symbol and time, and read it back."""
    ticks = Dataset(spark, data_dir).read("stock_prices")
    return maintenance.compact_ticks(
        ticks, generate_temp_path(spark, "compacted")
    ).read()


def compact_new_batches(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = COMPACTION_CUTOFFS
) -> DataFrame:
    """Compact loader batches incrementally and return the table with each day's last compaction run.

    The table starts with rows processed before the first cutoff in ``cuts``; one run follows each.
    """
    ticks = Dataset(spark, data_dir).read("stock_prices")
    run_dir = generate_temp_path(spark, "compacted")
    run_id_expr = " + ".join(
        f"int((processed_at >= {timestamp_literal(cutoff)}) IS TRUE)" for cutoff in cuts
    )
    table = maintenance.compact_ticks(
        ticks.filter(f"{run_id_expr} = 0"), f"{run_dir}/table"
    )
    batch_table = AppendTable(spark, f"{run_dir}/batches", TICKS, split_by="timestamp")
    last_run_expr = "0"
    for run_id in range(1, len(cuts) + 1):
        for bucket in range(2):
            batch_df = ticks.filter(
                f"{run_id_expr} = {run_id} AND (hash(id) < 0) = boolean({bucket})"
            )
            batch_table.append(batch_df, f"loader-{2 * run_id + bucket:010d}")
        previous_version = table.version()
        maintenance.compact_new_batches(batch_table, table.path)
        written_days = (
            ", ".join(
                f"'{day or ''}'" for day in table.days_written_since(previous_version)
            )
            or "NULL"
        )
        last_run_expr = f"if(coalesce(string(trade_date), '') IN ({written_days}), {run_id}, {last_run_expr})"
    return table.read().selectExpr(
        *TICKS.names, "trade_date", f"{last_run_expr} AS last_fold"
    )


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows rejected by staging to a quarantine table and read them back."""
    ticks = Dataset(spark, data_dir).read("stock_prices")
    quarantine = maintenance.quarantine_rejects(
        ticks, generate_temp_path(spark, "quarantine")
    )
    return quarantine.read().select(
        "id", "symbol", "timestamp", "price", "reject_reason"
    )


def tick_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored ticks that violate the relational table's constraints, one row per violation."""
    violations = staging.constraint_violations(
        Dataset(spark, data_dir).read("stock_prices")
    )
    return violations.select("id", "violation", "symbol", "timestamp", "price")


def dedupe_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged ticks by symbol and timestamp, including the row count for each key."""
    return duplicates.dedupe_ticks(Dataset(spark, data_dir).staged())


def duplicate_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate surrogate keys and report whether their prices match."""
    return duplicates.find_duplicate_ticks(Dataset(spark, data_dir).staged())


def reconcile_topic_and_table(
    spark: SparkSession, data_dir: str, since: datetime = RETENTION_START
) -> DataFrame:
    """Reconcile the table with the topic, reporting missing and extra ticks per symbol and day."""
    dataset = Dataset(spark, data_dir)
    published_df = published_ticks(dataset.read("tick_messages"))
    return duplicates.reconcile(published_df, dataset.read("stock_prices"), since)


def backfill_missing_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the tick table from the topic and return the appended ticks."""
    dataset = Dataset(spark, data_dir)
    table = AppendTable(spark, generate_temp_path(spark, "repaired"), LOADED_TICKS)
    table.append(dataset.read("stock_prices"), "copy")
    appended_df = maintenance.backfill_ticks(dataset.read("tick_messages"), table)
    return appended_df.selectExpr(
        "symbol", "timestamp", *MEASURE_COLUMNS, "partition", "offset"
    )


def upsert_tick_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections from the topic into a table keyed by symbol and time, and read it back."""
    dataset = Dataset(spark, data_dir)
    table = maintenance.create_keyed_table(
        dataset.read("stock_prices"), generate_temp_path(spark, "keyed")
    )
    maintenance.upsert_corrections(dataset.read("tick_messages"), table)
    return table.read()
