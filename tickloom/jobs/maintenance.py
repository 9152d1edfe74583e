"""Maintenance and repair jobs for the tick table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tickloom.functions.clock import DAY, bucket_range_filter, utc_date
from tickloom.functions.columns import extend
from tickloom.operators import duplicates
from tickloom.operators.lookups import occupied_buckets
from tickloom.operators.messages import (
    SCHEMA_ID_EXPR,
    as_tick_rows,
    decode_messages,
    published_ticks,
)
from tickloom.operators.sketches import daily_tick_sketches
from tickloom.operators.staging import filter_rejected_ticks
from tickloom.schemas import DEAD_LETTERS, LOADED_TICKS
from tickloom.sources.storage import materialize, generate_unique_name
from tickloom.sources.store import TickStore
from tickloom.sources.tables import (
    DATE_PARTITION_COLUMN,
    MAX_ROWS_PER_FILE,
    AppendTable,
    VersionedTable,
)

_POSITION_COLUMNS = ["partition", "offset"]


def _cluster_ticks(ticks: DataFrame) -> DataFrame:
    with_date = extend(ticks, **{DATE_PARTITION_COLUMN: utc_date("timestamp")})
    return with_date.orderBy(DATE_PARTITION_COLUMN, "symbol", "timestamp", "id")


def compact_ticks(
    ticks: DataFrame, target: str, max_rows_per_file: int = MAX_ROWS_PER_FILE
) -> VersionedTable:
    """Rewrite ticks partitioned by day and sorted by symbol and time to enable data skipping.

    The sort produces evenly sized range partitions that can split a symbol or timestamp, so a hot
    symbol spans many tasks and files while sparse symbols share one. The metadata that tracks
    batches merged by :func:`compact_new_batches` is preserved.
    """
    table = VersionedTable(ticks.sparkSession, target, split_by="timestamp")
    table.replace(
        _cluster_ticks(ticks), notes=table.notes(), max_rows_per_file=max_rows_per_file
    )
    return table


def compact_new_batches(ticks: AppendTable, target: str) -> VersionedTable:
    """Merge new batches into a compacted table, rewriting only the affected date partitions.

    Creates the table if it does not exist. Batch high-water marks are committed with the rows.
    """

    def merge_ticks(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return _cluster_ticks(incoming.unionByName(existing, allowMissingColumns=True))

    table = VersionedTable(ticks.spark, target, split_by="timestamp")
    new_labels, high_water_marks = ticks.labels_after(table.notes().get("batches", {}))
    if new_labels or not table.exists():
        table.merge(
            ticks.read(new_labels), merge_ticks, notes={"batches": high_water_marks}
        )
    return table


def quarantine_rejects(ticks: DataFrame, target: str) -> VersionedTable:
    """Overwrite the quarantine table with the rows rejected by staging and their reject reasons."""
    table = VersionedTable(ticks.sparkSession, target)
    table.replace(filter_rejected_ticks(ticks))
    return table


def store_tick_sketches(staged: DataFrame, target: str) -> VersionedTable:
    """Upsert daily sketches by load date, leaving other dates unchanged.

    ``staged`` must contain complete ingestion days.
    """
    table = VersionedTable(staged.sparkSession, target)
    table.upsert(daily_tick_sketches(staged), ["load_date"])
    return table


def backfill_ticks(messages: DataFrame, table: AppendTable) -> DataFrame:
    """Append the ticks that were published but never stored, and return them.

    Backfilled ids are negative and below every stored id, so they never collide with loader ids.
    """
    published = materialize(
        duplicates.get_first_publications(published_ticks(messages)), "published"
    )
    days = occupied_buckets(published, "timestamp", DAY)
    stored = table.read()
    stored_in_range = stored.filter(bucket_range_filter("timestamp", days, DAY))
    min_id = stored.selectExpr("least(min(id), 0)").first()[0]
    missing = extend(
        duplicates.find_missing_ticks(published, stored_in_range),
        id=f"{min_id}L - 1 - monotonically_increasing_id()",
        processed_at="current_timestamp()",
    )
    label = f"backfill-{generate_unique_name()}"
    table.append(missing.selectExpr(*LOADED_TICKS.names), label)
    return table.read([label])


def create_keyed_table(ticks: DataFrame, target: str) -> VersionedTable:
    """Create a table with one row per symbol and time, maintained by :func:`upsert_corrections`."""
    table = VersionedTable(ticks.sparkSession, target, split_by="timestamp")
    table.replace(duplicates.build_keyed_ticks(ticks))
    return table


def upsert_corrections(messages: DataFrame, table: VersionedTable) -> None:
    """Upsert each tick from its latest message, rewriting only the date partitions that change."""
    revisions = materialize(
        duplicates.get_latest_revisions(published_ticks(messages)), "revisions"
    )
    changes = duplicates.find_corrections(
        revisions, table.read(table.days_of(revisions))
    )
    table.upsert(changes, duplicates.TICK_KEY)


def redrive_dead_letters(
    store: TickStore, schemas: Mapping[int, StructType]
) -> DataFrame:
    """Decode the dead letters whose schema is now known, and store the recovered ticks.

    Returns every message ever rejected for an unknown schema, with its tick or its current reject
    reason. Redrive results are committed first and the ticks are copied from them, so if a run
    fails between the two writes, the next run completes it.
    """
    redrive_table = store.redriven
    unknown_schema = store.dead_letters.read().filter(
        "reject_reason = 'unknown_schema'"
    )
    unknown_schema = extend(unknown_schema, schema_id=SCHEMA_ID_EXPR)
    decodable = unknown_schema.filter(unknown_schema.schema_id.isin(list(schemas)))
    pending = decodable.join(redrive_table.read(), _POSITION_COLUMNS, "left_anti")
    if not pending.isEmpty():
        decoded = decode_messages(pending, schemas)
        venue_expr = "venue" if "venue" in decoded.columns else "string(NULL) AS venue"
        new_results = as_tick_rows(decoded, "schema_id", "reject_reason", venue_expr)
        redrive_table.append(new_results, f"redrive-{generate_unique_name()}")
    for label in redrive_table.labels():
        recovered = redrive_table.read([label]).filter("reject_reason IS NULL")
        store.add_ticks(recovered, label)

    rejected = unknown_schema.select(*_POSITION_COLUMNS, "schema_id", "reject_reason")
    results = redrive_table.read()
    still_unknown = rejected.join(results, _POSITION_COLUMNS, "left_anti")
    return results.unionByName(still_unknown, allowMissingColumns=True)


def get_unresolved_dead_letters(store: TickStore) -> DataFrame:
    """Return the dead letters not recovered by a redrive, each with its latest reject reason."""
    results = store.redriven.read().selectExpr(
        *_POSITION_COLUMNS, "schema_id", "reject_reason AS verdict"
    )
    dead_letters = store.dead_letters.read().join(results, _POSITION_COLUMNS, "left")
    updated = extend(
        dead_letters, reject_reason="if(schema_id IS NULL, reject_reason, verdict)"
    )
    return updated.filter("reject_reason IS NOT NULL").selectExpr(*DEAD_LETTERS.names)
