"""Test the compaction and repair jobs. Invalid payloads are synthetic."""

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    NAN,
    utc_timestamp,
    make_dataframe,
    make_message,
    make_payload,
    staged,
    make_tick,
    values,
)
from tickloom.jobs import maintenance
from tickloom.operators.messages import decode_messages
from tickloom.operators.sketches import unique_tick_estimates
from tickloom.schemas import LOADED_TICKS, MESSAGES
from tickloom.sources.tables import AppendTable

WIRE_DEFAULTS = {"volume": 1, "change": 0.0, "change_percent": 0.0}


def test_incremental_compaction_rewrites_only_affected_partitions(spark, tmp_path):
    batches = AppendTable(spark, tmp_path / "ticks", LOADED_TICKS)
    target = tmp_path / "compacted"
    assert maintenance.compact_new_batches(batches, target).read().count() == 0
    batches.append(
        make_dataframe(
            spark, [make_tick(1, "B", "01-09 10:00", 1), make_tick(2, "B", "10:00", 1)]
        ),
        "one",
    )
    original_folders = maintenance.compact_new_batches(batches, target).live_folders()
    batches.append(make_dataframe(spark, [make_tick(3, "A", "11:00", 1)]), "two")
    for _ in range(2):
        table = maintenance.compact_new_batches(batches, target)
        assert values(table.read(), "id") == [1, 2, 3]
    assert table.live_folders()[0] == original_folders[0]
    assert pq.read_table(target / table.live_folders()[1])["id"].to_pylist() == [3, 2]


def test_backfill_appends_missing_ticks_once_with_unique_ids(spark, tmp_path):
    table = AppendTable(spark, tmp_path, LOADED_TICKS)
    table.append(
        make_dataframe(
            spark, [make_tick(-1, "AAA", "10:00", None), make_tick(0, None, "10:01", 1)]
        ),
        "old",
    )
    messages = [
        make_message(0, make_payload(time="10:00")),
        make_message(1, make_payload(time="10:01", price=2.0), sent="10:05"),
        make_message(2, make_payload(time="10:01", price=3.0), sent="10:02"),
    ]
    appended = maintenance.backfill_ticks(
        make_dataframe(spark, messages, MESSAGES), table
    )
    assert values(appended, "offset", "price", "processed_at IS NOT NULL") == [
        (2, 3.0, True)
    ]
    assert (
        maintenance.backfill_ticks(
            make_dataframe(spark, messages, MESSAGES), table
        ).count()
        == 0
    )
    assert len(set(values(table.read(), "id"))) == table.read().count() == 3


def test_upsert_corrections_rewrites_only_changed_partitions(spark, tmp_path):
    stored_ticks = [
        make_tick(1, "AAA", "01-09 10:00", NAN, **WIRE_DEFAULTS),
        make_tick(2, "AAA", "10:00", 100, **WIRE_DEFAULTS),
    ]
    corrections = [
        make_payload(time="01-09 10:00", price=NAN, change=-0.0),
        make_payload(price=101.0),
    ]
    corrections.append(make_payload(time="01-11 10:00"))
    messages = make_dataframe(
        spark,
        [make_message(n, payload) for n, payload in enumerate(corrections)],
        MESSAGES,
    )
    table = maintenance.create_keyed_table(
        make_dataframe(spark, stored_ticks), tmp_path
    )
    original_folders = table.live_folders()

    maintenance.upsert_corrections(messages, table)
    merged_folders = table.live_folders()
    assert set(original_folders) & set(merged_folders) == {original_folders[0]}
    maintenance.upsert_corrections(messages, table)
    assert table.live_folders() == merged_folders
    actions = [action for _, action in values(table.read(), "timestamp", "action")]
    assert actions == ["kept", "updated", "inserted"]


def test_sketches_of_earlier_days_are_reused(spark, tmp_path):
    first_day = [
        make_tick(1, "A", "10:00", 1, "10:00"),
        make_tick(2, "A", "10:00", 1, "10:01"),
    ]
    next_day = [
        make_tick(3, "A", "10:00", 1, "01-11 10:00"),
        make_tick(4, "B", "10:00", 1, "01-11 10:00"),
    ]
    maintenance.store_tick_sketches(staged(spark, first_day), tmp_path)
    table = maintenance.store_tick_sketches(staged(spark, next_day), tmp_path)
    estimates = unique_tick_estimates(table.read())
    assert [row[1:] for row in values(estimates, *estimates.columns)] == [
        (2, 1, 1),
        (2, 2, 2),
    ]
