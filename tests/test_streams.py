"""Tests for streaming output between micro-batches. Each step restarts the job and replays a batch."""

from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    FileStreamInput,
    utc_timestamp,
    delete_last_commit,
    make_message,
    make_payload,
    make_tick,
    values,
)
from tickloom.jobs.models import Marts
from tickloom.operators.staging import stage_ticks
from tickloom.schemas import MESSAGES, QUOTES, SYMBOLS, TICKS
from tickloom.sources.tables import VersionedTable
from tickloom.streaming import bars, monitors
from tickloom.streaming.dedupe import append_first_copies, open_dedupe_state
from tickloom.streaming.delivery import DeliveryReconciler


class CrashReplayHarness:
    """Runs a job one micro-batch at a time, simulating a crash before each checkpoint commit."""

    def __init__(self, spark, base_dir, job, schema=TICKS):
        self.job = job
        self.inbox = FileStreamInput(spark, base_dir / "inbox", schema)
        self.target = str(base_dir / "table")
        self.checkpoint = base_dir / "checkpoint"
        self.table = VersionedTable(spark, self.target)

    def feed(self, *rows):
        self.inbox.add(*rows)
        stream = self.inbox.stream()
        if self.inbox.schema == TICKS:
            stream = stage_ticks(stream)
        self.query = self.job(stream, self.target, self.checkpoint)
        self.query.awaitTermination()
        delete_last_commit(self.checkpoint)

    def shows(self, *columns):
        return values(self.table.read(), *columns)


def test_bar_is_emitted_once_when_hourly_window_closes(spark, tmp_path, capsys):
    harness = CrashReplayHarness(spark, tmp_path, bars.append_closed_bars)

    def read_emitted_bars():
        return values(
            spark.read.parquet(harness.target), "hour", "hour_open", "update_count"
        )

    harness.feed(make_tick(1, "A", "10:30", 1), make_tick(2, "B", "11:09:59.999", 2))
    assert read_emitted_bars() == []
    harness.feed(make_tick(3, "A", "10:10", 3), make_tick(4, "B", "11:10", 4))
    assert read_emitted_bars() == [(utc_timestamp("10:00"), 3, 2)]
    harness.feed(make_tick(5, "A", "10:05", 5), make_tick(6, "B", "12:10", 6))
    assert read_emitted_bars() == [
        (utc_timestamp("10:00"), 3, 2),
        (utc_timestamp("11:00"), 2, 2),
    ]
    assert harness.query.lastProgress.stateOperators[0].numRowsTotal == 1
    harness.query.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Sort" not in plan


def corrupt_day_partition(base_dir, day):
    """Corrupt the files in a date partition so that any read of them fails."""
    files = list(base_dir.rglob(f"trade_date={day}/*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"made-up damage")


@pytest.mark.parametrize("job", ["dedupe", "sessions", "quality", "delivery"])
def test_batch_prunes_partitions_between_tick_dates(spark, tmp_path, job):
    def start_quality_job(staged_df, target, checkpoint):
        return monitors.start_quality_monitor(
            staged_df, Marts(spark, target), checkpoint, as_of=utc_timestamp("12:00")
        )

    def start_delivery_job(_, target, checkpoint):
        return DeliveryReconciler(spark, target).watch(
            topic.stream(), harness.inbox.stream(), checkpoint
        )

    jobs = {"dedupe": append_first_copies, "sessions": monitors.track_sessions}
    harness = CrashReplayHarness(
        spark,
        tmp_path,
        (jobs | {"quality": start_quality_job, "delivery": start_delivery_job})[job],
    )
    topic = FileStreamInput(spark, tmp_path / "topic", MESSAGES)
    harness.feed(make_tick(1, "A", "01-07 10:00", 1, "01-07 10:00"))
    harness.feed(make_tick(2, "A", "10:00", 1, "10:00"))
    corrupt_day_partition(
        harness.checkpoint if job == "quality" else tmp_path, "2024-01-07"
    )
    topic.add(make_message(0, make_payload("A")))
    harness.feed(
        make_tick(3, "A", "1970-01-01 00:00", 1, "01-05 10:00"),
        make_tick(4, "A", "10:01", 1, "10:01"),
    )


def test_hourly_bars_merge_late_ticks_without_rewriting_other_partitions(
    spark, tmp_path
):
    harness = CrashReplayHarness(spark, tmp_path, bars.upsert_hourly_bars)
    harness.feed(make_tick(2, "A", "01-01 10:30", 1), make_tick(3, "A", "10:30", 2))
    today_partition = harness.table.live_folders()[1]
    harness.feed(make_tick(1, "A", "01-01 10:30", 3))
    assert harness.shows("hour_open", "hour_close", "update_count") == [
        (2, 2, 1),
        (3, 1, 2),
    ]
    assert today_partition in harness.table.live_folders()


def test_sink_table_rejects_different_checkpoint(spark, tmp_path):
    harness = CrashReplayHarness(spark, tmp_path, bars.upsert_hourly_bars)
    harness.feed(make_tick(1, "A", "10:30", 1))
    harness.checkpoint = tmp_path / "another"
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        harness.feed()


def test_each_tick_counts_in_four_sliding_windows(spark, tmp_path):
    harness = CrashReplayHarness(spark, tmp_path, bars.upsert_sliding_stats)
    harness.feed(make_tick(1, "A", "10:15", 1))
    harness.feed(make_tick(2, "A", "10:14:59.999", 2))
    means = [mean for _, mean in harness.shows("window_start", "mean_price")]
    assert means == [2, 1.5, 1.5, 1.5, 1]


def test_older_tick_does_not_overwrite_latest_price(spark, tmp_path):
    harness = CrashReplayHarness(spark, tmp_path, bars.upsert_latest_prices, MESSAGES)
    harness.feed(
        make_message(0, make_payload("A", "10:01", 1.0)),
        make_message(1, make_payload("B", "10:01", 2.0)),
    )
    harness.feed(
        make_message(2, make_payload("A", "10:00", 3.0)),
        make_message(3, make_payload("A", "10:02", -1.0)),
    )
    assert harness.shows("symbol", "price", "tick_count") == [("A", 1, 2), ("B", 2, 1)]


def test_deduplication_keeps_first_valid_record(spark, tmp_path):
    harness = CrashReplayHarness(spark, tmp_path, append_first_copies)
    harness.feed(
        make_tick(5, "A", "1999-01-01 00:00", 1, volume=10),
        make_tick(6, "B", "10:00", -1),
    )
    harness.feed(
        make_tick(7, "B", "10:00", 2), make_tick(8, "B", "10:00", 3, volume=30)
    )
    harness.feed(
        make_tick(1, "A", "1999-01-01 00:00", 4),
        make_tick(2, "a", "1999-01-01 00:00", 5),
    )
    deduplicated_df = open_dedupe_state(spark, harness.target).read()
    assert values(deduplicated_df, "id", "price", "volume") == [
        (2, 5, None),
        (5, 1, 10),
        (7, 2, None),
    ]


def test_late_tick_merges_two_sessions_across_midnight(spark, tmp_path):
    harness = CrashReplayHarness(spark, tmp_path, monitors.track_sessions)
    harness.feed(make_tick(1, "A", "01-09 23:57", 1), make_tick(2, "A", "00:07", 1))
    assert harness.shows("tick_count") == [1, 1]
    harness.feed(make_tick(3, "A", "00:02", 1))
    merged_session = (utc_timestamp("01-09 23:57"), utc_timestamp("00:07"), 3)
    assert harness.shows("session_start", "session_end", "tick_count") == [
        merged_session
    ]


def test_late_tick_extends_start_of_multi_day_session(spark, tmp_path):
    harness = CrashReplayHarness(
        spark, tmp_path, partial(monitors.track_sessions, max_gap=timedelta(hours=13))
    )
    harness.feed(
        *(
            make_tick(n, "A", utc_timestamp("01-05 00:00") + timedelta(hours=12 * n), 1)
            for n in range(8)
        )
    )
    harness.feed(make_tick(9, "A", "01-04 11:00", 1))
    assert harness.shows("session_start", "tick_count") == [
        (utc_timestamp("01-04 11:00"), 9)
    ]


def test_late_tick_closes_gap_in_streaming_quality_report(spark, tmp_path):
    marts = Marts(spark, tmp_path / "marts")

    def start_quality_job(staged_df, _, checkpoint):
        return monitors.start_quality_monitor(
            staged_df, marts, checkpoint, as_of=utc_timestamp("12:00")
        )

    def read_today_report():
        report_df = marts.quality.read().filter("day(date) = 10")
        return values(
            report_df,
            "symbol",
            "record_count",
            "unique_timestamps",
            "continuity_status",
        )

    harness = CrashReplayHarness(spark, tmp_path, start_quality_job)
    harness.feed(
        make_tick(1, "A", "01-09 23:54", 1),
        make_tick(2, "A", "00:02", 1),
        make_tick(3, "B", "00:02", 1),
    )
    assert read_today_report() == [
        ("A", 1, 1, "GAP_DETECTED"),
        ("B", 1, 1, "CONTINUOUS"),
    ]
    harness.feed(make_tick(4, "A", "01-09 23:58", 1), make_tick(5, "A", "00:02", 1))
    assert read_today_report() == [("A", 2, 1, "CONTINUOUS"), ("B", 1, 1, "CONTINUOUS")]


def test_reconciler_matches_in_either_order_and_finalizes_pending_messages(
    spark, tmp_path
):
    topic = FileStreamInput(spark, tmp_path / "topic", MESSAGES)
    table = FileStreamInput(spark, tmp_path / "ticks", TICKS)
    reconciler = DeliveryReconciler(spark, tmp_path / "check")
    checkpoint = tmp_path / "checkpoint"

    def reconcile_and_get_undelivered():
        reconciler.watch(topic.stream(), table.stream(), checkpoint).awaitTermination()
        delete_last_commit(checkpoint)
        return values(reconciler.undelivered(), "symbol")

    topic.add(
        *(
            make_message(n, make_payload(symbol), sent="10:00:30")
            for n, symbol in enumerate("AB")
        )
    )
    assert reconcile_and_get_undelivered() == []
    table.add(
        make_tick(1, "A", "10:00", None, stored="10:01:30"),
        make_tick(2, "B", "10:00", None, stored="10:01:30.000001"),
        make_tick(3, "C", "10:00", None, stored="10:01"),
    )
    assert reconcile_and_get_undelivered() == ["B"]
    topic.add(
        make_message(2, make_payload("C"), sent="10:01"),
        make_message(3, make_payload("D"), sent="10:01"),
    )
    assert reconcile_and_get_undelivered() == ["B"]
    reconciler.settle()
    assert values(reconciler.undelivered(), "symbol") == ["B", "D"]
