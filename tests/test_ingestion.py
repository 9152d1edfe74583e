"""Test the publisher and loader across restarts, crashes and replays. Bad payloads are synthetic."""

from datetime import date

import pytest

from tests.builders import (
    FileStreamInput,
    utc_timestamp,
    delete_last_commit,
    make_dataframe,
    make_message,
    make_payload,
    make_tick,
    values,
    write_dataset,
)
from tickloom.jobs import end_to_end
from tickloom.jobs.maintenance import compact_ticks
from tickloom.jobs.models import build_models
from tickloom.schemas import COMMITS, MESSAGES, QUOTES, SYMBOLS
from tickloom.sources.topics import ParquetTopic
from tickloom.streaming import publisher

QUOTE = {
    "symbol": "AAA",
    "quoted_at": utc_timestamp("10:00"),
    "price": 101.0,
    "volume": 1,
}
WRITES = ["ticks.append", "dead_letters.append", "positions.advance", "counters.report"]
LISTING = [{"symbol": "AAA", "prev_close": 100.0}]


@pytest.fixture
def topic(spark, tmp_path):
    return FileStreamInput(spark, tmp_path / "topic", MESSAGES)


@pytest.fixture
def checkpoint(tmp_path):
    return tmp_path / "checkpoint"


def totals(counters):
    return dict(values(counters.totals(), "outcome", "message_count"))


def test_publisher_counts_dropped_quotes_and_is_idempotent_on_replay(
    spark, tmp_path, checkpoint
):
    quotes = FileStreamInput(spark, tmp_path / "quotes", QUOTES)
    output_topic = ParquetTopic(spark, tmp_path / "out")
    quotes.add(QUOTE, QUOTE, QUOTE | {"symbol": "aaa"}, QUOTE | {"volume": None})
    symbols = make_dataframe(spark, LISTING, SYMBOLS)
    publisher.publish_quotes(
        quotes.stream(), symbols, output_topic, checkpoint
    ).awaitTermination()
    delete_last_commit(checkpoint)
    for counter_file in (checkpoint / "counters").iterdir():
        counter_file.unlink()
    publisher.publish_quotes(
        quotes.stream(), symbols, output_topic, checkpoint
    ).awaitTermination()

    expected_payload = make_payload(
        price=101.0, change=1.0, change_percent=1.0, prev_close=100.0
    )
    assert (
        values(output_topic.read(), "key", "value") == [(b"AAA", expected_payload)] * 2
    )
    counters = publisher.open_publisher_counters(spark, checkpoint)
    assert totals(counters) == {
        "published": 2,
        "unknown_symbol": 1,
        "missing_volume": 1,
    }


def test_end_to_end_pipeline_is_idempotent(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path / "data", raw_quotes=[QUOTE] * 3, symbol_lookup=LISTING
    )
    paths = (
        f"{data_dir}/raw_quotes.parquet",
        f"{data_dir}/symbol_lookup.parquet",
        tmp_path / "run",
    )
    marts = end_to_end.quotes_to_marts(spark, *paths, utc_timestamp("12:00"))
    assert values(marts.quality.read(), "record_count", "unique_timestamps") == [(3, 1)]
    end_to_end.quotes_to_marts(spark, *paths, utc_timestamp("12:00"))
    hourly_bars = end_to_end.topic_to_hourly_mart(
        spark, tmp_path / "run/topic", paths[2], utc_timestamp("12:00")
    )
    assert values(hourly_bars, "update_count") == [3]


def test_incremental_run_processes_all_ticks_and_is_noop_without_new_data(
    spark, tmp_path, topic
):
    paths = (str(tmp_path / name) for name in ("store", "history", "marts"))
    pipeline = end_to_end.IncrementalPipeline(spark, str(topic.folder), *paths)
    existing_ticks = [
        make_tick(0, "AAA", "10:00", 1),
        make_tick(2**63 - 1, "AAA", "01-09 10:00", 1),
    ]
    history = compact_ticks(make_dataframe(spark, existing_ticks), pipeline.history)
    marts = build_models(
        spark, pipeline.history, pipeline.marts, utc_timestamp("11:00")
    )
    unchanged_partition = marts.hourly.live_folders()[0]

    topic.add(make_message(0, make_payload(time="10:30")))
    pipeline.load(processed_at=utc_timestamp("01-01 00:00"))
    assert values(
        pipeline.refresh(utc_timestamp("12:00")).hourly.read(), "update_count"
    ) == [1, 1]
    pipeline.run(utc_timestamp("12:00"))
    assert values(marts.hourly.read(), "update_count") == [1, 2]
    assert values(marts.quality.read(), "record_count") == [1, 2]
    assert len(set(values(history.read(), "id"))) == 3
    assert marts.hourly.live_folders()[0] == unchanged_partition

    tables = (history, marts.hourly, marts.quality_spans, marts.quality)
    versions = [table.version() for table in tables]
    pipeline.run(utc_timestamp("12:00"))
    assert [table.version() for table in tables] == versions
