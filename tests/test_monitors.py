"""Test offset monitors, topic audits and top movers on manually calculated boundary cases."""

from decimal import Decimal

import pytest

from tests.builders import (
    utc_timestamp,
    make_dataframe,
    make_message,
    make_payload,
    staged,
    make_tick,
    values,
)
from tickloom.operators import offsets
from tickloom.operators.bars import hourly_bars
from tickloom.operators.messages import decode_messages
from tickloom.operators.publishing import audit_key_routing, schema_usage
from tickloom.operators.trends import market_breadth, top_movers
from tickloom.schemas import COMMITS, MESSAGES


@pytest.fixture
def topic(spark):
    """Partition 0 has a gap and crosses a 1024-offset block boundary; partition 1 starts at 11:00."""
    send_times = {1022: "10:20", 1023: "10:30", 1024: "10:10", 1030: "11:00"}
    rows = [
        make_message(offset, b"x", sent=sent_at)
        for offset, sent_at in send_times.items()
    ]
    return make_dataframe(
        spark, [*rows, make_message(7, None, partition=1, sent="11:00")], MESSAGES
    )


def commits(spark, *rows):
    columns = COMMITS.names
    return make_dataframe(
        spark,
        [dict(zip(columns, (*row[:3], utc_timestamp(row[3])))) for row in rows],
        COMMITS,
    )


def test_consumer_lag_reports_offset_lag_and_pending_message_count(spark, topic):
    commits_df = commits(
        spark,
        *[("a", 0, 1031, "10:00"), ("a", 0, 1023, "10:01"), ("a", 0, 1024, "10:01")],
        *[("b", 0, 5, "10:00"), ("b", 1, 99, "10:00"), ("b", 2, 0, "10:00")],
    )
    lag = offsets.consumer_lag(topic, commits_df)
    assert values(lag, *lag.columns) == [
        ("a", 0, 1024, 1031, 7, 2, utc_timestamp("10:10"), False),
        ("a", 1, None, 8, 1, 1, utc_timestamp("11:00"), False),
        ("b", 0, 5, 1031, 1026, 4, utc_timestamp("10:10"), True),
        ("b", 1, 99, 8, 0, 0, None, False),
    ]


def test_lag_history_counts_only_events_strictly_before_check_time(spark, topic):
    commits_df = commits(spark, ("a", 0, 1023, "10:59:59.999"), ("a", 0, 1031, "11:00"))
    history = offsets.consumer_lag_history(topic, commits_df)
    assert values(history, *history.columns) == [
        ("a", utc_timestamp("11:00"), 2, 2, 1),
        ("a", utc_timestamp("12:00"), 1, 1, 1),
    ]


def test_monitors_handle_max_offset_without_overflow_errors(spark):
    max_offset = 2**63 - 1
    topic = make_dataframe(
        spark,
        [make_message(offset, b"x", sent="10:00") for offset in (0, max_offset)],
        MESSAGES,
    )
    commits_df = commits(spark, ("a", 0, max_offset, "10:00"), ("b", 0, 0, "10:00"))
    lag = offsets.consumer_lag(topic, commits_df)
    assert values(lag, "consumer_group", "end_offset", "lag", "pending_messages") == [
        ("a", None, 1, 1),
        ("b", None, None, 2),
    ]
    history = offsets.consumer_lag_history(topic, commits_df)
    assert values(history, "consumer_group", "total_lag", "lagging_partitions") == [
        ("a", 1, 1),
        ("b", None, 1),
    ]
    profile = offsets.partition_profile(topic)
    assert values(profile, "missing_offsets", "offset_gaps") == [(max_offset - 1, 1)]


def test_rewind_replay_range_includes_new_offset_and_excludes_previous_offset(
    spark, topic
):
    rows = [
        ("a", 0, 1030, "10:00"),
        ("a", 0, 1025, "10:00"),
        ("a", 0, 1023, "10:01"),
    ] * 2
    rows += [("a", 0, 1023, "10:02"), ("b", 0, 9, "10:00"), ("b", 0, 8, "10:01")]
    rewinds = offsets.commit_rewinds(commits(spark, *rows), topic)
    assert values(rewinds, *rewinds.columns) == [
        ("a", 0, utc_timestamp("10:01"), 1030, 1023, 2),
        ("b", 0, utc_timestamp("10:01"), 9, 8, 0),
    ]


def test_partition_profile_counts_gaps_and_missing_offsets_separately(topic):
    profile = offsets.partition_profile(topic)
    assert values(
        profile, "partition", "missing_offsets", "offset_gaps", "value_bytes"
    ) == [
        (0, 5, 1, 4),
        (1, 0, 0, 0),
    ]


def test_audits_report_key_mismatches_misrouted_messages_and_schema_usage(spark):
    key_partitions = [(b"AAA", 2), (b"AAA", 2), (b"aaa", 1), (None, 1), (b"AAA", 3)]
    rows = [
        make_message(n, make_payload(), partition, key=key)
        for n, (key, partition) in enumerate(key_partitions)
    ]
    # Add two synthetic invalid messages: a truncated payload and a schema ID unknown to the loader.
    rows += [
        make_message(8, make_payload()[:9], 2),
        make_message(9, make_payload(schema_id=2), 2),
    ]
    decoded = decode_messages(make_dataframe(spark, rows, MESSAGES))
    assert audit_key_routing(decoded).collect() == [("AAA", 5, 2, 3, 1, 3)]
    usage = values(
        schema_usage(decoded), "schema_id", "message_count", "readable_messages"
    )
    assert usage == [(1, 6, 5), (2, 1, 0)]


def test_top_movers_breaks_ties_by_symbol_and_excludes_unchanged_symbols(spark):
    closes = {"b": 102, "B": 102, "C": 101, "D": 100, "E": 99.5}
    ticks = [make_tick(n, symbol, "10:00", 100) for n, symbol in enumerate(closes)]
    ticks += [
        make_tick(9 + n, symbol, "10:59:59.999", closes[symbol])
        for n, symbol in enumerate(closes)
    ]
    bars = hourly_bars(staged(spark, ticks))
    assert values(
        top_movers(bars, places=2), "side", "place", "symbol", "hour_change_percent"
    ) == [
        ("gainer", 1, "B", 2),
        ("gainer", 2, "b", 2),
        ("loser", 1, "E", Decimal("-0.5")),
    ]
    assert tuple(market_breadth(bars).first())[1:] == (3, 1, 1, 1.0, 2)
