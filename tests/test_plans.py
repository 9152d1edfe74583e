"""Check that physical plans have the pushdown, pruning and shuffle behavior needed at scale."""

import re

import pytest

from tests.builders import utc_timestamp, make_dataframe, make_tick
from tickloom.jobs.maintenance import compact_ticks
from tickloom.operators import bars, timeliness
from tickloom.operators.messages import published_ticks
from tickloom.operators.offsets import filter_unread_messages
from tickloom.plans.catalog import QUERIES
from tickloom.plans.dataset import AS_OF, Dataset


@pytest.fixture
def data(spark, sample_data):
    return Dataset(spark, sample_data / "sf0.01")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def lines_starting_with(plan, prefix):
    return [line for line in plan.splitlines() if line.startswith(prefix)]


@pytest.mark.parametrize("mart", [bars.hourly_prices])
def test_marts_push_down_lookback_filter_and_avoid_python_udfs(data, plan_of, mart):
    plan = plan_of(mart(data.staged(), AS_OF))
    (filters,), (columns,) = lines_starting_with(
        plan, "PushedFilters"
    ), lines_starting_with(plan, "ReadSchema")
    assert "GreaterThanOrEqual(timestamp" in filters and "GreaterThan(price" in filters
    assert "prev_close" not in columns and "processed_at" not in columns
    assert "Python" not in plan and "md5" not in plan and "Join" not in plan


def test_partition_pruning_applies_to_date_partitioned_input(spark, tmp_path, plan_of):
    ticks = make_dataframe(spark, [make_tick(1, "A", "10:00", 1)]).selectExpr(
        "*", "date(timestamp) trade_date"
    )
    ticks.write.parquet(
        str(tmp_path / "stock_prices.parquet"), partitionBy="trade_date"
    )
    plan = plan_of(Dataset(spark, tmp_path).bars(utc_timestamp("12:00")))
    assert ">= 2024-01-03" in lines_starting_with(plan, "PartitionFilters")[0]


def test_starting_offsets_are_pushed_down_to_scan(data, plan_of):
    plan = plan_of(
        published_ticks(
            filter_unread_messages(data.read("tick_messages"), {0: 8, 3: 21})
        )
    )
    assert (
        "GreaterThan(offset,20)" in lines_starting_with(plan, "PushedFilters")[0]
        and "Join" not in plan
    )


@pytest.mark.parametrize("name", ["tick_gaps", "price_spikes", "smoothed_tick_prices"])
def test_sliced_plan_scans_ticks_at_most_twice(spark, data, plan_of, name):
    plan = plan_of(QUERIES[name](spark, data.folder))
    assert "slice#" in plan and len(lines_starting_with(plan, "Location")) <= 2


def test_messages_are_decoded_once_and_without_a_shuffle(data, plan_of):
    plan = plan_of(published_ticks(data.read("tick_messages")).filter("price > 0"))
    assert plan.count(") ArrowEvalPython") == 1
    assert "Exchange" not in plan


def test_sliced_window_shuffles_ticks_once(data, plan_of):
    plan = plan_of(timeliness.tick_gaps(data.staged()))
    shuffles = [node for node in plan.split("\n\n") if ") Exchange" in node]
    (tick_shuffle,) = [node for node in shuffles if re.search(r"\bid#", node)]
    assert "slice#" in lines_starting_with(tick_shuffle, "Arguments")[0]
