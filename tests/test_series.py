"""Check that sliced windows match standard window functions and keep slice sizes bounded."""

import statistics
from datetime import timedelta
from decimal import Decimal
from itertools import groupby
from operator import itemgetter
from random import Random

import pytest

from tests.builders import utc_timestamp, staged, make_tick, values
from tests.compare import assert_same_rows
from tickloom.functions.columns import extend
from tickloom.operators import intraday, move_events, trends, validation
from tickloom.operators.bars import hourly_closes
from tickloom.operators.series import PRECEDING_FRAME, Series

ROW_COUNT = 6000
SKEWS = {
    "even": ("id % 100", "id * 60"),
    "busy symbol": ("if(id % 3 = 0, 0, id % 100)", "id * 60"),
    "crowded instant": ("if(id % 3 = 0, 0, id % 100)", "if(id % 3 = 0, 5000, id * 60)"),
}


def make_skewed_ticks(spark, skew):
    symbol_expr, seconds_expr = SKEWS[skew]
    return extend(
        spark.range(ROW_COUNT),
        symbol=f"string({symbol_expr})",
        recorded_at=f"timestamp_seconds({seconds_expr} - 90000)",
        price="pmod(hash(id), 1000)",
    )


def history(prices, interval=timedelta(seconds=1)):
    return [
        make_tick(n, "AAA", utc_timestamp("00:00") + n * interval, price)
        for n, price in enumerate(prices)
    ]


@pytest.mark.parametrize("skew", SKEWS)
def test_slice_size_is_bounded_under_skew(spark, skew):
    series = Series.over_time(make_skewed_ticks(spark, skew))
    assert series.is_sliced == (skew != "even")
    assert (
        max(values(series.rows.groupBy(*series.slice_keys).count(), "count"))
        <= ROW_COUNT / 8
    )


@pytest.mark.parametrize("skew", SKEWS)
def test_results_match_standard_window_functions(spark, skew):
    ticks = make_skewed_ticks(spark, skew)
    window_spec = "PARTITION BY symbol ORDER BY recorded_at, id"
    series = (
        Series.over_time(ticks)
        .with_previous(previous="price")
        .with_running(total=("sum", "price"), low=("min", "price"))
        .with_running(PRECEDING_FRAME, high=("max", "price"))
        .with_totals(size=("sum", "1"))
    )
    expected = extend(
        ticks,
        previous=f"lag(price) OVER ({window_spec})",
        total=f"sum(price) OVER ({window_spec})",
        low=f"min(price) OVER ({window_spec})",
        high=f"max(price) OVER ({window_spec} {PRECEDING_FRAME})",
        size="count(*) OVER (PARTITION BY symbol)",
    )
    assert_same_rows(series.rows.select(expected.columns), expected)


def test_medians_are_exact_for_skewed_symbol_day(spark):
    rng = Random(2)
    prices = [Decimal(round(rng.gauss(1e6, 300))).scaleb(-4) for _ in range(3000)] + [
        1,
        200,
    ]
    median = statistics.median(prices)
    median_deviation = statistics.median(abs(price - median) for price in prices)
    sparse_ticks = [
        make_tick(-n, "BBB", "10:00", price)
        for n, price in enumerate([1, 2, 3, 4, 50], start=1)
    ]
    outliers = validation.bad_prints(
        staged(spark, history(map(float, prices)) + sparse_ticks)
    )
    assert values(outliers, "price", "median_price", "median_deviation") == [
        (1, float(median), float(median_deviation)),
        (50, 3, 1),
        (200, float(median), float(median_deviation)),
    ]


def test_move_events_over_long_slices_match_sequential_scan(spark):
    rng, scaled_prices = Random(3), [1_000_000]
    for step in range(30_000):
        is_low_volatility = step // 5000 % 2
        scaled_prices.append(
            scaled_prices[-1] + rng.randint(-1, 1) * (1 if is_low_volatility else 2500)
        )
    expected, anchor_price = [], 0
    for tick_id, price in enumerate(scaled_prices):
        if abs(price - anchor_price) * 100 >= anchor_price:
            expected.append(
                (
                    tick_id,
                    len(expected) + 1,
                    tick_id - expected[-1][0] - 1 if expected else 0,
                )
            )
            anchor_price = price
    events = move_events.price_move_events(
        staged(spark, history(p / 10_000 for p in scaled_prices))
    )
    assert values(events, "id", "event_number", "ticks_skipped") == expected


def test_exponential_smoothing_is_accurate_over_many_half_lives(spark):
    rng = Random(4)
    prices = [rng.randint(1, 1000) for _ in range(3000)]
    expected = prices[:1]
    for price in prices[1:]:
        expected.append((expected[-1] + price) / 2)
    smoothed = intraday.smoothed_tick_prices(
        staged(spark, history(prices)), timedelta(seconds=1)
    )
    assert [v for _, v in values(smoothed, "id", "smoothed_price")] == pytest.approx(
        expected, 1e-11
    )


def test_ema_and_rsi_match_recursive_formulas_over_a_year_of_bars(spark):
    rng = Random(5)
    closes = [rng.randint(90, 110) for _ in range(9000)]
    moves = [current - previous for previous, current in zip(closes, closes[1:])]
    expected_ema = closes[:1]
    for close in closes[1:]:
        expected_ema.append(expected_ema[-1] + (close - expected_ema[-1]) * 2 / 27)
    avg_gain, avg_abs_move = (
        statistics.mean(map(func, moves[:14])) for func in (lambda m: max(m, 0), abs)
    )
    expected_rsi = [100 * avg_gain / avg_abs_move]
    for move in moves[14:]:
        avg_gain = (13 * avg_gain + max(move, 0)) / 14
        avg_abs_move = (13 * avg_abs_move + abs(move)) / 14
        expected_rsi.append(100 * avg_gain / avg_abs_move)

    bars = hourly_closes(staged(spark, history(closes, timedelta(hours=1))))
    _, ema, rsi = zip(*values(trends.hourly_momentum(bars), "hour", "ema_26", "rsi_14"))
    assert list(ema) == pytest.approx(expected_ema, 1e-11)
    assert rsi[:14] == (None,) * 14
    assert list(rsi[14:]) == pytest.approx(expected_rsi, 1e-11)


def test_drawdowns_are_compared_exactly(spark):
    tie_result = intraday.max_drawdown(staged(spark, history([0.3, 0.1, 0.9, 0.3])))
    assert values(tie_result, "trough_at") == [utc_timestamp("00:00:01")]
    # The second drawdown is larger by one part in 10**28, which double precision cannot resolve.
    near_tie_ticks = history(
        [1e10, 9999999999.9999, 19999999999.9999, 19999999999.9997]
    )
    near_tie_result = intraday.max_drawdown(staged(spark, near_tie_ticks))
    assert values(near_tie_result, "trough_at") == [utc_timestamp("00:00:03")]


def test_frozen_price_runs_match_sequential_scan_at_any_alignment(spark):
    rng = Random(6)
    timestamp = utc_timestamp("00:00")
    price = 1
    ticks = []
    for tick_id in range(20_000):
        timestamp += timedelta(seconds=rng.choice([0, 1, 10, 50, 149, 150, 151, 300]))
        price = rng.choice([1, 2]) if rng.random() < 0.5 else price
        ticks.append(make_tick(tick_id, "AAA", timestamp, price))
    runs = [list(run) for _, run in groupby(ticks, key=itemgetter("price"))]
    expected = [
        (run[0]["id"], len(run))
        for run in runs
        if len(run) >= 3
        and run[-1]["timestamp"] - run[0]["timestamp"] > timedelta(minutes=5)
    ]
    frozen_runs = validation.frozen_prices(staged(spark, ticks))
    assert values(frozen_runs, "first_id", "tick_count") == expected


def test_frozen_price_run_is_merged_across_slices(spark):
    ticks = history([1] * 3000, timedelta(minutes=1))
    assert values(validation.frozen_prices(staged(spark, ticks)), "tick_count") == [
        3000
    ]


def test_trailing_stats_handle_fewer_ticks_than_tasks(spark):
    assert values(
        intraday.trailing_tick_stats(staged(spark, history([1]))), "window_ticks"
    ) == [1]
