"""Test rounding, exact ratios, time buckets and status labels."""

import math
import struct
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import INFINITY, NAN, utc_timestamp
from tickloom.functions import clock, numeric
from tickloom.functions.status import Thresholds
from tickloom.functions.ticks import price_id


def evaluate(spark, expression, **columns):
    return (
        spark.createDataFrame(pa.table(columns))
        .selectExpr(expression)
        .toArrow()[0]
        .to_pylist()
    )


def price_by_hand(value):
    if value is None or not abs(value) < 1e15:
        return None
    price = Decimal(f"{value:.15g}").quantize(Decimal("0.0001"), ROUND_HALF_UP)
    return price if abs(price) < 10**14 else None


def near_ties():
    """Yield doubles of each magnitude at or within a few ULPs of a tie in either rounding step."""
    rng = Random(0)
    for digits in range(19):
        for _ in range(60):
            tie = Decimal(10 * rng.randrange(10**digits) + 5).scaleb(-5)
            half_unit = Decimal(5).scaleb(tie.adjusted() - 15)
            for boundary in (tie, tie - half_unit, Decimal(f"{tie:.15g}") + half_unit):
                for ulp_offset in range(-2, 3):
                    yield rng.choice([-1, 1]) * (
                        float(boundary) + ulp_offset * math.ulp(boundary)
                    )


def test_to_price_rounds_known_values_and_nulls_invalid_ones(spark):
    cases = {
        0.00015: "0.0002",
        -0.00005: "-0.0001",
        1.0000499999999999: "1.0001",
        0.00004: "0",
    }
    prices = evaluate(spark, numeric.to_price("x"), x=list(cases))
    assert prices == list(map(Decimal, cases.values()))
    invalid_values = [None, NAN, INFINITY, -INFINITY, 1e20, 99999999999999.96]
    assert evaluate(spark, numeric.to_price("x"), x=invalid_values) == [None] * len(
        invalid_values
    )


def test_to_price_rounds_near_ties_from_exact_binary_value(spark):
    doubles = list(near_ties())
    assert evaluate(spark, numeric.to_price("x"), x=doubles) == list(
        map(price_by_hand, doubles)
    )


@settings(max_examples=20, deadline=None, database=None)
@given(st.lists(st.floats() | st.floats(-1e6, 1e6), min_size=50, max_size=200))
def test_to_price_matches_reference_for_arbitrary_doubles(spark, doubles):
    assert evaluate(spark, numeric.to_price("x"), x=doubles) == list(
        map(price_by_hand, doubles)
    )


def test_to_wire_precision_returns_nearest_double_without_negative_zero(spark):
    doubles = [*near_ties(), -0.0, -0.00001, -0.0000499999, INFINITY, 1e13 + 0.00195]
    expected = [float(price_by_hand(x)) + 0.0 if abs(x) < 1e13 else x for x in doubles]
    actual = evaluate(spark, numeric.to_wire_precision("x"), x=doubles)
    assert [struct.pack("d", x) for x in actual] == [
        struct.pack("d", x) for x in expected
    ]


def test_ratios_are_rounded_only_once(spark):
    cases = [
        (10_000, 20_001),
        (10**17, 2 * 10**17 + 1),
        (1, 2),
        (-1, 2),
        (-3, 7),
        (10**21, 10**4),
    ]
    numerators = pa.array(
        [Decimal(numerator).scaleb(-4) for numerator, _ in cases], pa.decimal128(30, 4)
    )
    ratio_expr = numeric.exact_ratio("top", "bottom")
    actual = evaluate(
        spark,
        ratio_expr,
        top=numerators,
        bottom=[denominator for _, denominator in cases],
    )
    exact_ratios = [
        Fraction(numerator, denominator) for numerator, denominator in cases
    ]
    unscaled_values = [
        int(ratio + Fraction(1 if ratio > 0 else -1, 2)) for ratio in exact_ratios
    ]
    assert actual == [Decimal(unscaled).scaleb(-4) for unscaled in unscaled_values]


def test_ratios_are_null_when_undefined_or_too_large(spark):
    ratio_expr = numeric.exact_ratio("top", "bottom")
    assert (
        evaluate(spark, ratio_expr, top=[1, 10**14, None], bottom=[0, 1, 1])
        == [None] * 3
    )


def test_time_buckets_round_down_including_before_epoch(spark):
    timestamps = [
        utc_timestamp("1969-12-31 23:59:59.999999"),
        utc_timestamp("1970-01-01 00:00"),
        utc_timestamp("10:59:59.999"),
    ]
    expected_hours = [
        utc_timestamp("1969-12-31 23:00"),
        utc_timestamp("1970-01-01 00:00"),
        utc_timestamp("10:00"),
    ]
    assert (
        evaluate(spark, clock.bucket_start("t", clock.HOUR), t=timestamps)
        == expected_hours
    )
    expected_dates = [date(1969, 12, 31), date(1970, 1, 1), date(2024, 1, 10)]
    assert evaluate(spark, clock.utc_date("t"), t=timestamps) == expected_dates


@pytest.mark.parametrize(
    ("max_ranges", "passed"), [(3, [0, 1, 3, 9]), (2, [0, 1, 2, 3, 9])]
)
def test_bucket_range_filter_merges_closest_ranges_first(spark, max_ranges, passed):
    timestamps = [clock.EPOCH + hour * clock.HOUR for hour in range(11)]
    condition = clock.bucket_range_filter("t", [9, 0, 1, 3], clock.HOUR, max_ranges)
    matches = evaluate(spark, condition, t=timestamps)
    assert [hour for hour, is_match in enumerate(matches) if is_match] == passed


def test_surrogate_key(spark):
    key = evaluate(
        spark, price_id("s", "t"), s=["AAA"], t=[utc_timestamp("01-02 09:30:00.120")]
    )
    assert key == ["5a18c950b88d8e68fea7fa52fa379a77"]


def test_status_boundaries(spark):
    completeness = evaluate(
        spark, Thresholds().completeness_status("n"), n=[99, 100, 389, 390]
    )
    assert completeness == ["LOW_VOLUME", "PARTIAL", "PARTIAL", "COMPLETE"]
    continuity_expr = Thresholds(max_gap=timedelta(seconds=1)).continuity_status("gap")
    gaps = [None, 1_000_000, 1_000_001]
    assert evaluate(spark, continuity_expr, gap=gaps) == [
        "CONTINUOUS",
        "CONTINUOUS",
        "GAP_DETECTED",
    ]
