"""Test staging and both marts against manually calculated results."""

import logging
from decimal import Decimal

import pytest

from tests.builders import NAN, utc_timestamp, make_dataframe, staged, make_tick, values
from tests.compare import assert_same_rows
from tickloom.functions.clock import DAY
from tickloom.functions.columns import extend
from tickloom.jobs import models
from tickloom.jobs.maintenance import compact_ticks
from tickloom.jobs.metastore import register_models
from tickloom.operators import bars, staging

AS_OF = utc_timestamp("12:00")

TICKS = [
    make_tick(1, "AAA", "10:50", 100, volume=10, change_percent=0, high=101, low=99),
    make_tick(2, "AAA", "10:55", 110, volume=30, change_percent=10, high=111, low=109),
    make_tick(3, "AAA", "10:57", 95, volume=20, change_percent=-5),
    make_tick(
        4, "AAA", "10:59:59.999", 102, volume=5, change_percent=2, high=102.5, low=101.5
    ),
    make_tick(5, "AAA", "11:00", 103, volume=7, change_percent=3, high=103, low=103),
    make_tick(6, "BBB", "01-09 23:58", 50, volume=1, change_percent=0),
    make_tick(
        7, "BBB", "00:03:00.001", 44, volume=2, change_percent=-12, high=45, low=43
    ),
    make_tick(
        8, "BBB", "00:03:00.001", 46, volume=3, change_percent=-8, high=47, low=45
    ),
    make_tick(9, "CCC", "01-03 11:59:59.999", 10, volume=1, change_percent=0),
    make_tick(10, "CCC", "01-03 12:00", 0.00004),
    make_tick(11, "DDD", "11:30", 0),
    make_tick(12, "DDD", "11:31", -1),
    make_tick(13, "DDD", "11:32", None),
    make_tick(14, None, "11:33", 1),
    make_tick(15, "DDD", None, 1),
    make_tick(16, "DDD", "11:34", NAN),
]


def to_plain_tuples(rows):
    return [
        tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in rows
    ]


def test_staging_keeps_valid_ticks_and_quarantines_invalid_ticks(spark):
    expected_volatility = [2, 1.8182, None, 0.9804, 0, None, 4.5455, 4.3478, None, None]
    valid_rows = values(staged(spark, TICKS), "id", "volatility_pct")
    assert to_plain_tuples(valid_rows) == list(enumerate(expected_volatility, start=1))
    assert values(
        staging.filter_rejected_ticks(make_dataframe(spark, TICKS)),
        "id",
        "reject_reason",
    ) == [
        (11, "price_not_positive"),
        (12, "price_not_positive"),
        (13, "null_price"),
        (14, "null_symbol"),
        (15, "null_timestamp"),
        (16, "price_not_finite"),
    ]


def test_hourly_bars(spark):
    mart = bars.hourly_prices(staged(spark, TICKS), AS_OF)
    assert to_plain_tuples(values(mart, *mart.columns[:-1])) == [
        ("AAA", utc_timestamp("10:00"), 100, 110, 95, 102, 30, 1.75, 4, 2, 2, 2),
        ("AAA", utc_timestamp("11:00"), 103, 103, 103, 103, 7, 3, 1, 0, 0, 0),
        ("BBB", utc_timestamp("01-09 23:00"), 50, 50, 50, 50, 1, 0, 1, None, 0, 0),
        ("BBB", utc_timestamp("00:00"), 44, 46, 44, 46, 3, -10, 2, 4.5455, 2, 4.5455),
        ("CCC", utc_timestamp("01-03 12:00"), 0, 0, 0, 0, None, None, 1, None, 0, None),
    ]


def test_failed_source_checks_only_warn(spark, caplog):
    with caplog.at_level(logging.WARNING, "tickloom"):
        report = models.check_source(make_dataframe(spark, TICKS[:14]))
    assert values(report, *report.columns) == [
        ("price", 1, "warn"),
        ("symbol", 1, "warn"),
        ("timestamp", 0, "pass"),
    ]
    assert len(caplog.records) == 2


def test_build_models_registers_views_and_fully_refreshes_marts(spark, tmp_path):
    models.build_models(spark, make_dataframe(spark, TICKS), tmp_path, AS_OF)
    assert "id" not in spark.table("stg_stock_prices").columns
    assert spark.sql("SELECT sum(update_count) FROM fct_hourly_prices").first()[0] == 9

    marts = models.build_models(
        spark, make_dataframe(spark, TICKS), tmp_path, AS_OF + 30 * DAY
    )
    assert marts.hourly.read().count() == spark.table("fct_data_quality").count() == 0


def test_failed_rebuild_preserves_previous_marts(spark, tmp_path):
    marts = models.build_models(spark, make_dataframe(spark, TICKS), tmp_path, AS_OF)
    ticks = make_dataframe(spark, TICKS).repartition(4)
    failing_ticks = extend(ticks, price="if(id = 5, raise_error('bad'), price)")
    with pytest.raises(Exception, match="bad"):
        models.build_models(spark, failing_ticks, tmp_path, AS_OF + DAY)
    assert values(marts.hourly.read(), "calculated_at") == [AS_OF] * 5
    assert values(marts.quality.read(), "calculated_at") == [AS_OF] * 4


EARLIER_TICKS = [
    make_tick(1, "AAA", "01-02 15:00", 1, stored="01-02 15:00"),
    make_tick(2, "AAA", "01-03 12:10", 2, stored="01-03 12:10"),
    make_tick(3, "AAA", "01-03 12:40", 3, stored="01-03 12:40"),
    make_tick(4, "AAA", "01-05 23:50", 4, stored="01-05 23:50"),
    make_tick(5, "AAA", "01-06 00:02", 5, stored="01-06 00:02"),
    make_tick(6, "BBB", "01-05 23:00", 6, stored="01-05 23:00"),
]
LATER_TICKS = [
    make_tick(7, "AAA", "01-05 23:58", 7, stored="09:00"),
    make_tick(8, "BBB", "11:45", 8),
]


def test_mart_checks_pass_after_build_and_detect_corruption(spark, tmp_path):
    def get_failed_checks(ticks):
        report = models.check_marts(staged(spark, ticks), marts, AS_OF)
        return dict(values(report.filter("status = 'warn'"), "check_name", "failures"))

    marts = models.build_models(spark, make_dataframe(spark, TICKS), tmp_path, AS_OF)
    assert get_failed_checks(TICKS) == {}
    missing_tick = make_tick(99, "NEW", "11:00", 1)
    assert get_failed_checks([*TICKS, missing_tick]) == {
        "bars_cover_ticks": 1,
        "report_covers_ticks": 1,
    }

    stored_bars = marts.hourly.read()
    corrupted_bars = extend(
        stored_bars.filter("symbol = 'CCC'"), hour_close="hour_low - 1"
    )
    marts.hourly.replace(stored_bars.union(corrupted_bars))
    assert get_failed_checks(TICKS).keys() == {
        "one_bar_per_hour",
        "close_within_range",
        "change_is_close_minus_open",
        "bars_cover_ticks",
    }


@pytest.mark.parametrize("compacted", [False, True])
def test_registered_models_can_be_queried_from_another_session(
    spark, tmp_path, compacted
):
    source = str(tmp_path / "ticks")
    database = f"models_{compacted}"
    if compacted:
        compact_ticks(make_dataframe(spark, TICKS), source)
    else:
        make_dataframe(spark, TICKS).write.parquet(f"{source}/batch-1")
    table_names = [
        "stock_prices",
        "stg_stock_prices",
        "fct_hourly_prices",
        "fct_data_quality",
    ]
    for as_of, expected_counts in (
        (AS_OF, [16, 10, 5, 4]),
        (AS_OF + 30 * DAY, [16, 10, 0, 0]),
    ):
        marts = models.build_models(spark, source, tmp_path, as_of)
        register_models(spark, database, source, marts)
        new_session = spark.newSession()
        assert [
            new_session.table(f"{database}.{name}").count() for name in table_names
        ] == expected_counts
    assert_same_rows(
        new_session.table(f"{database}.stg_stock_prices"),
        staged(spark, TICKS).drop("id"),
    )
