"""Data quality checks that detect corrupt published marts and refreshes that missed ticks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tickloom.functions.clock import DAY, bucket_start
from tickloom.functions.columns import extend, aliased_columns

# Row-level constraints for each mart.
BAR_RULES = {
    "open_within_range": "hour_open BETWEEN hour_low AND hour_high",
    "close_within_range": "hour_close BETWEEN hour_low AND hour_high",
    "change_is_close_minus_open": "hour_change = hour_close - hour_open",
}
DAY_RULES = {
    "mean_within_range": "avg_price BETWEEN min_price AND max_price",
    "timestamps_within_count": "unique_timestamps BETWEEN 1 AND record_count",
}


def mart_report(ticks: DataFrame, bars: DataFrame, days: DataFrame) -> DataFrame:
    """Return one row per check with its ``failures``. ``ticks`` are the staged ticks in the lookback window."""
    report = (
        _count_row_failures(bars, "hour", "one_bar_per_hour", BAR_RULES)
        .unionByName(_count_row_failures(days, "date", "one_report_per_day", DAY_RULES))
        .unionByName(_count_coverage_failures(ticks, bars, days))
    )
    return extend(report, status="if(failures > 0, 'warn', 'pass')")


def _unpivot_failure_counts(counts: DataFrame) -> DataFrame:
    return counts.unpivot([], counts.columns, "check_name", "failures")


def _count_row_failures(
    mart: DataFrame, time_col: str, unique_check_name: str, rules: Mapping[str, str]
) -> DataFrame:
    """Count duplicate keys and, for each rule, the keys with a row that violates it."""
    violations = {
        name: f"bool_or(({rule}) IS NOT TRUE)" for name, rule in rules.items()
    }
    violations[unique_check_name] = "count(*) > 1"
    per_key = mart.groupBy("symbol", time_col).agg(*aliased_columns(**violations))
    return _unpivot_failure_counts(
        per_key.agg(
            *aliased_columns(**{name: f"count_if({name})" for name in violations})
        )
    )


def _count_coverage_failures(
    ticks: DataFrame, bars: DataFrame, days: DataFrame
) -> DataFrame:
    """Count the symbol-days where a mart's tick count differs from the staged tick count."""

    def select_counts(df: DataFrame, time_col: str, **overrides: str) -> DataFrame:
        counts = {"staged": "0L", "in_bars": "0L", "in_report": "0L"} | overrides
        return df.select(
            "symbol", *aliased_columns(day=bucket_start(time_col, DAY), **counts)
        )

    count_diffs = (
        select_counts(ticks, "recorded_at", staged="1L")
        .unionByName(select_counts(bars, "hour", in_bars="update_count"))
        .unionByName(select_counts(days, "date", in_report="record_count"))
        .groupBy("symbol", "day")
        .agg(
            *aliased_columns(
                bars_off="sum(in_bars - staged)", report_off="sum(in_report - staged)"
            )
        )
    )
    failures = aliased_columns(
        bars_cover_ticks="count_if(bars_off != 0)",
        report_covers_ticks="count_if(report_off != 0)",
    )
    return _unpivot_failure_counts(count_diffs.agg(*failures))
