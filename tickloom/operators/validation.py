"""Data quality checks on ticks: consistency, outliers, frozen prices and quote reconciliation."""

from datetime import timedelta

from pyspark.sql import DataFrame

from tickloom.functions.clock import MINUTE, longer_than, utc_date
from tickloom.functions.columns import explode_matches, extend, aliased_columns
from tickloom.functions.numeric import is_finite, price_units, to_price
from tickloom.operators.bars import summarize, filter_ticks_by_bars
from tickloom.operators.series import (
    CUMULATIVE_FRAME,
    Series,
    as_of_join,
    with_doubled_median,
)
from tickloom.sources.storage import materialize

# Failure predicate for each rule. The percentage is cross-multiplied to keep the comparison exact.
CONSISTENCY_RULES = {
    "high_below_low": "high < low",
    "price_above_high": "price > high",
    "price_below_low": "price < low",
    "negative_volume": "volume < 0",
    "change_mismatch": "abs(price_change - (price - prev_close)) > 0.0002",
    "percent_mismatch": (
        "prev_close != 0 AND"
        " abs(change_percent * prev_close - (price - prev_close) * 100) > abs(prev_close) * 0.05"
    ),
    "unlisted_symbol": "listed IS NULL",
    "prev_close_mismatch": "prev_close != listed_close",
}


def find_consistency_failures(staged: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return one row per tick and failed rule. A comparison with a null operand is not a failure."""
    lookup = symbols.select(
        "symbol", *aliased_columns(listed="true", listed_close=to_price("prev_close"))
    )
    failures = explode_matches(
        staged.join(lookup, "symbol", "left"), "rule", **CONSISTENCY_RULES
    )
    return failures.select("id", "rule", "symbol", "recorded_at")


def bad_prints(
    staged: DataFrame, threshold: float = 10, min_ticks: int = 5
) -> DataFrame:
    """Find ticks over ``threshold`` median absolute deviations (MAD) from the daily median price.

    Both medians are exact. They rank distinct prices weighted by count instead of individual ticks.
    """
    group_keys = ["symbol", "trade_date"]
    ticks = extend(staged, trade_date=utc_date("recorded_at"))
    by_price = ticks.groupBy(*group_keys, *aliased_columns(units=price_units("price")))
    price_counts = materialize(
        by_price.agg(*aliased_columns(ticks="count(*)")), "price-counts"
    )

    # Twice the median and four times the MAD are whole numbers of price units.
    with_median = with_doubled_median(
        Series.of(price_counts, group_keys, ["units"]), "median_x2", "ticks"
    )
    by_distance = with_median.extend(distance="abs(2 * units - median_x2)").reorder(
        "distance", "units"
    )
    daily_stats = (
        with_doubled_median(by_distance, "deviation_x4", "ticks")
        .rows.groupBy(*group_keys, "median_x2", "deviation_x4")
        .agg(*aliased_columns(ticks="sum(ticks)"))
        .filter(f"ticks >= {min_ticks} AND deviation_x4 > 0")
    )
    median = "median_x2 * 0.00005BD"
    mad = "deviation_x4 * 0.000025BD"
    bounds = aliased_columns(
        lowest=f"{median} - {mad} * {threshold}BD",
        highest=f"{median} + {mad} * {threshold}BD",
        median_price=f"double({median})",
        median_deviation=f"double({mad})",
    )
    return (
        ticks.join(
            materialize(daily_stats.select(*group_keys, *bounds), "price-limits"),
            group_keys,
        )
        .filter("price < lowest OR price > highest")
        .select(
            "id", "symbol", "recorded_at", "price", "median_price", "median_deviation"
        )
    )


def frozen_prices(
    staged: DataFrame, min_duration: timedelta = 5 * MINUTE, min_ticks: int = 3
) -> DataFrame:
    """Find constant-price runs of at least ``min_ticks`` ticks that last over ``min_duration``."""
    ticks = staged.select("symbol", "recorded_at", "id", "price")
    candidates = filter_ticks_by_bars(
        ticks, _find_frozen_candidate_bars(staged, min_duration / 2), min_duration / 2
    )
    series = Series.over_time(candidates, keys=("symbol", "stretch"))
    flagged = series.extend(
        starts_run=f"NOT (price <=> lag(price) {series.within_slice()})",
        ends_slice=f"lead(id) {series.within_slice()} IS NULL",
    )
    numbered = flagged.extend(
        run=f"count_if(starts_run) {series.within_slice(CUMULATIVE_FRAME)}"
    )
    runs = numbered.rows.groupBy(*series.slice_keys, "run", "price").agg(
        *aliased_columns(
            first_id="max(if(starts_run, id, NULL))",
            frozen_from="min(recorded_at)",
            frozen_to="max(recorded_at)",
            tick_count="count(*)",
            ends_slice="bool_or(ends_slice)",
        )
    )
    exceeds_duration = longer_than("frozen_from", "frozen_to", min_duration)
    if series.is_sliced:
        runs = _merge_runs_across_slices(
            runs.filter(f"run = 1 OR ends_slice OR {exceeds_duration}")
        )
    frozen_runs = runs.filter(f"tick_count >= {min_ticks} AND {exceeds_duration}")
    return frozen_runs.select(
        "symbol", "first_id", "price", "frozen_from", "frozen_to", "tick_count"
    )


def _find_frozen_candidate_bars(staged: DataFrame, width: timedelta) -> DataFrame:
    """Find bars that may overlap a constant-price run longer than twice their ``width``.

    Such a run covers a whole bar, so at each boundary it crosses, the price is unchanged and one of
    the two bars is flat or empty. Connected bars share a ``stretch`` number.
    """
    window = "OVER (PARTITION BY symbol ORDER BY bar_start)"
    follows_gap = longer_than(f"lag(bar_start) {window}", "bar_start", width)
    continues_run = (
        f"opening.price = lag(closing.price) {window}"
        f" AND (low = high OR lag(low = high) {window} OR {follows_gap})"
    )
    flagged = extend(summarize(staged, width), continues=f"({continues_run}) IS TRUE")
    numbered = extend(
        flagged,
        stretch=f"count_if(NOT continues) {window}",
        goes_on=f"lead(continues) {window}",
    )
    return numbered.filter("continues OR goes_on").select(
        "symbol", "bar_start", "stretch"
    )


def _merge_runs_across_slices(runs: DataFrame) -> DataFrame:
    """Merge each slice's first run with the previous slice's last run if their prices match."""
    window = "OVER (PARTITION BY symbol, stretch ORDER BY slice, run)"
    flagged = extend(runs, is_new=f"run > 1 OR NOT (price <=> lag(price) {window})")
    numbered = extend(flagged, chain=f"count_if(is_new) {window}")
    return numbered.groupBy("symbol", "stretch", "chain", "price").agg(
        *aliased_columns(
            first_id="max(if(is_new, first_id, NULL))",
            frozen_from="min(frozen_from)",
            frozen_to="max(frozen_to)",
            tick_count="sum(tick_count)",
        )
    )


def quote_tick_deviation(
    quotes: DataFrame, staged: DataFrame, max_age: timedelta = 5 * MINUTE
) -> DataFrame:
    """Compare each valid quote with its as-of tick price, which is null if older than ``max_age``."""
    valid_quotes = quotes.filter(
        f"symbol IS NOT NULL AND quoted_at IS NOT NULL AND price > 0 AND {is_finite('price')}"
    ).selectExpr("symbol", "quoted_at", "price AS quote_price")
    matched = as_of_join(valid_quotes, staged, "quoted_at", ["price"])
    is_stale = longer_than("tick.recorded_at", "quoted_at", max_age)
    return extend(matched, tick=f"if({is_stale}, NULL, tick)").select(
        *valid_quotes.columns,
        *aliased_columns(
            tick_id="tick.id",
            recorded_at="tick.recorded_at",
            tick_price="tick.price",
            price_ratio="try_divide(quote_price, double(tick.price))",
        ),
    )
