"""Tick-level intraday statistics."""

from datetime import timedelta
from math import log

from pyspark.sql import DataFrame

from tickloom.functions.clock import (
    HOUR,
    MINUTE,
    bucket_number,
    bucket_offset,
    bucket_start,
    micros,
    micros_between,
    utc_date,
)
from tickloom.functions.columns import extend, aliased_columns
from tickloom.functions.numeric import price_units
from tickloom.operators.bars import filter_ticks_by_bars
from tickloom.operators.series import (
    PRECEDING_FRAME,
    MERGE_TEMPLATES,
    CUMULATIVE_FRAME,
    SkewProfile,
    Series,
    sort_and_slice,
)

_TICK_COLUMNS = ("id", "symbol", "recorded_at", "price")
_SORT_COLUMNS = ("symbol", "recorded_at", "id")

# Decay weights are rescaled after this many half-lives, well before a double overflows.
_RESCALE_HALF_LIVES = 800


def running_day_stats(staged: DataFrame) -> DataFrame:
    """Return each tick with its daily sequence number, day open, and running high, low and volume."""
    ticks = staged.select(
        *_TICK_COLUMNS, "volume", *aliased_columns(trade_date=utc_date("recorded_at"))
    )
    running = Series.over_time(ticks, keys=("symbol", "trade_date")).with_running(
        tick_number=("sum", "1"),
        opening=("min", "struct(recorded_at, id, price)"),
        day_high=("max", "price"),
        day_low=("min", "price"),
        day_volume=("sum", "CAST(greatest(volume, 0) AS decimal(28,0))"),
    )
    return running.rows.selectExpr(
        *_TICK_COLUMNS,
        "tick_number",
        "opening.price AS day_open",
        "day_high",
        "day_low",
        "day_volume",
    )


def weighted_hourly_prices(staged: DataFrame) -> DataFrame:
    """Compute VWAP (over positive volumes only) and TWAP per symbol and hour."""
    ticks = staged.select(
        *_TICK_COLUMNS,
        "volume",
        *aliased_columns(hour=bucket_start("recorded_at", HOUR)),
    )
    series = Series.over_time(ticks, keys=("symbol", "hour")).with_previous(
        previous_price="price"
    )
    # Weight each price delta by the time left in the hour, which avoids a lookup of the next tick.
    price_deltas = extend(
        series.rows,
        step="price - coalesce(previous_price, 0)",
        remaining=f"CAST({micros(HOUR)}L - {bucket_offset('recorded_at', HOUR)} AS decimal(10,0))",
        traded="greatest(volume, 0)",
    )
    return price_deltas.groupBy("symbol", "hour").agg(
        *aliased_columns(
            total_volume="sum(CAST(traded AS decimal(28,0)))",
            vwap="try_divide(sum(double(price) * traded), sum(double(traded)))",
            twap="double(sum(step * remaining)) / double(max(remaining))",
        )
    )


def trailing_tick_stats(staged: DataFrame, span: timedelta = 5 * MINUTE) -> DataFrame:
    """Return each tick with its symbol's tick count, mean, low and high over the trailing ``span``.

    If a time range is too large for one task, ticks of the skewed symbols are pre-aggregated
    by timestamp, and the results are joined back with the slice as part of the join key.
    """
    ticks = staged.select(*_TICK_COLUMNS)
    tick_measures = {
        "ticks": "1",
        "total": "double(price)",
        "low": "price",
        "high": "price",
    }
    skew_profile = SkewProfile.take(
        ticks, ["symbol"], bucket_number("recorded_at", span)
    )
    if skew_profile.slices_fit:
        window_stats = _aggregate_trailing_window(ticks, span, **tick_measures)
    else:
        skewed = sort_and_slice(
            ticks.filter(skew_profile.busy), _SORT_COLUMNS, skew_profile.group_rows
        )
        join_keys = ["symbol", "slice", "recorded_at"]
        agg_exprs = aliased_columns(
            n="count(*)", sum="sum(double(price))", min="min(price)", max="max(price)"
        )
        per_timestamp = skewed.groupBy(*join_keys).agg(*agg_exprs)
        skewed_stats = _aggregate_trailing_window(
            per_timestamp, span, ticks="n", total="sum", low="min", high="max"
        )
        unskewed = _aggregate_trailing_window(
            ticks.filter(f"NOT {skew_profile.busy}"), span, **tick_measures
        )
        window_stats = unskewed.unionByName(
            skewed.join(skewed_stats, join_keys).selectExpr(*unskewed.columns)
        )
    return window_stats.selectExpr(
        *_TICK_COLUMNS,
        "ticks AS window_ticks",
        "least(greatest(total / ticks, double(low)), double(high)) AS mean_price",
        "low AS low_price",
        "high AS high_price",
    )


def _aggregate_trailing_window(
    rows: DataFrame, span: timedelta, **measures: str
) -> DataFrame:
    """Aggregate ``ticks``, ``total``, ``low`` and ``high`` over each row's trailing window.

    Spark recomputes a sliding frame for every row, which is quadratic in the tick rate. With time
    split into blocks of ``span``, a window is a prefix of its own block plus a suffix of the
    previous one. Each row is therefore copied to the next block, so two running aggregates suffice.
    """
    exploded = extend(
        extend(rows, earlier="explode(array(false, true))"),
        block=f"{bucket_number('recorded_at', span)} + int(earlier)",
        moment=bucket_offset("recorded_at", span),
    )
    window_spec = "PARTITION BY symbol, block ORDER BY moment"
    backward_aggs = {}
    forward_aggs = {}
    for name, agg_func in {
        "ticks": "sum",
        "total": "sum",
        "low": "min",
        "high": "max",
    }.items():
        value = measures[name]
        previous_col = f"{name}_before"
        backward_aggs[previous_col] = (
            f"{agg_func}(if(earlier, {value}, NULL)) OVER ({window_spec} DESC)"
        )
        forward_aggs[name] = MERGE_TEMPLATES[agg_func].format(
            f"{agg_func}({value}) OVER ({window_spec})", previous_col
        )
    return extend(
        extend(exploded, **backward_aggs).filter("NOT earlier"), **forward_aggs
    )


def smoothed_tick_prices(
    staged: DataFrame, half_life: timedelta = 5 * MINUTE
) -> DataFrame:
    """Return each tick with a time-decayed exponential moving average (EMA) of the price.

    The recurrence unrolls to a sum of tick contributions, each halved per elapsed ``half_life``.
    Scaling each contribution up according to its offset within an era (a rescaling period) turns
    this into a plain running sum.
    """
    era_length = half_life * _RESCALE_HALF_LIVES
    decay_rate = log(2) / micros(half_life)
    era = bucket_number("recorded_at", era_length)
    series = Series.over_time(staged.select(*_TICK_COLUMNS)).subdivide(era)
    alpha = f"coalesce(-expm1({micros_between('previous_at', 'recorded_at')} * {-decay_rate}D), 1)"
    growth = f"exp({bucket_offset('recorded_at', era_length)} * {decay_rate}D)"
    scaled = series.with_previous(previous_at="recorded_at").extend(growth=growth)
    scaled = scaled.extend(term=f"double(price) * {alpha} * growth")

    current_era_window = (
        f"OVER (PARTITION BY symbol, era ORDER BY slice {PRECEDING_FRAME})"
    )
    previous_era_window = "OVER (PARTITION BY symbol ORDER BY era RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    carried_sum = (
        f"coalesce(sum(terms) {current_era_window}, 0)"
        f" + coalesce(sum(terms) {previous_era_window}, 0) * {0.5**_RESCALE_HALF_LIVES}D"
    )
    running_sums = scaled.carry(
        inside={"running": f"sum(term) {series.within_slice(CUMULATIVE_FRAME)}"},
        summary={"terms": "sum(term)", "era": f"min({era})"},
        carried={"inherited": carried_sum},
    )
    ema = "if(previous_at IS NULL, double(price), (inherited + running) / growth)"
    return running_sums.rows.select(
        *_TICK_COLUMNS, *aliased_columns(smoothed_price=ema)
    )


def max_drawdown(staged: DataFrame) -> DataFrame:
    """Return each symbol's maximum drawdown and the first tick that reached the trough."""
    valid_ticks = staged.filter("price > 0").select(*_TICK_COLUMNS)
    series = Series.over_time(
        filter_ticks_by_bars(
            valid_ticks, _find_drawdown_candidate_hours(valid_ticks), HOUR
        )
    )
    ticks = series.with_running(peak_price=("max", "price")).rows
    peaks = ticks.groupBy("symbol", "peak_price").agg(
        *aliased_columns(
            peak_at="min(recorded_at)", trough="min(struct(price, recorded_at))"
        )
    )
    # Two steps of long division give the 36 digits needed to distinguish any two price ratios.
    scaled_trough = f"CAST({price_units('trough.price')} AS decimal(18,0)) * {10**18}BD"
    peak = f"CAST({price_units('peak_price')} AS decimal(18,0))"
    sort_key = f"struct({scaled_trough} div {peak}, {scaled_trough} % {peak} * {10**18}BD div {peak}, peak_price)"
    drawdown = (
        "struct(double(peak_price - trough.price) / double(peak_price) * 100 AS drawdown_percent,"
        " peak_at, peak_price, trough.recorded_at AS trough_at, trough.price AS trough_price)"
    )
    max_drawdowns = peaks.groupBy("symbol").agg(
        *aliased_columns(fall=f"min_by({drawdown}, {sort_key})")
    )
    return max_drawdowns.select("symbol", "fall.*")


def _find_drawdown_candidate_hours(ticks: DataFrame) -> DataFrame:
    """Return the hours that set a new peak or have the largest drawdown from the prior peak."""
    hours = ticks.groupBy(
        "symbol", *aliased_columns(bar_start=bucket_start("recorded_at", HOUR))
    )
    prior_peak = (
        f"max(high) OVER (PARTITION BY symbol ORDER BY bar_start {PRECEDING_FRAME})"
    )
    with_peak = extend(
        hours.agg(*aliased_columns(low="min(price)", high="max(price)")),
        peak=prior_peak,
    )
    with_min_ratio = extend(
        with_peak, deepest="min(low / peak) OVER (PARTITION BY symbol)"
    )
    candidates = with_min_ratio.filter(
        "peak IS NULL OR high > peak OR low / peak <= deepest"
    )
    return candidates.select("symbol", "bar_start")
