"""Returns, trends and technical indicators computed from bars.

These windows run over one row per symbol and period, so their size scales with the time range or
the number of symbols rather than the number of ticks.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tickloom.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    bucket_start,
    timestamp_literal,
    shift_timestamp,
    utc_date,
)
from tickloom.functions.columns import extend, aliased_columns
from tickloom.functions.numeric import (
    PRICE_TYPE,
    log_return,
    percent_change,
    rounded_percent_change,
)
from tickloom.operators.bars import summarize
from tickloom.operators.series import CUMULATIVE_FRAME

_HOURLY_WINDOW = "PARTITION BY symbol ORDER BY hour"

# Rescale exponential moving average weights after this many bars, well before a double overflows.
_RESCALE_BARS = 3000


def lag_one_hour(column: str) -> str:
    """Build SQL for the same symbol's ``column`` exactly one hour earlier, or null if missing."""
    is_adjacent = (
        f"lag(hour) OVER ({_HOURLY_WINDOW}) = {shift_timestamp('hour', -HOUR)}"
    )
    return f"if({is_adjacent}, lag({column}) OVER ({_HOURLY_WINDOW}), NULL)"


def hour_over_hour(bars: DataFrame) -> DataFrame:
    """Compare each hourly close with the close exactly one hour earlier."""
    closes = bars.select("symbol", "hour", "hour_close")
    return extend(
        extend(closes, previous_close=lag_one_hour("hour_close")),
        close_change=f"CAST(hour_close - previous_close AS {PRICE_TYPE})",
        close_change_percent=rounded_percent_change("previous_close", "hour_close"),
    )


def hourly_returns(closes: DataFrame) -> DataFrame:
    """Add ``previous_close`` and ``log_return``, dropping rows with no close one hour earlier."""
    lagged = extend(closes, previous_close=lag_one_hour("close")).filter(
        "previous_close IS NOT NULL"
    )
    return extend(lagged, log_return=log_return("previous_close", "close"))


def daily_returns(staged: DataFrame) -> DataFrame:
    """Compute overnight and daily returns from the close of a symbol's previous day with ticks."""
    daily_bars = summarize(staged, DAY).select(
        "symbol",
        *aliased_columns(
            trade_date=utc_date("bar_start"),
            day_open="opening.price",
            day_close="closing.price",
        ),
    )
    window = "OVER (PARTITION BY symbol ORDER BY trade_date)"
    lagged = extend(
        daily_bars,
        previous_date=f"lag(trade_date) {window}",
        previous_close=f"lag(day_close) {window}",
    )
    return extend(
        lagged,
        overnight_percent=percent_change("previous_close", "day_open"),
        return_percent=percent_change("previous_close", "day_close"),
    )


def filled_hourly_prices(bars: DataFrame, end_time: datetime) -> DataFrame:
    """Forward-fill closes for every hour from a symbol's first bar through ``end_time``."""
    last_hour = bucket_start(timestamp_literal(end_time), HOUR)
    gap_end = shift_timestamp(f"lead(hour) OVER ({_HOURLY_WINDOW})", -HOUR)
    observed = bars.filter(f"hour <= {last_hour}")
    fill_ranges = extend(
        observed, source_hour="hour", held_to=f"coalesce({gap_end}, {last_hour})"
    )
    return extend(
        fill_ranges, hour="explode(sequence(hour, held_to, INTERVAL 1 HOUR))"
    ).selectExpr(
        "symbol",
        "hour",
        "hour_close AS close",
        "source_hour",
        "if(hour = source_hour, update_count, 0) AS update_count",
        "hour != source_hour AS filled",
    )


def moving_average_bands(
    bars: DataFrame, periods: int = 20, num_stddevs: float = 2
) -> DataFrame:
    """Compute Bollinger Bands over ``periods`` closes, using the population standard deviation."""
    window = f"OVER ({_HOURLY_WINDOW} ROWS {periods - 1} PRECEDING)"
    mean = f"double(sum(hour_close) {window} / {periods}L)"
    closes = extend(
        bars.select("symbol", "hour", "hour_close"), close="double(hour_close)"
    )
    rolling_stats = extend(
        closes,
        moving_average=f"if(count(*) {window} = {periods}, {mean}, NULL)",
        margin=f"stddev_pop(close) {window} * {num_stddevs}",
    )
    bands = extend(
        rolling_stats,
        upper_band="moving_average + margin",
        lower_band="moving_average - margin",
    )
    return bands.drop("close", "margin")


def top_movers(bars: DataFrame, places: int = 5) -> DataFrame:
    """Return each hour's top ``places`` gainers and losers, breaking ties by ascending symbol."""
    movers = bars.filter("hour_change_percent != 0")
    labeled = extend(movers, side="if(hour_change_percent > 0, 'gainer', 'loser')")
    window = "PARTITION BY hour, side ORDER BY abs(hour_change_percent) DESC, symbol"
    ranked = extend(labeled, place=f"row_number() OVER ({window})").filter(
        f"place <= {places}"
    )
    return ranked.select(
        "hour", "side", "place", "symbol", "hour_close", "hour_change_percent"
    )


def market_breadth(bars: DataFrame) -> DataFrame:
    """Compute hourly advancer and decliner counts, median change and the advance-decline line."""
    hourly_stats = bars.groupBy("hour").agg(
        *aliased_columns(
            advancers="count_if(hour_change > 0)",
            decliners="count_if(hour_change < 0)",
            unchanged="count_if(hour_change = 0)",
            median_change_percent="median(hour_change_percent)",
        )
    )
    return extend(
        hourly_stats,
        advance_decline_line="sum(advancers - decliners) OVER (ORDER BY hour)",
    )


def realized_volatility(
    staged: DataFrame, interval: timedelta = 5 * MINUTE
) -> DataFrame:
    """Compute realized volatility per symbol and day.

    This is the square root of the sum of squared log returns between ``interval`` bar closes.
    """
    closes = extend(
        summarize(staged.filter("price > 0"), interval),
        trade_date=utc_date("bar_start"),
    )
    previous_close = (
        "lag(closing.price) OVER (PARTITION BY symbol, trade_date ORDER BY bar_start)"
    )
    returns = extend(closes, log_return=log_return(previous_close, "closing.price"))
    return returns.groupBy("symbol", "trade_date").agg(
        *aliased_columns(
            return_count="count(log_return)",
            realized_volatility_pct="100 * sqrt(sum(log_return * log_return))",
            max_volatility_pct="max(max_volatility_pct)",
        )
    )


def _exponential_average_expr(value: str, alpha: float, warm_up: int = 1) -> str:
    """Build an EMA with smoothing factor ``alpha``, seeded with the mean of ``warm_up`` values.

    The recurrence unrolls into a geometrically weighted sum, which a window can compute. Weights
    reset in each ``era`` (a block of ``_RESCALE_BARS`` bars). The previous block's contribution is
    added, and anything older has decayed below floating-point precision. The ``number`` column is
    the 1-based index of each value.
    """
    scale = f"pow({1 - alpha}D, era * {_RESCALE_BARS} - greatest(number, {warm_up}))"
    weighted_sum = (
        f"sum({value} * if(number <= {warm_up}, {1 / warm_up}D, {alpha}D) * {scale})"
    )
    current_block = f"OVER (PARTITION BY symbol, era ORDER BY hour {CUMULATIVE_FRAME})"
    previous_block = "OVER (PARTITION BY symbol ORDER BY era RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    carryover = f"coalesce({weighted_sum} {previous_block}, 0) * {(1 - alpha) ** _RESCALE_BARS}D"
    return f"if(number >= {warm_up}, ({weighted_sum} {current_block} + {carryover}) / {scale}, NULL)"


def hourly_momentum(closes: DataFrame) -> DataFrame:
    """Compute the 12- and 26-period EMAs and Wilder's 14-period RSI of hourly closes."""
    numbered = extend(
        closes,
        number=f"row_number() OVER ({_HOURLY_WINDOW})",
        move=f"double(close - lag(close) OVER ({_HOURLY_WINDOW}))",
    )
    with_emas = extend(
        extend(numbered, era=f"number div {_RESCALE_BARS}"),
        ema_12=_exponential_average_expr("double(close)", 2 / 13),
        ema_26=_exponential_average_expr("double(close)", 2 / 27),
    )
    with_gain_loss = extend(
        extend(with_emas, number="number - 1"),
        gain=_exponential_average_expr("greatest(move, 0)", 1 / 14, warm_up=14),
        loss=_exponential_average_expr("greatest(-move, 0)", 1 / 14, warm_up=14),
    )
    rsi = "100 * try_divide(gain, gain + loss) AS rsi_14"
    return with_gain_loss.selectExpr("symbol", "hour", "close", "ema_12", "ema_26", rsi)
