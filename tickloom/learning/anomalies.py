"""Detect anomalous ticks by scoring them against a per-symbol baseline.

A fixed 10% threshold misses a 1% jump in a symbol that moves in hundredths of a percent. Instead,
each symbol gets a profile of its price moves, volumes and gaps. Profiles use quantiles, so they are
robust to historical outliers. The fewer ticks a symbol has, the more its profile is shrunk towards
the market profile.
"""

from pyspark.sql import DataFrame

from tickloom.functions.clock import (
    DAY,
    EPOCH,
    MINUTE,
    bucket_number,
    bucket_offset,
    micros,
)
from tickloom.functions.columns import extend, first_match, aliased_columns
from tickloom.operators.series import Series
from tickloom.sources.storage import materialize

# Lower bound on each signal's spread, so that small deviations in a perfectly regular feed don't
# produce infinite scores.
SIGNAL_MIN_SPREADS = {"move": 1e-6, "volume": 0.05, "gap": 0.25}

# Shrinkage weight of the market profile, as an equivalent number of the symbol's own ticks.
POOL_TICKS = 3

# The distance from the 10th to the 90th percentile of a standard normal distribution.
_NORMAL_INTERDECILE_RANGE = 2.5631

_SLOT_DURATION = 30 * MINUTE
_SLOTS_PER_DAY = DAY // _SLOT_DURATION
_SLOTS_PER_WEEK = 7 * _SLOTS_PER_DAY
_QUIET_SHARE = 0.1

_TICK_COLUMNS = ("id", "symbol", "recorded_at", "price", "volume")


def active_hours(staged: DataFrame) -> DataFrame:
    """Infer each symbol's weekly trading hours in half-hour slots.

    ``active`` holds the cumulative number of open slots before each slot of the week. Slots are
    pooled by time of day, separately for weekdays and weekends. A slot is closed if it occurred at
    least twice in the symbol's history and had under a tenth of the symbol's average tick rate.
    A single occurrence could be an outage.
    """
    slot = bucket_number("recorded_at", _SLOT_DURATION)
    counts = staged.groupBy(
        "symbol", *aliased_columns(place=f"int(pmod({slot}, {_SLOTS_PER_WEEK}))")
    ).agg(*aliased_columns(ticks="count(*)", first=f"min({slot})", last=f"max({slot})"))
    symbol_stats = counts.groupBy("symbol").agg(
        *aliased_columns(
            counts="map_from_entries(collect_list(struct(place, ticks)))",
            rate="sum(ticks) / (max(last) - min(first) + 1)",
            first="min(first)",
            last="max(last)",
        )
    )
    week_index_template = f"floor(({{}} - place) / {_SLOTS_PER_WEEK})"
    weekly_slots = extend(
        extend(symbol_stats, place=f"explode(sequence(0, {_SLOTS_PER_WEEK - 1}))"),
        ticks="coalesce(counts[place], 0)",
        visits=f"{week_index_template.format('last')} - {week_index_template.format('first - 1')}",
    ).drop("counts")
    is_weekend = f"(place div {_SLOTS_PER_DAY} + {EPOCH.weekday()}) % 7 >= 5"
    slot_window = f"OVER (PARTITION BY symbol, place % {_SLOTS_PER_DAY}, {is_weekend})"
    occurrences = f"sum(visits) {slot_window}"
    tick_count = f"sum(ticks) {slot_window}"
    is_open = (
        f"{occurrences} < 2 OR {tick_count} >= {_QUIET_SHARE} * rate * {occurrences}"
    )
    weekly_slots = extend(weekly_slots, open=f"int({is_open})")
    weekly_slots = extend(
        weekly_slots, so_far="sum(open) OVER (PARTITION BY symbol ORDER BY place)"
    )
    active = aliased_columns(
        active="array_prepend(sort_array(collect_list(smallint(so_far))), 0S)"
    )
    return materialize(weekly_slots.groupBy("symbol").agg(*active), "active-hours")


def _active_seconds(time_column: str) -> str:
    """Build a SQL expression for seconds since the epoch, counting only ``active`` slots."""
    slot = bucket_number(time_column, _SLOT_DURATION)
    week_slot = f"int(pmod({slot}, {_SLOTS_PER_WEEK}))"
    full_week_slots = f"floor({slot} / {_SLOTS_PER_WEEK}) * active[{_SLOTS_PER_WEEK}]"
    offset = f"(active[{week_slot} + 1] - active[{week_slot}]) * {bucket_offset(time_column, _SLOT_DURATION)}"
    return f"((({full_week_slots} + active[{week_slot}]) * {micros(_SLOT_DURATION)}L + {offset}) / 1e6)"


def tick_signals(staged: DataFrame) -> DataFrame:
    """Compute each tick's move, volume and gap signals, transformed to be roughly normal.

    The move is the log return divided by the square root of elapsed time, since prices drift
    further over longer intervals. It is measured from two ticks back if that gives a much smaller
    move, so the reversal after a bad print is not flagged. Volume and gap are log-scaled, and the
    gap counts only the symbol's active hours.
    """

    def build_move_expr(prev_tick: str) -> str:
        # Floor the prices so that one rounded to zero yields an extreme move instead of NULL.
        ratio = (
            f"greatest(double(price), 5e-5) / greatest(double({prev_tick}.price), 5e-5)"
        )
        seconds = (
            f"(unix_micros(recorded_at) - unix_micros({prev_tick}.recorded_at)) / 1e6"
        )
        return f"ln({ratio}) / sqrt(1 + {seconds})"

    series = Series.over_time(staged.select(*_TICK_COLUMNS))
    ticks = (
        series.with_previous(last="struct(recorded_at, price)")
        .with_previous(older="last")
        .rows
    )
    moves = extend(ticks, short=build_move_expr("last"), long=build_move_expr("older"))
    gap = f"{_active_seconds('recorded_at')} - {_active_seconds('last.recorded_at')}"
    signals = aliased_columns(
        move_signal="if(abs(long) < abs(short) / 4, long, short)",
        volume_signal="asinh(volume)",
        gap_signal=f"ln(1 + {gap})",
    )
    return moves.join(active_hours(staged), "symbol").select(*_TICK_COLUMNS, *signals)


def symbol_profiles(signals: DataFrame) -> DataFrame:
    """Compute the count, centre and spread of each signal per symbol."""
    aggregations = {}
    for name in SIGNAL_MIN_SPREADS:
        centre, spread = _centre_and_spread(f"{name}_signal")
        aggregations[f"{name}_count"] = f"count({name}_signal)"
        aggregations[f"{name}_centre"], aggregations[f"{name}_spread"] = centre, spread
    return materialize(
        signals.groupBy("symbol").agg(*aliased_columns(**aggregations)), "profiles"
    )


def _centre_and_spread(column: str) -> tuple[str, str]:
    deciles = f"percentile_approx({column}, array(0.1D, 0.5D, 0.9D), 1000)"
    return (
        f"{deciles}[1]",
        f"({deciles}[2] - {deciles}[0]) / {_NORMAL_INTERDECILE_RANGE}D",
    )


def score_ticks(
    signals: DataFrame, profiles: DataFrame, threshold: float = 6
) -> DataFrame:
    """Compute a robust z-score for each signal, or 0 where the signal is null.

    ``anomaly_score`` is the largest of the three, and ``reason`` names that signal if it exceeds
    ``threshold``. Only longer-than-usual gaps count. Every profile is shrunk towards the market
    profile, whose spread includes between-symbol variation. Unseen symbols use the market profile.
    """
    market_exprs = []
    for name in SIGNAL_MIN_SPREADS:
        centre, between_spread = _centre_and_spread(f"{name}_centre")
        spread = f"hypot(percentile_approx({name}_spread, 0.5), {between_spread})"
        market_exprs.append(f"struct(coalesce({centre}, 0), coalesce({spread}, 1))")

    z_scores = {}
    market_profile = profiles.selectExpr(*market_exprs).first()
    for (name, min_spread), (centre, spread) in zip(
        SIGNAL_MIN_SPREADS.items(), market_profile
    ):
        symbol_weight = f"{name}_count / ({name}_count + {POOL_TICKS})"
        centre = f"({centre}D + coalesce({symbol_weight} * ({name}_centre - ({centre}D)), 0))"
        spread = (
            f"{spread}D + coalesce({symbol_weight} * ({name}_spread - {spread}D), 0)"
        )
        z_scores[name] = (
            f"({name}_signal - {centre}) / greatest({spread}, {min_spread}D)"
        )
    scores = aliased_columns(
        move_score=f"coalesce(abs({z_scores['move']}), 0)",
        volume_score=f"coalesce(abs({z_scores['volume']}), 0)",
        gap_score=f"greatest({z_scores['gap']}, 0)",
    )
    scored = signals.join(profiles, "symbol", "left").select(*_TICK_COLUMNS, *scores)
    with_max_score = extend(
        scored, anomaly_score="greatest(move_score, volume_score, gap_score)"
    )
    top_signal = first_match(
        **{name: f"{name}_score = anomaly_score" for name in SIGNAL_MIN_SPREADS}
    )
    is_anomaly = f"anomaly_score > {threshold}"
    return extend(
        with_max_score,
        is_anomaly=is_anomaly,
        reason=f"if({is_anomaly}, {top_signal}, NULL)",
    )


def tick_anomaly_scores(staged: DataFrame, threshold: float = 6) -> DataFrame:
    """Fit symbol profiles on ``staged`` and score the same ticks."""
    signals = materialize(tick_signals(staged), "tick-signals")
    return score_ticks(signals, symbol_profiles(signals), threshold)
