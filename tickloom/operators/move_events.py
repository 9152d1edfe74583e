"""Downsample ticks to events: ticks whose price change since the previous event meets a threshold.

Each event depends on the previous one, which would normally require a sequential scan per symbol.
However, for any initial anchor (the previous event's price), a slice's first event is a *record*:
a tick that sets a new running high or low within the slice. This allows three steps, of which only
the inexpensive second one runs per symbol:

1. for each slice, compute the final state that would result from each record being its first event;
2. for each symbol, chain those outcomes with one lookup per slice to get each slice's initial state;
3. for each slice, emit the events starting from that initial state.
"""

import sys
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tickloom.functions.clock import DAY
from tickloom.functions.columns import extend, aliased_columns
from tickloom.functions.numeric import PRICE_TYPE, price_units
from tickloom.operators.series import Series

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SLICE_KEY_SCHEMA = "symbol string, slice bigint"
_OUTCOMES_SCHEMA = (
    f"{_SLICE_KEY_SCHEMA}, size bigint, record_price array<bigint>,"
    " events array<bigint>, last_price array<bigint>, last_place array<bigint>"
)
_STATE_COLUMNS = ["anchor", "events_before", "skipped_before"]
_INITIAL_STATE_SCHEMA = ", ".join(
    [_SLICE_KEY_SCHEMA, *(f"{name} bigint" for name in _STATE_COLUMNS)]
)
_EVENTS_SCHEMA = (
    "id bigint, symbol string, micros bigint, units bigint,"
    " event_number bigint, direction int, ticks_skipped bigint"
)
_BLOCK_SIZE = 2048
_LOOKAHEAD = 16


def price_move_events(staged: DataFrame, percent: float = 1) -> DataFrame:
    """Return each symbol's first tick and every tick at least ``percent`` away from the previous event."""
    if percent <= 0:
        raise ValueError("percent must be positive")
    move = Fraction(str(percent)) / 100
    ticks = staged.where("price > 0").select(
        "id", "symbol", "recorded_at", *aliased_columns(units=price_units("price"))
    )
    series = Series.over_time(ticks, width=DAY)
    if series.is_sliced:
        slices = series.rows.where(series.busy).groupBy(*series.slice_keys)
        outcomes = slices.applyInArrow(
            lambda table: _compute_slice_outcomes(table, move), _OUTCOMES_SCHEMA
        )
        ordered = outcomes.repartition("symbol").sortWithinPartitions("symbol", "slice")
        states = ordered.mapInArrow(
            lambda batches: _propagate_slice_state(batches, move), _INITIAL_STATE_SCHEMA
        )
        with_state = series.rows.join(states, list(series.slice_keys), "left").fillna(
            0, _STATE_COLUMNS
        )
    else:
        with_state = extend(series.rows, **dict.fromkeys(_STATE_COLUMNS, "0"))
    slices = with_state.groupBy(*series.slice_keys)
    events = slices.applyInArrow(
        lambda table: _extract_slice_events(table, move), _EVENTS_SCHEMA
    )
    price = f"CAST(units * 0.0001BD AS {PRICE_TYPE})"
    return extend(events, recorded_at="timestamp_micros(micros)", price=price).select(
        "id",
        "symbol",
        "event_number",
        "recorded_at",
        "price",
        "direction",
        "ticks_skipped",
    )


def _min_price_change(prices, move: Fraction):
    """Compute ``ceil(prices * move)`` in integer arithmetic, for a scalar or an array."""
    quotient = prices // move.denominator
    remainder = prices % move.denominator
    return quotient * move.numerator - (-remainder * move.numerator) // move.denominator


def _next_event_offsets(prices: np.ndarray, move: Fraction) -> np.ndarray:
    """Return the offset from each index to its next event, or 0 if none is within the lookahead."""
    fits_int64 = move <= 1 and move.denominator < 2**31
    thresholds = _min_price_change(
        prices if fits_int64 else prices.astype(object), move
    )
    offsets = np.zeros(len(prices), np.uint8)
    for offset in range(_LOOKAHEAD, 0, -1):
        is_event = np.abs(prices[offset:] - prices[:-offset]) >= thresholds[:-offset]
        np.putmask(offsets[:-offset], is_event, offset)
    return offsets


def _find_first_breach(
    lows: np.ndarray, highs: np.ndarray, anchor: int, threshold: int
) -> int | None:
    is_breach = (lows <= anchor - threshold) | (highs >= anchor + threshold)
    return int(is_breach.argmax()) if is_breach.any() else None


class _PricePath:
    """A slice's time-ordered prices, indexed for event search.

    Nearby events use precomputed offsets, and min/max statistics skip blocks with no breach.
    An anchor of zero means there is no previous event, so every price meets the threshold.
    """

    def __init__(self, ticks: pa.Table, move: Fraction):
        self.ticks = ticks.sort_by([("recorded_at", "ascending"), ("id", "ascending")])
        self.prices = self.ticks["units"].to_numpy()
        self.move = move
        block_starts = np.arange(0, len(self.prices), _BLOCK_SIZE)
        self.lows = np.minimum.reduceat(self.prices, block_starts)
        self.highs = np.maximum.reduceat(self.prices, block_starts)
        self.ahead = _next_event_offsets(self.prices, move).tobytes()

    def next_event(self, start: int, anchor: int) -> int | None:
        """Return the first index at or after ``start`` whose change from ``anchor`` meets the threshold."""
        threshold = _min_price_change(anchor, self.move)
        next_block = start // _BLOCK_SIZE + 1
        block_prices = self.prices[start : next_block * _BLOCK_SIZE]
        if (
            offset := _find_first_breach(block_prices, block_prices, anchor, threshold)
        ) is not None:
            return start + offset
        block_offset = _find_first_breach(
            self.lows[next_block:], self.highs[next_block:], anchor, threshold
        )
        return (
            None
            if block_offset is None
            else self.next_event((next_block + block_offset) * _BLOCK_SIZE, anchor)
        )

    def event_after(self, index: int) -> int | None:
        """Return the index of the event that follows an event at ``index``, if any."""
        if offset := self.ahead[index]:
            return index + offset
        return self.next_event(index + 1, int(self.prices[index]))

    def records(self) -> list[int]:
        """Return the indices of new highs and lows, until their range ensures a breach for any anchor."""
        highs = np.maximum.accumulate(self.prices)
        lows = np.minimum.accumulate(self.prices)
        indices = []
        for index in np.flatnonzero(np.diff(highs - lows, prepend=-1)).tolist():
            indices.append(index)
            if highs[index] - lows[index] >= 2 * _min_price_change(
                int(highs[index]), self.move
            ):
                break
        return indices


def _compute_slice_outcomes(ticks: pa.Table, move: Fraction) -> pa.Table:
    path = _PricePath(ticks, move)
    record_indices, outcome_cache = path.records(), {}
    # Event chains from different records converge quickly, so memoize the outcome for each index.
    for index in record_indices:
        chain = []
        while index is not None and index not in outcome_cache:
            chain.append(index)
            index = path.event_after(index)
        event_count, last_index = (
            (0, chain[-1]) if index is None else outcome_cache[index]
        )
        for count, event_index in enumerate(reversed(chain), start=event_count + 1):
            outcome_cache[event_index] = (count, last_index)
    event_counts, last_indices = np.array(
        [outcome_cache[index] for index in record_indices]
    ).T
    return pa.table(
        {
            "symbol": ticks["symbol"][:1],
            "slice": ticks["slice"][:1].cast(pa.int64()),
            "size": [len(ticks)],
            "record_price": [path.prices[record_indices]],
            "events": [event_counts],
            "last_price": [path.prices[last_indices]],
            "last_place": [last_indices],
        }
    )


def _propagate_slice_state(
    outcomes: Iterator[pa.RecordBatch], move: Fraction
) -> Iterator[pa.RecordBatch]:
    symbol = None
    anchor = 0
    event_count = 0
    ticks_skipped = 0
    for batch in outcomes:
        initial_states = []
        for outcome in batch.to_pandas().itertuples():
            if outcome.symbol != symbol:
                symbol = outcome.symbol
                anchor = 0
                event_count = 0
                ticks_skipped = 0
            initial_states.append(
                (symbol, outcome.slice, anchor, event_count, ticks_skipped)
            )
            prices = outcome.record_price
            breach_index = _find_first_breach(
                prices, prices, anchor, _min_price_change(anchor, move)
            )
            if breach_index is None:
                ticks_skipped += outcome.size
            else:
                anchor = int(outcome.last_price[breach_index])
                event_count += outcome.events[breach_index]
                ticks_skipped = outcome.size - 1 - outcome.last_place[breach_index]
        yield pa.record_batch(
            list(map(pa.array, zip(*initial_states))),
            ["symbol", "slice", *_STATE_COLUMNS],
        )


def _extract_slice_events(ticks: pa.Table, move: Fraction) -> pa.Table:
    path = _PricePath(ticks, move)
    initial_state = ticks.slice(0, 1).to_pylist()[0]
    event_indices = []
    index = path.next_event(0, initial_state["anchor"])
    while index is not None:
        event_indices.append(index)
        index = path.event_after(index)
    indices = np.array(event_indices, np.int64)
    events = path.ticks.take(indices)
    event_numbers = initial_state["events_before"] + 1 + np.arange(len(indices))
    price_deltas = np.diff(path.prices[indices], prepend=initial_state["anchor"])
    return pa.table(
        {
            "id": events["id"],
            "symbol": events["symbol"],
            "micros": events["recorded_at"].cast(pa.int64()),
            "units": events["units"],
            "event_number": event_numbers,
            "direction": np.where(event_numbers > 1, np.sign(price_deltas), 0).astype(
                np.int32
            ),
            "ticks_skipped": np.diff(
                indices, prepend=-1 - initial_state["skipped_before"]
            )
            - 1,
        }
    )
