"""Generate adversarial synthetic market data that still conforms to the schemas.

One hot symbol accounts for over a third of the rows, timestamps are coarse-grained so that ties
and exact threshold values are common, and every column includes nulls and extreme values. All
corrupted messages are synthetic.
"""

import math
from datetime import timedelta
from pathlib import Path
from random import Random

from tests.builders import (
    INFINITY,
    NAN,
    utc_timestamp,
    make_message,
    make_payload,
    make_tick,
    encode_varint,
    write_dataset,
)
from tickloom.schemas import LOADER_GROUP

HOT_SYMBOL = "ZORVAX"
LISTED_PRICES = {
    HOT_SYMBOL: 100.0,
    "AAA": 50.0,
    "aaa": 0.0123,
    "É/=,'": 7.0,
    "😀" * 10: 3e7,
    "ZERO": 0.0,
}
LISTED_PRICES |= {"ELEVENCHARS": 20.0, "\uffff": 12.34565, "SILENT": 1.0}
SYMBOLS = (
    [HOT_SYMBOL] * 6
    + [s for s in LISTED_PRICES if s != "SILENT"]
    + ["", "AAA ", "UNLISTED"]
)

EDGE_CASE_DOUBLES = [
    None,
    NAN,
    INFINITY,
    -INFINITY,
    0.0,
    -0.0,
    -1.0,
    0.00004,
    0.00005,
    0.00015,
]
EDGE_CASE_DOUBLES += [
    1e20,
    99999999999999.9,
    99999999999999.96,
    123456789012.3455,
    1.000049999999995,
]
EDGE_CASE_VOLUMES = [None, 0, -5, 2**63 - 1, -(2**63)]
EDGE_CASE_TIMES = [
    "1969-12-31 23:59:59.999999",
    "1970-01-01 00:00",
    "1901-05-05 05:05:05.5",
]
EDGE_CASE_TIMES += [
    "01-23 18:30",
    "01-23 18:29:59.999",
    "01-22 18:30",
    "01-30 17:30",
    "02-02 10:00",
]

# Trading sessions as (start, duration in hours). They cross midnight and both lookback boundaries.
SESSIONS = [
    ("01-22 17:00", 3),
    ("01-23 16:00", 12),
    ("01-25 20:00", 6),
    ("01-28 20:00", 8),
]
SESSIONS += [("01-29 16:00", 4), ("01-30 15:00", 5)]
HOT_TIMESTAMP = utc_timestamp("01-29 17:00")


def _maybe_edge_case(rng: Random, default, edge_cases: list, rate: float = 0.03):
    return rng.choice(edge_cases) if rng.random() < rate else default


def _random_time(rng: Random):
    start, hours = rng.choices(SESSIONS, [hours for _, hours in SESSIONS])[0]
    jitter = rng.choice([0, 0, 0, 1, 1000, 120_000, rng.randrange(60_000_000)])
    time = utc_timestamp(start) + timedelta(
        minutes=rng.randrange(hours * 60), microseconds=jitter
    )
    return utc_timestamp(_maybe_edge_case(rng, time, EDGE_CASE_TIMES, 0.01))


def _random_price(rng: Random, symbol: str, time) -> float:
    wave = math.sin(time.timestamp() // 3600 * (1 + len(symbol) % 2))
    noise = 0 if time.hour % 3 == 0 else rng.randint(-3, 3) / 250
    jump = _maybe_edge_case(rng, 1, [0.5, 0.9, 1.1, 1.1001, 1.25, 10])
    return round(
        (LISTED_PRICES.get(symbol) or 5.0) * (1 + round(wave / 20, 2) + noise) * jump, 5
    )


def _random_tick(rng: Random, tick_id: int, is_hot_key: bool) -> dict:
    symbol, time = (
        (HOT_SYMBOL, HOT_TIMESTAMP)
        if is_hot_key
        else (rng.choice(SYMBOLS), _random_time(rng))
    )
    price = _random_price(rng, symbol, time)
    prev_close = LISTED_PRICES.get(symbol) or 5.0
    delay = (
        1
        if is_hot_key
        else rng.choice([0, 1, 1, 1, 10, 60, 60.000001, 600, 4200, 90000, -5])
    )
    measures = {
        "price": price,
        "change": price - prev_close,
        "change_percent": (price - prev_close) / prev_close * 100,
        "open_price": prev_close,
        "high": price * 1.01,
        "low": price * 0.99,
        "prev_close": prev_close,
    }
    return make_tick(
        tick_id,
        _maybe_edge_case(rng, symbol, [None], 0.01),
        _maybe_edge_case(rng, time, [None], 0.01),
        stored=_maybe_edge_case(rng, time + timedelta(seconds=delay), [None]),
        volume=_maybe_edge_case(rng, rng.randint(1, 1000), EDGE_CASE_VOLUMES),
        **{
            name: _maybe_edge_case(rng, value, EDGE_CASE_DOUBLES)
            for name, value in measures.items()
        },
    )


def _corrupt_payload(rng: Random, payload: bytes) -> bytes | None:
    position = rng.randrange(len(payload))
    return rng.choice(
        [
            None,
            b"",
            b"not a tick",
            payload[:position],
            payload + b"trailing",
            payload[:position] + bytes([rng.randrange(256)]) + payload[position + 1 :],
            payload[:5] + b"\xff" * 11 + payload[5:],
            payload[:5] + encode_varint(-3) + payload[6:],
            payload[:5] + encode_varint(2**62) + payload[6:],
            make_payload(time=rng.choice([2**63 - 1, -(2**63), 253_402_300_800_000])),
        ]
    )


def _random_messages(rng: Random, ticks: list[dict]) -> list[dict]:
    offsets = {0: 0, 1: 5_000_000_000, 2: 2**20 - 300, 7: 61}
    messages = []
    for row in ticks:
        time = row["timestamp"]
        if time is None or rng.random() < 0.5:
            continue
        fields = {k: v for k, v in row.items() if v is not None} | {
            "open": row["open_price"]
        }
        overrides = [{"price": 77.0}, {"symbol": "LOST"}, {"venue": "XÉ"}]
        fields |= _maybe_edge_case(rng, {}, overrides, 0.2)
        schema_id = _maybe_edge_case(rng, 1, [2, 3, 2**32 - 1], 0.15)
        payload = make_payload(time=time, schema_id=schema_id, **fields)
        if rng.random() < 0.1:
            payload = _corrupt_payload(rng, payload)
        partition = rng.choice([0, 1, 2, 2, 2, 7])
        key = rng.choice([None, b"", b"\xff", b"\x01", (row["symbol"] or "").encode()])
        sent_at = time + timedelta(seconds=rng.choice([0, 0, 1, -59, 540]))
        for _ in range(rng.choice([1, 1, 1, 2])):
            messages.append(
                make_message(offsets[partition], payload, partition, sent_at, key)
            )
            offsets[partition] += _maybe_edge_case(rng, 1, [2, 3, 62, 63, 2000], 0.1)
    return messages


def _random_commits(rng: Random, messages: list[dict]) -> list[dict]:
    commits = []
    for _ in range(300):
        group = rng.choice([LOADER_GROUP, LOADER_GROUP.upper(), ""])
        message = rng.choice(messages)
        partition = message["partition"]
        offset = message["offset"] + rng.randint(0, 1)
        commit = {
            "consumer_group": group,
            "partition": 99 if (group, partition) == (LOADER_GROUP, 7) else partition,
            "next_offset": _maybe_edge_case(rng, offset, [0, 2**40], 0.1),
            "committed_at": _random_time(rng).replace(
                minute=0, second=0, microsecond=0
            ),
        }
        commits += [commit] * rng.choice([1, 1, 2])
    return commits


def _random_quote(rng: Random, is_hot_key: bool) -> dict:
    row = _random_tick(rng, 0, is_hot_key)
    return row | {"quoted_at": row["timestamp"], "open": row["open_price"]}


def write_adversarial_dataset(
    directory: Path, seed: int, crowded_share: float = 0.0, num_ticks: int = 4000
) -> str:
    """Write the dataset. ``crowded_share`` of its ticks and quotes share a symbol and timestamp."""
    rng = Random(seed)
    tick_ids = [
        n * rng.choice([1, 1, 1, -1, 2**40 + 1]) for n in range(1, num_ticks + 1)
    ]
    ticks = [
        _random_tick(rng, tick_id, rng.random() < crowded_share) for tick_id in tick_ids
    ]
    messages = _random_messages(rng, ticks)
    return write_dataset(
        directory,
        stock_prices=ticks,
        tick_messages=messages,
        raw_quotes=[
            _random_quote(rng, rng.random() < crowded_share)
            for _ in range(num_ticks // 2)
        ],
        symbol_lookup=[
            {"symbol": s, "prev_close": prev_close}
            for s, prev_close in LISTED_PRICES.items()
        ],
        consumer_commits=_random_commits(rng, messages),
    )
