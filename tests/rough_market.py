"""Fuzzed market data with small integer prices, so that ties, zeros and missing values are common."""

import random
from collections.abc import Iterator
from math import inf, nan

from barloom.schemas import BAR_VALUE_COLUMNS
from tests.markets import (
    LAST_STORED_DAY,
    make_date,
    file_name,
    build_dirty_tables,
    make_timestamp,
)

# Boundary cases just below and above each lookback window and the frame size.
HISTORY_LENGTHS = [
    0,
    1,
    4,
    5,
    6,
    20,
    21,
    22,
    25,
    26,
    30,
    31,
    60,
    245,
    251,
    252,
    253,
    500,
    504,
    700,
]


def _generate_bar_values(rng: random.Random) -> Iterator[list]:
    """Yield one ticker's bar values, with a random value range, missing rate and repeat probability."""
    min_value = rng.choice([-2, 0, 1, 1])
    max_value = rng.choice([2, 3, 50])
    missing_rates = dict.fromkeys(
        BAR_VALUE_COLUMNS, rng.choice([0, 0, 0.003, 0.02, 0.2])
    )
    if rng.random() < 0.3:
        missing_rates["volume"] = 0.9
    repeat_prob, values = rng.choice([0, 0.5, 0.97]), dict.fromkeys(
        BAR_VALUE_COLUMNS, 1.0
    )
    while True:
        values |= {
            name: float(rng.randint(min_value, max_value))
            for name in values
            if rng.random() > repeat_prob
        }
        yield [
            (
                rng.choice([None, nan, inf, -inf])
                if rng.random() < missing_rates[name]
                else values[name]
            )
            for name in values
        ]


def generate_fuzzed_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate stored and incoming bars with revisions, duplicates and late-arriving files, plus related tables."""
    rng = random.Random(seed)
    next_day = LAST_STORED_DAY + 1
    tickers = [f"T{i}" for i in range(2 * len(HISTORY_LENGTHS))]
    stored_bars, incoming_by_key = [], {}
    for ticker, length in zip(tickers, HISTORY_LENGTHS * 2):
        values = _generate_bar_values(rng)
        for day in range(next_day - length, next_day):
            stored_bars += [
                (ticker, make_date(day), *next(values), make_timestamp(day, n))
                for n in range(rng.choice([1, 1, 2]))
            ]
        for day in range(next_day - 5, next_day + rng.choice([0, 1, 3, 8, 30])):
            for _ in range(rng.choice([0, 1, 1, 3])):
                name, updated_at = file_name(
                    day + rng.choice([0, 0, 0, 1, 5, -1])
                ), make_timestamp(day, rng.randint(0, 1))
                incoming_by_key[name, ticker, updated_at] = (
                    name,
                    ticker,
                    make_date(day),
                    *next(values),
                    updated_at,
                )

    def generate_metrics(days: range, count: int) -> list[tuple]:
        volumes = [None, nan, 5.0, 1e6, 2e6, 9e6]
        return [
            (rng.choice(tickers), make_date(rng.choice(days)), rng.choice(volumes))
            for _ in range(count)
        ]

    incoming_bars = list(incoming_by_key.values())
    file_names = sorted({row[0] for row in incoming_bars})
    return build_dirty_tables() | {
        "daily_bars": stored_bars + stored_bars[::17],
        "bar_drops": incoming_bars + incoming_bars[::7],
        "landed_files": [
            (name, "daily", make_timestamp(next_day + i + rng.randint(0, 3)), None)
            for i, name in enumerate(file_names)
        ],
        "watchlist": [(ticker,) for ticker in rng.choices(tickers, k=70)],
        "ticker_master": [
            (
                ticker,
                None,
                rng.choice(["Common Stock", "common stock", "Fund", None]),
                rng.choice([None, "n", "y"]),
            )
            for ticker in rng.choices(tickers, k=90)
        ],
        "ticker_metrics": generate_metrics(range(0, 781, 30), 400),
        "metrics_feed": generate_metrics(range(778, 785), 60),
    }
