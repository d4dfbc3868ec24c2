"""Vectorised scans over ticker histories, for calculations that are impossible or slow as window aggregates.

An exponential moving average (EMA) is a recurrence, and Spark re-aggregates a sliding frame for every row.
A scan is an Arrow UDF applied directly to a window's sorted output: only its input columns are serialized
to Python, many tickers share one batch, and no additional shuffle or sort is needed.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

# A kernel takes the bar numbers and input columns of complete ticker histories, with NULL encoded as NaN.
Kernel = Callable[..., list[np.ndarray]]

# Windows are reduced in chunks of about this many values so that each chunk fits in the CPU cache.
_CHUNK_VALUES = 1 << 16


def _rebatch_by_ticker(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[np.ndarray]:
    """Rebatch rows so that no ticker spans two batches. The first column must be the per-ticker bar number."""
    buffer = None
    for batch in batches:
        columns = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch], float
        )
        buffer = columns if buffer is None else np.hstack([buffer, columns])
        is_first_bar = buffer[0] == 1
        if not (is_first_bar | (np.diff(buffer[0], prepend=0) == 1)).all():
            raise RuntimeError(
                "a scan needs each ticker's bars together and in date order"
            )
        last_ticker_start = np.flatnonzero(is_first_bar).max(initial=0)
        if last_ticker_start:
            yield buffer[:, :last_ticker_start]
            buffer = buffer[:, last_ticker_start:]
    if buffer is not None and buffer.size:
        yield buffer


def _scan(
    kernel: Kernel, output_fields: list[str], bar_number: str, *input_exprs: str
) -> Column:
    def apply_kernel(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in _rebatch_by_ticker(batches):
            results = [
                pa.array(values, from_pandas=True) for values in kernel(*columns)
            ]
            yield pa.StructArray.from_arrays(results, output_fields)

    # Each result depends on preceding rows, so mark the UDF nondeterministic to prevent filter pushdown.
    udf = F.arrow_udf(
        apply_kernel, ", ".join(f"{name} double" for name in output_fields)
    ).asNondeterministic()
    return udf(bar_number, *map(F.expr, input_exprs))


def _compute_ema(bar_number: np.ndarray, values: np.ndarray, span: float) -> np.ndarray:
    """Compute the EMA for all tickers in a batch at once.

    The offset of the EMA from the value follows ``offset = decay * (previous offset - change in value)``.
    This recurrence is solved by recursive doubling, and stays exactly 0 while the values are constant.
    """
    alpha = 2 / (span + 1)
    is_valid = np.isfinite(values)
    valid_idx = np.flatnonzero(is_valid)
    if not valid_idx.size:
        return np.full(len(values), np.nan)
    ticker_ids = np.cumsum(bar_number == 1)
    is_same_ticker = np.diff(ticker_ids[valid_idx], prepend=0) == 0
    old_weight = (1 - alpha) ** np.diff(valid_idx, prepend=0)
    decay = np.where(is_same_ticker, old_weight / (old_weight + alpha), 0)
    offset = -decay * np.diff(values[valid_idx], prepend=0)
    stride = 1
    while decay.any():
        offset[stride:] += decay[stride:] * offset[:-stride]
        decay[stride:] *= decay[:-stride]
        stride *= 2
    last_valid = np.cumsum(is_valid) - 1
    has_started = (last_valid >= 0) & (ticker_ids[valid_idx][last_valid] == ticker_ids)
    return np.where(has_started, (values[valid_idx] + offset)[last_valid], np.nan)


def ema(bar_number: str, value: str, span: float) -> Column:
    """Return a struct with the EMA as ``average``, seeded with the first value and forward-filled over gaps."""
    return _scan(
        lambda *columns: [_compute_ema(*columns, span)], ["average"], bar_number, value
    )


def _macd_kernel(
    spans: tuple[int, ...],
    bar_number: np.ndarray,
    values: np.ndarray,
    *seeds: np.ndarray,
) -> list[np.ndarray]:
    def compute_seeded_ema(index: int, series: np.ndarray) -> np.ndarray:
        if seeds:
            series = np.where(
                (bar_number == 1) & ~np.isnan(seeds[index]), seeds[index], series
            )
        return _compute_ema(bar_number, series, spans[index])

    fast = compute_seeded_ema(0, values)
    slow = compute_seeded_ema(1, values)
    return [fast, slow, compute_seeded_ema(2, fast - slow)]


def macd(
    bar_number: str, value: str, spans: tuple[int, int, int], *seeds: str
) -> Column:
    """Return a struct of the ``fast`` and ``slow`` EMAs and the ``signal`` EMA of their difference.

    The three optional ``seeds``, where non-null on a ticker's first row, resume previously computed EMAs.
    """
    return _scan(
        partial(_macd_kernel, spans),
        ["fast", "slow", "signal"],
        bar_number,
        value,
        *seeds,
    )


def _rolling_kernel(
    bars: int, bar_number: np.ndarray, values: np.ndarray
) -> list[np.ndarray]:
    values = np.where(np.isfinite(values), values, np.nan)
    windows = sliding_window_view(
        np.concatenate([np.full(bars - 1, np.nan), values]), bars
    )
    results = np.full((4, len(values)), np.nan)
    window_ends = np.flatnonzero(bar_number >= bars)
    for chunk_idx in np.array_split(
        window_ends, len(window_ends) * bars // _CHUNK_VALUES + 1
    ):
        chunk = windows[chunk_idx]
        window_max = chunk.max(axis=1)
        # Subtract the latest value so the variance is numerically stable, and exactly 0 for a constant window.
        chunk -= values[chunk_idx, None]
        total = chunk.sum(axis=1)
        sum_squared_dev = np.einsum("ij,ij->i", chunk, chunk) - total * total / bars
        rank = (np.count_nonzero(chunk <= 0, axis=1) - 1) / (bars - 1)
        stats = [
            values[chunk_idx] + total / bars,
            np.sqrt(sum_squared_dev / (bars - 1)),
            window_max,
            rank,
        ]
        results[:, chunk_idx] = np.where(np.isnan(total), np.nan, stats)
    return list(results)


def rolling(bar_number: str, value: str, bars: int) -> Column:
    """Return a struct of ``avg``, ``stddev``, ``max`` and ``rank`` over a rolling window of two or more bars."""
    return _scan(
        partial(_rolling_kernel, bars),
        ["avg", "stddev", "max", "rank"],
        bar_number,
        value,
    )
