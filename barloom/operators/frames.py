"""Split each ticker's history into consecutive, non-overlapping frames and build labelled samples."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from barloom.functions.columns import to_named_columns
from barloom.functions.numeric import log_change
from barloom.functions.tensors import collect_tensor
from barloom.operators.channels import BACKWARD_CHANNELS, FORWARD_CHANNELS, next_bar
from barloom.operators.history import (
    Formulas,
    History,
    Indicator,
    add_indicators,
    get_latest_bars,
)
from barloom.schemas import FRAME_CHANNELS, BAR_KEYS, SAMPLE_KEYS, TRADING_DAYS_PER_YEAR

FRAME_COLUMNS = [*BAR_KEYS, *FRAME_CHANNELS, "frame_id", "pos", "is_remainder"]

_TENSOR_EXPR = collect_tensor(FRAME_CHANNELS, "float")
_NEXT_BAR_COLUMNS = list(next_bar(History()))


def frame_numbers(history: History, size: int = TRADING_DAYS_PER_YEAR) -> Formulas:
    """Compute each bar's zero-based ``frame_id`` and ``pos``, starting at the ticker's oldest bar.

    ``is_remainder`` flags the trailing bars that do not fill a frame.
    """
    if size < 1:
        raise ValueError(f"a frame needs at least one bar, got {size}")
    index = f"({history.bar_number()} - 1)"
    return {
        "frame_id": f"{index} div {size}",
        "pos": f"{index} % {size}",
        "is_remainder": f"{index} div {size} = {history.overall('count(*)')} div {size}",
    }


def assign_frames(
    bars: DataFrame, size: int = TRADING_DAYS_PER_YEAR, *indicators: Indicator
) -> DataFrame:
    """Assign each bar to a frame. Tickers with fewer than ``size`` bars are dropped entirely."""
    numbered_df = add_indicators(bars, *indicators, partial(frame_numbers, size=size))
    return numbered_df.where("frame_id > 0 OR NOT is_remainder")


def build_frames(
    bars: DataFrame,
    size: int = TRADING_DAYS_PER_YEAR,
    channels: Sequence[Indicator] = FORWARD_CHANNELS,
) -> DataFrame:
    """Compute the three channels over each ticker's full history and split it into frames and a remainder."""
    return assign_frames(bars, size, *channels).selectExpr(*FRAME_COLUMNS)


def filter_complete_frames(
    frames_df: DataFrame, size: int = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Keep the rows of non-remainder frames that have exactly ``size`` rows."""
    counted_df = frames_df.where("NOT is_remainder").selectExpr(
        "*", "count(*) OVER (PARTITION BY ticker, frame_id) AS _rows"
    )
    return counted_df.where(f"_rows = {size}").drop("_rows")


def attach_next_bar(df: DataFrame, bars: DataFrame) -> DataFrame:
    """Add ``close_now``, ``next_closeadj`` and ``next_date``. The next bar may be outside the frame."""
    next_bar_df = add_indicators(bars, next_bar).select(*BAR_KEYS, *_NEXT_BAR_COLUMNS)
    return df.join(next_bar_df, BAR_KEYS, "left")


def build_frame_tensors(
    frames_df: DataFrame,
    size: int = TRADING_DAYS_PER_YEAR,
    last_bar_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per complete frame with its date range, float32 tensor ``x`` and ``last_bar_columns``."""
    aggregations = to_named_columns(
        start_date="min(date)",
        end_date="max(date)",
        x=_TENSOR_EXPR,
        **{name: f"max_by({name}, date)" for name in last_bar_columns},
        _rows="count(*)",
    )
    tensors_df = (
        frames_df.where("NOT is_remainder").groupBy(*SAMPLE_KEYS).agg(*aggregations)
    )
    return tensors_df.where(f"_rows = {size}").drop("_rows")


def label_tensors(tensors_df: DataFrame) -> DataFrame:
    """Label each frame with the log return to its next bar, dropping frames with a NULL label."""
    label_expr = f"float({log_change('next_closeadj', 'close_now')}) AS y"
    samples_df = tensors_df.selectExpr(
        *SAMPLE_KEYS,
        "start_date",
        "end_date",
        "next_date AS target_date",
        "x",
        label_expr,
    )
    return samples_df.where("y IS NOT NULL")


def build_labelled_tensors(
    frames_df: DataFrame, size: int = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Build labelled samples from frame rows that already have the ``next_bar`` columns."""
    return label_tensors(build_frame_tensors(frames_df, size, _NEXT_BAR_COLUMNS))


def training_set(
    bars: DataFrame,
    size: int = TRADING_DAYS_PER_YEAR,
    channels: Sequence[Indicator] = FORWARD_CHANNELS,
) -> DataFrame:
    """Build one labelled tensor per complete frame directly from ``bars``, with one shuffle and no join."""
    return build_labelled_tensors(assign_frames(bars, size, *channels, next_bar), size)


def label_frames(
    frames_df: DataFrame, bars: DataFrame, size: int = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Build the training set from stored frames. Only each frame's last bar is joined to ``bars``."""
    tensors_df = build_frame_tensors(frames_df, size).selectExpr(
        "*", "end_date AS date"
    )
    return label_tensors(attach_next_bar(tensors_df, bars))


def get_latest_windows(
    bars: DataFrame,
    size: int = TRADING_DAYS_PER_YEAR,
    channels: Sequence[Indicator] = BACKWARD_CHANNELS,
) -> DataFrame:
    """Return a tensor of each ticker's latest ``size`` bars, skipping tickers that have fewer."""
    latest_df = get_latest_bars(bars, size, *channels)
    tensors_df = latest_df.groupBy("ticker").agg(
        *to_named_columns(end_date="max(date)", x=collect_tensor(FRAME_CHANNELS))
    )
    return tensors_df.where(f"size(x) = {size}")
