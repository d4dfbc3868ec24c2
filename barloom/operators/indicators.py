"""Technical indicators and forward-looking targets for ``add_indicators``.

Each returns a mapping of column names to SQL expressions. Lookbacks are measured in bars, standard
deviations use the sample formula, and NULLs propagate. A nonzero value divided by 0 is infinite,
and 0 / 0 is NULL.
"""

from collections.abc import Sequence

from barloom.functions import scans
from barloom.functions.numeric import (
    change,
    relative_distance,
    safe_divide,
    number,
    zscore,
)
from barloom.operators.history import Formulas, History

BARS_PER_MONTH = 21
OVERSOLD_ZSCORE = -2.0

_RANGE = "high - low"
_BODY = "abs(close - open)"
_UPPER_WICK = "high - greatest(open, close)"
_LOWER_WICK = "least(open, close) - low"


def _change(
    history: History, value: str = "close", bars: int = 1, fill: bool = True
) -> str:
    series = history.filled(value) if fill else value
    return change(series, history.lag(series, bars))


def _zscore(history: History, value: str, bars: int) -> str:
    mean, stddev = (
        history.rolling(statistic, value, bars) for statistic in ("avg", "stddev")
    )
    return zscore(value, mean, stddev)


def returns(
    history: History, periods: Sequence[int] = (1, 5, 21), fill: bool = True
) -> Formulas:
    """Compute simple returns of the unadjusted close. With ``fill``, NULL closes are forward-filled."""
    return {f"ret_{bars}d": _change(history, "close", bars, fill) for bars in periods}


def price_ratios(history: History) -> Formulas:
    """Compute the high/low and close/open ratios."""
    return {
        "hl_ratio": safe_divide("high", "low"),
        "co_ratio": safe_divide("close", "open"),
    }


def bar_range(history: History) -> Formulas:
    """Compute the high-low range and its ratio to the open. ``true_range`` ignores the previous close."""
    return {
        "true_range": _RANGE,
        "candle_range": _RANGE,
        "range_pct": safe_divide(_RANGE, "open"),
    }


def candle_parts(history: History) -> Formulas:
    """Compute the candle's body and wick sizes. Inconsistent prices produce a negative wick."""
    return {"body_size": _BODY, "upper_wick": _UPPER_WICK, "lower_wick": _LOWER_WICK}


def candle_shares(history: History) -> Formulas:
    """Compute the body and wicks as fractions of the range; NULL for a flat bar."""
    return {
        "body_pct_of_range": safe_divide(_BODY, _RANGE),
        "upper_wick_pct": safe_divide(_UPPER_WICK, _RANGE),
        "lower_wick_pct": safe_divide(_LOWER_WICK, _RANGE),
    }


def opening_gap(history: History) -> Formulas:
    """Compute the gap from the previous close to the current open, without forward-filling."""
    prev_close = history.lag("close")
    return {
        "prev_close": prev_close,
        "gap_open": f"open - {prev_close}",
        "gap_pct": relative_distance("open", prev_close),
    }


def dollar_volume(history: History) -> Formulas:
    """Compute the traded value at the closing price."""
    return {"dollar_volume": "close * volume"}


def volume_change(history: History) -> Formulas:
    """Compute the relative change in volume from the previous bar; infinite when it rises from zero."""
    return {"volume_pct_change_1d": _change(history, "volume")}


def volume_zscore(history: History, bars: int = BARS_PER_MONTH) -> Formulas:
    """Compute the rolling z-score of volume; NULL if volume is constant over the window."""
    return {f"vol_zscore_{bars}d": _zscore(history, "volume", bars)}


def volatility(history: History, lengths: Sequence[int] = (5, 21)) -> Formulas:
    """Compute the rolling standard deviation of daily returns, not annualised."""
    return {
        f"ret_std_{n}d": history.rolling("stddev", _change(history), n) for n in lengths
    }


def atr(history: History, bars: int = 14) -> Formulas:
    """Compute the simple moving average of the daily high-low range."""
    return {f"atr_{bars}d": history.rolling("avg", _RANGE, bars)}


def sma(history: History, lengths: Sequence[int] = (5, 21)) -> Formulas:
    """Compute simple moving averages of the close."""
    return {f"sma_{bars}": history.rolling("avg", "close", bars) for bars in lengths}


def price_vs_sma(history: History, bars: int = BARS_PER_MONTH) -> Formulas:
    """Compute the close's distance above its moving average, as a fraction of that average."""
    return {
        f"price_vs_sma_{bars}": relative_distance(
            "close", history.rolling("avg", "close", bars)
        )
    }


def sma_slope(history: History, bars: int = BARS_PER_MONTH, over: int = 5) -> Formulas:
    """Compute the total change in the moving average across the last ``over`` bars."""
    mean = history.rolling("avg", "close", bars)
    return {f"sma_{bars}_slope": f"{mean} - {history.lag(mean, over)}"}


def ema(history: History, spans: Sequence[int] = (12, 26)) -> Formulas:
    """Compute EMAs of the close with smoothing factor ``2 / (span + 1)`` and no warm-up period.

    An EMA is carried forward across NULL closes, while the weight of its previous value keeps decaying.
    """
    return {
        f"ema_{span}": f"{history.scan(scans.ema, 'close', span)}.average"
        for span in spans
    }


def macd(
    history: History,
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
    resume: bool = False,
) -> Formulas:
    """Compute the fast and slow EMAs, MACD line, signal line and histogram.

    With ``resume``, the EMAs are seeded from the existing values on each ticker's first row.
    """
    state_columns = (f"ema_{fast}", f"ema_{slow}", "macd_signal")
    scan = history.scan(
        scans.macd, "close", (fast, slow, signal), *(state_columns if resume else ())
    )
    macd_line = f"({scan}.fast - {scan}.slow)"
    return {
        state_columns[0]: f"{scan}.fast",
        state_columns[1]: f"{scan}.slow",
        "macd": macd_line,
        "macd_signal": f"{scan}.signal",
        "macd_hist": f"{macd_line} - {scan}.signal",
    }


def close_zscore(history: History, bars: int = BARS_PER_MONTH) -> Formulas:
    """Compute the rolling mean, standard deviation and z-score of the close."""
    return {
        f"close_mean_{bars}d": history.rolling("avg", "close", bars),
        f"close_std_{bars}d": history.rolling("stddev", "close", bars),
        f"close_zscore_{bars}d": _zscore(history, "close", bars),
    }


def return_zscore(history: History, bars: int = BARS_PER_MONTH) -> Formulas:
    """Scale the daily return by its rolling standard deviation. The mean is not subtracted."""
    daily_return = _change(history)
    stddev = history.rolling("stddev", daily_return, bars)
    return {
        f"ret_1d_std_{bars}d": stddev,
        f"ret_1d_zscore_{bars}d": safe_divide(daily_return, stddev),
    }


def rolling_rank(history: History, bars: int = BARS_PER_MONTH) -> Formulas:
    """Compute the rolling percentile rank of the daily return, from 0 to 1. Ties take the highest rank."""
    return {f"ret_1d_rank_{bars}d": history.rolling("rank", _change(history), bars)}


def drawdown(history: History, bars: int = BARS_PER_MONTH) -> Formulas:
    """Compute the rolling maximum close and the drawdown from it."""
    peak = history.rolling("max", "close", bars)
    return {
        f"rolling_max_{bars}d": peak,
        f"price_pct_from_rolling_max_{bars}d": relative_distance("close", peak),
    }


def mean_reversion_flag(
    history: History, below: float = OVERSOLD_ZSCORE, bars: int = BARS_PER_MONTH
) -> Formulas:
    """Flag bars with 1 if the close's z-score is strictly less than ``below``, otherwise 0."""
    is_oversold = f"{_zscore(history, 'close', bars)} < {number(below)}"
    return {"mean_reversion_flag": f"if({is_oversold}, 1, 0)"}


def forward_returns(history: History, horizons: Sequence[int] = (1, 5)) -> Formulas:
    """Compute forward returns of the close for each horizon, without forward-filling."""
    return {
        f"ret_{bars}d_f": change(history.lead("close", bars), "close")
        for bars in horizons
    }


def direction_label(history: History, horizon: int = 5) -> Formulas:
    """Label bars 1.0 if the forward return is positive, 0.0 if it is not, and NULL if it is NULL."""
    forward_return = change(history.lead("close", horizon), "close")
    return {f"label_{horizon}d_up": f"double({forward_return} > 0)"}


def rolling_statistics(history: History, bars: int) -> Formulas:
    """Compute the SMA, close z-score, drawdown, volatility and return rank over the same lookback."""
    daily_return = _change(history)
    return {
        f"sma_{bars}": history.rolling("avg", "close", bars),
        f"close_zscore_{bars}d": _zscore(history, "close", bars),
        f"drawdown_{bars}d": relative_distance(
            "close", history.rolling("max", "close", bars)
        ),
        f"ret_std_{bars}d": history.rolling("stddev", daily_return, bars),
        f"ret_rank_{bars}d": history.rolling("rank", daily_return, bars),
    }
