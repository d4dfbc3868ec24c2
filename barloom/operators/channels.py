"""Per-bar input channels for training sequences, defined as indicators for ``add_indicators``."""

from collections.abc import Callable
from functools import partial

from barloom.functions.numeric import change, safe_divide, log_change, zscore
from barloom.operators.history import Formulas, History
from barloom.operators.indicators import BARS_PER_MONTH

VOLUME_OR_ZERO = "coalesce(volume, 0)"


def log_return(history: History, align: str = "forward") -> Formulas:
    """Compute the log return of the adjusted close, to the next bar or from the previous one.

    The ``"forward"`` return on a frame's last bar leaks that frame's label, so train on ``"backward"``.
    """
    if align == "forward":
        return {"log_return": log_change(history.lead("closeadj"), "closeadj")}
    if align == "backward":
        return {"log_return": log_change("closeadj", history.lag("closeadj"))}
    raise ValueError(f"align must be 'forward' or 'backward', got {align!r}")


def _volume_z(over: Callable[[str], str]) -> Formulas:
    mean = over(f"avg({VOLUME_OR_ZERO})")
    stddev = over(f"stddev({VOLUME_OR_ZERO})")
    return {"volume_z": f"coalesce({zscore(VOLUME_OR_ZERO, mean, stddev)}, 0)"}


def history_zscore(history: History) -> Formulas:
    """Compute the volume z-score over the full history. NULL volumes count as 0; zero variance gives 0."""
    return _volume_z(history.overall)


def running_zscore(history: History) -> Formulas:
    """Like ``history_zscore``, but over an expanding window ending at the current bar."""
    return _volume_z(history.so_far)


def rebase_to_first(history: History) -> Formulas:
    """Divide the adjusted close by its value on the ticker's first bar, even if that value is NULL."""
    return {"price_norm": safe_divide("closeadj", history.so_far("first(closeadj)"))}


def simple_return(history: History) -> Formulas:
    """Compute the close-to-close return from the previous bar, without forward-filling."""
    return {"simple_return": change("close", history.lag("close"))}


def volume_delta(history: History, bars: int = BARS_PER_MONTH) -> Formulas:
    """Compute the volume minus its rolling mean over the last ``bars`` bars."""
    return {"volume_delta": f"volume - {history.rolling('avg', 'volume', bars)}"}


def rebase_to_mean(history: History) -> Formulas:
    """Divide the close by its mean over the ticker's full history."""
    return {"price_norm": safe_divide("close", history.overall("avg(close)"))}


def next_bar(history: History) -> Formulas:
    """Return the current adjusted close, plus the adjusted close and date of the ticker's next bar."""
    return {
        "close_now": "closeadj",
        "next_closeadj": history.lead("closeadj"),
        "next_date": history.lead("date"),
    }


_backward_log_return = partial(log_return, align="backward")

# Channel sets for a frame, ordered from most lookahead to none.
FORWARD_CHANNELS = (log_return, history_zscore, rebase_to_first)
BACKWARD_CHANNELS = (_backward_log_return, history_zscore, rebase_to_first)
CAUSAL_CHANNELS = (_backward_log_return, running_zscore, rebase_to_first)
ALIGNMENTS = {
    "forward": FORWARD_CHANNELS,
    "backward": BACKWARD_CHANNELS,
    "causal": CAUSAL_CHANNELS,
}

SLIDING_CHANNELS = (simple_return, volume_delta, rebase_to_mean)
