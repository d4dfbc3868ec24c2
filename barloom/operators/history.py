"""Add indicators to bars, computing each shared window expression or scan only once."""

import re
from collections import defaultdict
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame

from barloom.functions import scans, windows
from barloom.functions.columns import to_select_exprs
from barloom.functions.text import quoted

# Spark re-aggregates a sliding window frame for every row. Above this size, an Arrow scan is cheaper.
MAX_NATIVE_WINDOW_SIZE = 64


def _get_dependency_depth(*inputs: object) -> int:
    """Return one more than the depth of the deepest helper column referenced in ``inputs``."""
    return 1 + max(
        map(int, re.findall(r"\b_(?:window|scan)(\d+)_", str(inputs))), default=0
    )


class History:
    """Registry of the per-ticker window expressions and scans that formulas depend on.

    Each window or scan method registers a computation and returns SQL referencing its helper column.
    Independent computations share a single pass over the bars.
    """

    def __init__(self) -> None:
        self._windows: dict[int, dict[str, str]] = defaultdict(dict)
        self._scans: dict[int, dict[tuple, str]] = defaultdict(dict)

    def _window(self, expression: str) -> str:
        depth = _get_dependency_depth(expression)
        return self._windows[depth].setdefault(
            expression, f"_window{depth}_{len(self._windows[depth])}"
        )

    def scan(self, func: Callable[..., Column], *args: object) -> str:
        """Register a call to a ``functions.scans`` function and return the name of its struct column."""
        call = (func, self.bar_number(), *args)
        depth = _get_dependency_depth(*call[1:])
        return self._scans[depth].setdefault(
            call, f"_scan{depth}_{len(self._scans[depth])}"
        )

    def bar_number(self) -> str:
        """Return the bar's one-based row number within its ticker."""
        return self._window(windows.BAR_NUMBER)

    def bars_after(self) -> str:
        """Return the number of later bars for the same ticker."""
        return f"({self.overall('count(*)')} - {self.bar_number()})"

    def lag(self, value: str, bars: int = 1) -> str:
        """Return ``value`` from ``bars`` bars earlier."""
        return self._window(windows.lag(value, bars))

    def lead(self, value: str, bars: int = 1) -> str:
        """Return ``value`` from ``bars`` bars later."""
        return self._window(windows.lead(value, bars))

    def so_far(self, aggregate: str) -> str:
        """Evaluate ``aggregate`` over an expanding window up to and including the current bar."""
        return self._window(windows.so_far(aggregate))

    def overall(self, aggregate: str) -> str:
        """Evaluate ``aggregate`` over the ticker's full history, including later bars."""
        return self._window(windows.overall(aggregate))

    def filled(self, value: str) -> str:
        """Forward-fill NULLs in ``value`` with the last non-null value."""
        return self.so_far(f"last({value}, true)")

    def rolling(self, statistic: str, value: str, bars: int) -> str:
        """Return the ``avg``, ``stddev``, ``max`` or ``rank`` of the last ``bars`` values, if all are finite."""
        if bars < 1:
            raise ValueError(f"a window needs at least one bar, got {bars}")
        if statistic not in ("avg", "stddev", "max", "rank"):
            raise ValueError(f"unknown rolling statistic {statistic!r}")
        if bars > MAX_NATIVE_WINDOW_SIZE:
            return f"{self.scan(scans.rolling, value, bars)}.{statistic}"
        if statistic == "rank":
            return self._window(windows.rolling_rank(value, bars))
        return self._window(windows.rolling(statistic, value, bars))

    def _with_scans(self, bars: DataFrame, depth: int) -> DataFrame:
        calls = self._scans[depth].items()
        return bars.withColumns({name: func(*args) for (func, *args), name in calls})

    def add(self, bars: DataFrame, formulas: Mapping[str, str]) -> DataFrame:
        """Add a column to ``bars`` for each formula, replacing any column of the same name."""
        output_exprs = {name: quoted(name) for name in bars.columns} | dict(formulas)
        # Spark reshuffles after a scan, so defer scans until a window depends on one, or until the end.
        pending_scan_depths = sorted(self._scans)
        for depth, window_columns in sorted(self._windows.items()):
            while (
                pending_scan_depths
                and pending_scan_depths[0] < depth
                and any("_scan" in sql for sql in window_columns)
            ):
                bars = self._with_scans(bars, pending_scan_depths.pop(0))
            bars = bars.selectExpr(
                "*", *(f"{sql} AS {name}" for sql, name in window_columns.items())
            )
        for depth in pending_scan_depths:
            bars = self._with_scans(bars, depth)
        return bars.selectExpr(*to_select_exprs(output_exprs))


Formulas = dict[str, str]
Indicator = Callable[[History], Formulas]


def add_indicators(bars: DataFrame, *indicators: Indicator) -> DataFrame:
    """Add the columns of all ``indicators`` with at most one shuffle and one sort.

    ``bars`` must have one row per ticker and date, as returned by ``current_bars``. Use
    ``functools.partial`` to override an indicator's parameters.
    """
    history = History()
    formulas: Formulas = {}
    for indicator in indicators:
        formulas |= indicator(history)
    return history.add(bars, formulas)


def get_latest_bars(bars: DataFrame, count: int, *indicators: Indicator) -> DataFrame:
    """Return each ticker's latest ``count`` bars, with ``indicators`` computed over its full history."""
    ranked_df = add_indicators(
        bars, *indicators, lambda history: {"_later": history.bars_after()}
    )
    return ranked_df.where(f"_later < {count}").drop("_later")
