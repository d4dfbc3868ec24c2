"""Window expressions partitioned by ticker and ordered by date. Offsets count bars, not calendar days.

All expressions share the same partitioning and ordering, so any number of them cost one shuffle and one
sort. They expect one row per ticker and date, which limits partition size to the number of dates.
"""

from barloom.functions.numeric import NAN, finite_or_default

_TICKER_WINDOW = "PARTITION BY ticker ORDER BY date"

BAR_NUMBER = f"row_number() OVER ({_TICKER_WINDOW})"


def lag(value: str, bars: int = 1) -> str:
    """Return ``value`` from ``bars`` bars before the current row."""
    return f"lag({value}, {bars}) OVER ({_TICKER_WINDOW})"


def lead(value: str, bars: int = 1) -> str:
    """Return ``value`` from ``bars`` bars after the current row."""
    return f"lead({value}, {bars}) OVER ({_TICKER_WINDOW})"


def so_far(agg_expr: str) -> str:
    """Apply a cumulative aggregate over the ticker's bars up to and including the current row."""
    return f"{agg_expr} OVER ({_TICKER_WINDOW} ROWS UNBOUNDED PRECEDING)"


def overall(agg_expr: str) -> str:
    """Apply an aggregate over the ticker's full history, including future bars."""
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return f"{agg_expr} OVER ({_TICKER_WINDOW} {frame})"


def rolling_aggregate(agg_expr: str, bars: int) -> str:
    """Apply an aggregate over a trailing window of at most ``bars`` bars, including the current row."""
    return f"{agg_expr} OVER ({_TICKER_WINDOW} ROWS {bars - 1} PRECEDING)"


def rolling(agg_func: str, value: str, bars: int) -> str:
    """Compute the ``avg``, ``stddev`` or ``max`` of the last ``bars`` values; NULL unless all are finite.

    Missing values become NaN and propagate through the aggregate, which avoids a separate count per window.
    """
    result = rolling_aggregate(f"{agg_func}({finite_or_default(value, NAN)})", bars)
    return f"if({BAR_NUMBER} >= {bars}, nanvl({result}, NULL), NULL)"


def rolling_rank(value: str, bars: int) -> str:
    """Compute the fraction of the window's preceding values at or below the current one; 0.5 if ``bars`` is 1."""
    is_full_window = (
        f"{rolling_aggregate(f'count({finite_or_default(value)})', bars)} = {bars}"
    )
    if bars == 1:
        return f"if({is_full_window}, 0.5D, NULL)"
    sorted_negated = (
        f"sort_array({rolling_aggregate(f'collect_list(-({value}))', bars)})"
    )
    num_at_or_below = f"{bars} - array_position({sorted_negated}, -({value}))"
    return f"if({is_full_window}, ({num_at_or_below}) / {bars - 1}, NULL)"
