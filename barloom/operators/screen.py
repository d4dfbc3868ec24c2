"""Universe screening: select liquid, listed common stocks with sufficient history.

All inputs are aggregated to one row per ticker, or per ticker and month, before any join, so
duplicate rows and frequently resent tickers cannot cause join fan-out or skew.
"""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions import windows
from barloom.functions.columns import first_matching_label, to_named_columns
from barloom.functions.dates import (
    as_date,
    date_literal,
    day_of_month_bitmask,
    is_weekday,
)
from barloom.functions.numeric import finite_or_default, number
from barloom.operators.panel import (
    HISTORY_START,
    group_by_ticker_month,
    get_distinct_tickers,
    drop_null_keys,
    restrict_to_universe,
    salted_semi_join,
    filter_since,
)
from barloom.schemas import TRADING_DAYS_PER_YEAR

MIN_VOLUME = 1_000_000

# At this limit, the broadcast hash table takes tens of megabytes.
MAX_BROADCAST_TICKERS = 1_000_000

IS_COMMON_STOCK = "contains(lower(category), 'common stock')"
# Values that mean "not delisted" in the security master; NULL is also treated as listed.
IS_LISTED = "coalesce(lower(isdelisted), 'false') IN ('false', '0', 'n', 'no')"

# The latest date and the maximum finite volume on that date. NULL sorts below every volume.
_LATEST_METRIC_EXPR = f"max(struct(date AS metric_date, {finite_or_default('volumeavg1m')} AS volumeavg1m))"


@dataclass(frozen=True)
class ScreenCriteria:
    """The thresholds that a ticker must meet."""

    min_volume: float = MIN_VOLUME
    min_days: int = TRADING_DAYS_PER_YEAR
    start: str | dt.date = HISTORY_START

    def __post_init__(self) -> None:
        as_date(self.start)


DEFAULT_SCREEN = ScreenCriteria()


def is_liquid(min_volume: float = MIN_VOLUME) -> str:
    """Build a SQL predicate that checks ``volumeavg1m`` is finite and at least ``min_volume``."""
    return f"({finite_or_default('volumeavg1m')} >= {number(min_volume)})"


def count_trading_days_in_month(start: str | dt.date) -> str:
    """Build a SQL aggregate that counts one month's distinct weekday dates on or after ``start``."""
    predicate = f"{is_weekday('date')} AND date >= {date_literal(start)}"
    return f"bit_count({day_of_month_bitmask('date', predicate)})"


def filter_common_stock(master: DataFrame) -> DataFrame:
    """Keep security master rows whose category contains "common stock" (case-insensitive)."""
    return master.where(IS_COMMON_STOCK)


def filter_listed(master: DataFrame) -> DataFrame:
    """Keep security master rows that are not marked as delisted."""
    return master.where(IS_LISTED)


def liquid(metrics: DataFrame, min_volume: float = MIN_VOLUME) -> DataFrame:
    """Keep metric rows whose one-month average volume is at least ``min_volume``."""
    return metrics.where(is_liquid(min_volume))


def get_latest_volumes(metrics: DataFrame) -> DataFrame:
    """Return each ticker's latest ``metric_date`` and the maximum finite ``volumeavg1m`` on that date.

    A missing volume never falls back to an older one. ``metrics`` may be a streaming DataFrame.
    """
    latest_df = (
        drop_null_keys(metrics)
        .groupBy("ticker")
        .agg(*to_named_columns(latest=_LATEST_METRIC_EXPR))
    )
    return latest_df.select("ticker", "latest.*")


def screen_candidates(
    master: DataFrame, metrics: DataFrame, min_volume: float = MIN_VOLUME
) -> DataFrame:
    """Return the distinct listed common stocks whose latest volume is at least ``min_volume``."""
    eligible_df = get_distinct_tickers(filter_listed(filter_common_stock(master)))
    return restrict_to_universe(
        liquid(get_latest_volumes(metrics), min_volume), eligible_df
    ).select("ticker")


def flag_candidates(
    volumes: DataFrame, master: DataFrame, min_volume: float = MIN_VOLUME
) -> DataFrame:
    """Add a non-NULL ``is_candidate`` flag to the result of ``get_latest_volumes``."""
    flag_expr = (
        f"coalesce(is_listed AND {is_liquid(min_volume)}, false) AS is_candidate"
    )
    return volumes.join(_get_listing_status(master), "ticker", "left").selectExpr(
        *volumes.columns, flag_expr
    )


def _get_listing_status(master: DataFrame) -> DataFrame:
    """Flag whether each ticker has a common stock row, and whether any such row is also listed."""
    flag_cols = to_named_columns(
        is_common=f"count_if({IS_COMMON_STOCK}) > 0",
        is_listed=f"count_if({IS_COMMON_STOCK} AND {IS_LISTED}) > 0",
    )
    return master.where("ticker IS NOT NULL").groupBy("ticker").agg(*flag_cols)


def _count_monthly_trading_days(bars: DataFrame, start: str | dt.date) -> DataFrame:
    """Count distinct weekday dates on or after ``start`` for each ticker and month that has bars."""
    return group_by_ticker_month(bars).agg(
        *to_named_columns(days=count_trading_days_in_month(start))
    )


def trading_days(bars: DataFrame, start: str | dt.date = HISTORY_START) -> DataFrame:
    """Count distinct weekday dates since ``start`` for each ticker that has bars in that period."""
    monthly_df = _count_monthly_trading_days(filter_since(bars, start), start)
    return monthly_df.groupBy("ticker").agg(*to_named_columns(trading_days="sum(days)"))


def filter_by_min_trading_days(
    bars: DataFrame,
    min_days: int = TRADING_DAYS_PER_YEAR,
    start: str | dt.date = HISTORY_START,
) -> DataFrame:
    """Return tickers with at least ``min_days`` trading days since ``start``, along with their counts."""
    return trading_days(bars, start).where(f"trading_days >= {min_days}")


def with_trading_days(
    tickers: DataFrame, bars: DataFrame, start: str | dt.date
) -> DataFrame:
    """Add ``trading_days`` to a table with one row per ticker, using 0 for tickers without bars."""
    return tickers.join(trading_days(bars, start), "ticker", "left").fillna(
        {"trading_days": 0}
    )


def screen_universe(
    bars: DataFrame,
    master: DataFrame,
    metrics: DataFrame,
    criteria: ScreenCriteria = DEFAULT_SCREEN,
) -> DataFrame:
    """Return the distinct candidates with sufficient history. ``bars`` need not be deduplicated."""
    candidates_df = screen_candidates(master, metrics, criteria.min_volume)
    counted_df = with_trading_days(candidates_df, bars, criteria.start)
    return counted_df.where(f"trading_days >= {criteria.min_days}").select("ticker")


def get_universe_bars(
    bars: DataFrame,
    universe: DataFrame,
    ticker_count: int,
    start: str | dt.date = HISTORY_START,
) -> DataFrame:
    """Return all stored rows since ``start`` for a universe of ``ticker_count`` tickers.

    All versions are kept, so tickers may be heavily skewed and the join must be broadcast or salted.
    """
    if ticker_count <= MAX_BROADCAST_TICKERS:
        return restrict_to_universe(filter_since(bars, start), F.broadcast(universe))
    return salted_semi_join(filter_since(bars, start), universe.select("ticker"))


def explain_screen_decisions(
    bars: DataFrame,
    master: DataFrame,
    metrics: DataFrame,
    criteria: ScreenCriteria = DEFAULT_SCREEN,
) -> DataFrame:
    """Report the first failed screening check, if any, for each ticker in the security master."""
    ticker_status_df = _get_listing_status(master).join(
        get_latest_volumes(metrics), "ticker", "left"
    )
    verdict_expr = first_matching_label(
        {
            "not_common": "NOT is_common",
            "delisted": "NOT is_listed",
            "no_volume": "volumeavg1m IS NULL",
            "illiquid": f"NOT {is_liquid(criteria.min_volume)}",
            "short_history": f"trading_days < {criteria.min_days}",
        },
        otherwise="accepted",
    )
    return with_trading_days(ticker_status_df, bars, criteria.start).selectExpr(
        "ticker",
        "volumeavg1m AS latest_volume",
        "trading_days",
        f"{verdict_expr} AS verdict",
    )


def diff_universes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two screened universes and label each ticker as entered, left or stayed."""
    movement_expr = first_matching_label(
        {"entered": "was_in IS NULL", "left": "is_in IS NULL"}, otherwise="stayed"
    )
    joined_df = before.selectExpr("ticker", "true AS was_in").join(
        after.selectExpr("ticker", "true AS is_in"), "ticker", "full"
    )
    return joined_df.selectExpr("ticker", f"{movement_expr} AS movement")


def build_point_in_time_universe(
    bars: DataFrame,
    master: DataFrame,
    metrics: DataFrame,
    criteria: ScreenCriteria = DEFAULT_SCREEN,
) -> DataFrame:
    """Apply the screen as of the end of each month in which a ticker traded, using data dated up to then.

    Current listing status is ignored to avoid survivorship bias: backtests include stocks that were
    delisted later. Monthly bar counts and metrics are unioned into one series per ticker and the
    latest metric is forward-filled, which avoids joining each month to all earlier months.
    """
    monthly_df = _count_monthly_trading_days(bars, criteria.start).unionByName(
        group_by_ticker_month(metrics).agg(
            *to_named_columns(metric=_LATEST_METRIC_EXPR)
        ),
        allowMissingColumns=True,
    )
    series_df = (
        restrict_to_universe(
            monthly_df, get_distinct_tickers(filter_common_stock(master))
        )
        .repartition("ticker")
        .groupBy("ticker", *to_named_columns(date="month_end"))
        .agg(*to_named_columns(days="sum(days)", metric="max(metric)"))
    )
    as_of_df = series_df.selectExpr(
        "ticker",
        "date AS month_end",
        "days",
        f"{windows.so_far('max(metric)')} AS metric",
        f"{windows.so_far('sum(days)')} AS trading_days",
    )
    eligible_df = as_of_df.where(
        f"days IS NOT NULL AND trading_days >= {criteria.min_days}"
    )
    return liquid(
        eligible_df.select("ticker", "month_end", "metric.*", "trading_days"),
        criteria.min_volume,
    )
