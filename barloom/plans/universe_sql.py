"""DuckDB SQL for the universe screen and its reports."""

from barloom.plans.common_sql import EXTENDED_BARS, EXTENDED_METRICS, finite

_IS_COMMON_STOCK = "lower(category) LIKE '%common stock%'"
_IS_LISTED = "(isdelisted IS NULL OR lower(isdelisted) IN ('false', '0', 'n', 'no'))"
_IS_TRADING_DAY = "isodow(date) <= 5 AND date >= DATE '1998-01-01'"

ELIGIBLE_TICKERS = (
    f"(SELECT ticker FROM ticker_master WHERE {_IS_COMMON_STOCK} AND {_IS_LISTED})"
)


def latest_metrics_sql(metrics: str = "ticker_metrics") -> str:
    """Build a query that selects the metric rows for each ticker's latest date."""
    return f"""SELECT ticker, date, {finite("volumeavg1m")} AS volumeavg1m FROM {metrics}
        WHERE ticker IS NOT NULL QUALIFY date = max(date) OVER (PARTITION BY ticker)"""


def _candidates_sql(metrics: str, volume: int) -> str:
    return f"""SELECT DISTINCT ticker FROM ({latest_metrics_sql(metrics)})
        WHERE volumeavg1m >= {volume} AND ticker IN {ELIGIBLE_TICKERS}"""


def _trading_days_sql(bars: str = "daily_bars") -> str:
    return f"""SELECT ticker, count(DISTINCT date) AS trading_days FROM {bars}
        WHERE ticker IS NOT NULL AND {_IS_TRADING_DAY} GROUP BY ticker"""


def screened_tickers_sql(
    bars: str = "daily_bars", metrics: str = "ticker_metrics", volume: int = 1_000_000
) -> str:
    """Build a query that selects the tickers that pass the screen."""
    return f"""{_candidates_sql(metrics, volume)}
        AND ticker IN (SELECT ticker FROM ({_trading_days_sql(bars)}) WHERE trading_days >= 252)"""


COMMON_STOCK = f"SELECT * FROM ticker_master WHERE {_IS_COMMON_STOCK}"
STILL_LISTED = f"SELECT * FROM ticker_master WHERE {_IS_LISTED}"
LIQUID = "SELECT * FROM ticker_metrics WHERE isfinite(volumeavg1m) AND volumeavg1m >= 1000000"
LATEST_METRICS = latest_metrics_sql()
SCREEN_CANDIDATES = _candidates_sql("ticker_metrics", 1_000_000)
MIN_TRADING_DAYS = f"{_trading_days_sql()} HAVING trading_days >= 252"
SCREEN_UNIVERSE = screened_tickers_sql()

EXTRACT_UNIVERSE_BARS = f"""
SELECT * FROM daily_bars WHERE date >= DATE '1998-01-01' AND ticker IN ({SCREEN_UNIVERSE})"""

REPLACE_DATED_SNAPSHOT = f"""
SELECT DATE '2025-07-02' AS as_of, ticker FROM ({SCREEN_UNIVERSE})
UNION ALL SELECT DATE '2025-07-03', ticker FROM ({screened_tickers_sql(volume=5_000_000)})"""

SCREEN_DECISIONS = f"""
WITH known AS (
    SELECT ticker, bool_or({_IS_COMMON_STOCK}) AS is_common, bool_or({_IS_COMMON_STOCK} AND {_IS_LISTED}) AS is_listed
    FROM ticker_master WHERE ticker IS NOT NULL GROUP BY ticker
), volumes AS (SELECT ticker, max(volumeavg1m) AS latest_volume FROM ({LATEST_METRICS}) GROUP BY ticker)
SELECT ticker, latest_volume, coalesce(days.trading_days, 0) AS trading_days, CASE
    WHEN is_common IS NOT TRUE THEN 'not_common'
    WHEN is_listed IS NOT TRUE THEN 'delisted'
    WHEN latest_volume IS NULL THEN 'no_volume'
    WHEN latest_volume < 1000000 THEN 'illiquid'
    WHEN coalesce(days.trading_days, 0) < 252 THEN 'short_history'
    ELSE 'accepted' END AS verdict
FROM known LEFT JOIN volumes USING (ticker) LEFT JOIN ({_trading_days_sql()}) AS days USING (ticker)"""

UNIVERSE_CHANGES = f"""
SELECT ticker, CASE WHEN count(*) = 2 THEN 'stayed' ELSE min(alone) END AS movement
FROM (
    SELECT ticker, 'left' AS alone FROM ({SCREEN_UNIVERSE})
    UNION ALL SELECT ticker, 'entered' FROM ({screened_tickers_sql(f"({EXTENDED_BARS})", EXTENDED_METRICS)})
) GROUP BY ticker"""

POINT_IN_TIME_UNIVERSE = f"""
WITH months AS (
    SELECT ticker, last_day(date) AS month_end, count(DISTINCT date) FILTER ({_IS_TRADING_DAY}) AS days
    FROM daily_bars WHERE date IS NOT NULL AND ticker IN (SELECT ticker FROM ({COMMON_STOCK}))
    GROUP BY ALL
), seasoned AS (
    SELECT *, (sum(days) OVER (PARTITION BY ticker ORDER BY month_end))::BIGINT AS trading_days
    FROM months QUALIFY trading_days >= 252
), volumes AS (
    SELECT ticker, date AS metric_date, max({finite("volumeavg1m")}) AS volumeavg1m
    FROM ticker_metrics WHERE date IS NOT NULL GROUP BY ALL
)
SELECT seasoned.ticker, month_end, metric_date, volumeavg1m, trading_days
FROM seasoned ASOF JOIN volumes ON seasoned.ticker = volumes.ticker AND month_end >= metric_date
WHERE volumeavg1m >= 1000000"""
