"""DuckDB SQL equivalents of the data quality queries."""

from barloom.plans.common_sql import TICKER_WINDOW, CURRENT_BARS, finite
from barloom.plans.panel_sql import REQUIRE_KEYS
from barloom.schemas import BAR_VALUE_COLUMNS, PRICE_COLUMNS

_COUNT_EXPRS = """count(*) AS row_count, count(DISTINCT ticker) AS ticker_count,
    count(*) FILTER (ticker IS NULL OR date IS NULL) AS missing_key_rows, max(date) AS newest_date"""

TABLE_COUNTS = f"SELECT {_COUNT_EXPRS} FROM ({CURRENT_BARS})"

TABLE_LOAD_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {_COUNT_EXPRS} FROM {name}"
    for name in ["daily_bars", "bar_drops", "ticker_metrics", "metrics_feed"]
)

REPEATED_KEY_AUDIT = f"""
SELECT ticker, date, count(*) AS row_count, count(DISTINCT lastupdated) AS versions,
    min(lastupdated) AS first_updated, max(lastupdated) AS last_updated,
    min({finite("close")}) AS min_close, max({finite("close")}) AS max_close
FROM ({REQUIRE_KEYS}) GROUP BY ticker, date HAVING count(*) > 1"""

QUARANTINE_BAD_BARS = f"""
SELECT *, CASE
    WHEN ticker IS NULL OR date IS NULL THEN 'missing_key'
    WHEN {" OR ".join(f"{finite(name)} IS NULL" for name in BAR_VALUE_COLUMNS)} THEN 'missing_value'
    WHEN {" OR ".join(f"{name} <= 0" for name in PRICE_COLUMNS)} OR volume < 0 THEN 'out_of_range'
    WHEN open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high THEN 'inconsistent'
    END AS reason
FROM daily_bars WHERE reason IS NOT NULL"""

TICKER_HISTORY_COVERAGE = f"""
WITH days AS (
    SELECT ticker, date, count(*) AS copies, date - lag(date) OVER ({TICKER_WINDOW}) AS gap
    FROM ({REQUIRE_KEYS}) GROUP BY ticker, date
)
SELECT ticker, sum(copies)::BIGINT AS row_count, count(*) AS bar_days,
    min(date) AS first_date, max(date) AS last_date,
    count(*) FILTER (isodow(date) <= 5 AND date >= DATE '1998-01-01') AS trading_days,
    len(list_filter(generate_series(min(date), max(date), INTERVAL 1 DAY), lambda d: isodow(d) <= 5))
        - count(*) FILTER (isodow(date) <= 5) AS missing_weekdays,
    max(gap)::INT AS longest_gap_days, count(*) // 252 AS full_frames
FROM days GROUP BY ticker"""

PRICE_ADJUSTMENT_AUDIT = f"""
SELECT ticker, date, close / lag(close) OVER w - 1 AS raw_return,
    closeadj / lag(closeadj) OVER w - 1 AS adjusted_return
FROM ({CURRENT_BARS}) WHERE close > 0 AND closeadj > 0 WINDOW w AS ({TICKER_WINDOW})
QUALIFY abs(raw_return - adjusted_return) > 0.0025"""
