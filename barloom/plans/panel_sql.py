"""DuckDB SQL for basic operations on the base bar table."""

from barloom.plans.common_sql import BAR_COLUMNS_SQL, CURRENT_BARS, IN_WATCHLIST, finite
from barloom.schemas import BAR_VALUE_COLUMNS

SCAN_BARS = f"SELECT * REPLACE ({', '.join(f'{finite(c)} AS {c}' for c in BAR_VALUE_COLUMNS)}) FROM daily_bars"
SELECT_SERIES = f"SELECT ticker, date, closeadj, volume FROM ({CURRENT_BARS})"
SINCE = "SELECT * FROM daily_bars WHERE date >= DATE '1998-01-01'"
REQUIRE_KEYS = "SELECT * FROM daily_bars WHERE ticker IS NOT NULL AND date IS NOT NULL"
DROP_INCOMPLETE = (
    f"{REQUIRE_KEYS} AND {' AND '.join(f'NOT isnan({c})' for c in BAR_VALUE_COLUMNS)}"
)
MIN_ROWS = (
    f"SELECT * FROM ({CURRENT_BARS}) QUALIFY count(*) OVER (PARTITION BY ticker) >= 252"
)
LATEST_PER_TICKER = (
    f"{REQUIRE_KEYS} QUALIFY date = max(date) OVER (PARTITION BY ticker)"
)
RESTRICT_TO_UNIVERSE = f"SELECT * FROM ({CURRENT_BARS}) WHERE {IN_WATCHLIST}"
HIGH_WATER_MARK = "SELECT max(date) AS newest_date FROM daily_bars"
LATEST_DATES = f"SELECT ticker, max(date) AS date FROM ({REQUIRE_KEYS}) GROUP BY ticker"
DISTINCT_TICKERS = "SELECT DISTINCT ticker FROM daily_bars WHERE ticker IS NOT NULL"
SORT_PANEL = "SELECT * FROM daily_bars ORDER BY ticker NULLS FIRST, date NULLS FIRST"
STACK = f"SELECT * FROM daily_bars UNION ALL SELECT {BAR_COLUMNS_SQL} FROM bar_drops"
CALENDAR_COLUMNS = f"""
SELECT ticker, date, year(date)::INT AS year, isodow(date) <= 5 AS is_weekday FROM ({CURRENT_BARS})"""
