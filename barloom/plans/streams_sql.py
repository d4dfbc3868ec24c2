"""DuckDB SQL that computes the final result of each stream as a single batch query."""

from barloom.plans.common_sql import (
    BAR_COLUMNS_SQL,
    TICKER_WINDOW,
    DATED_DROPS,
    EXTENDED_BARS,
    EXTENDED_METRICS,
    NEW_DROPS,
    IN_WATCHLIST,
    is_after_watermark,
)
from barloom.plans.features_sql import with_features
from barloom.plans.ingest_sql import VALIDATED_LINES
from barloom.plans.sequences_sql import CAUSAL_SAMPLES, with_channels
from barloom.plans.universe_sql import ELIGIBLE_TICKERS, latest_metrics_sql

_WITH_FEATURES = with_features(EXTENDED_BARS)

STREAM_DAILY_DROPS = f"SELECT file_name, {BAR_COLUMNS_SQL} FROM {NEW_DROPS}"

STREAM_CSV_INGEST = f"""
SELECT file_name, count(*) FILTER (is_accepted) AS accepted_lines,
    count(*) FILTER (NOT is_accepted AND line <> '') AS rejected_lines,
    count(*) FILTER (line = '') AS empty_lines, max(date) FILTER (is_accepted) AS newest_date
FROM {VALIDATED_LINES} GROUP BY file_name"""

STREAM_METRICS_SCREEN = f"""
SELECT *, coalesce(volumeavg1m >= 1000000 AND ticker IN {ELIGIBLE_TICKERS}, false) AS is_candidate
FROM (
    SELECT ticker, date AS metric_date, max(volumeavg1m) AS volumeavg1m
    FROM ({latest_metrics_sql(EXTENDED_METRICS)}) GROUP BY ticker, date
)"""

STREAM_BAR_UPSERTS = f"""
SELECT {BAR_COLUMNS_SQL}, file_name, count(*) OVER (PARTITION BY ticker, date) AS deliveries
FROM {DATED_DROPS} WHERE ticker IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY lastupdated DESC, file_name DESC) = 1"""

STREAM_DAILY_LOAD_COUNTS = f"""
SELECT date, count(*) AS row_count, count(DISTINCT ticker) AS ticker_count,
    count(*) FILTER (file_date > date) AS late_rows, max(file_date - date)::INT AS max_delay_days
FROM {DATED_DROPS} WHERE date IS NOT NULL GROUP BY date"""

STREAM_MACD = f"""{_WITH_FEATURES}
SELECT ticker, date, ema_12, ema_26, macd, macd_signal, macd_hist FROM features WHERE {is_after_watermark("date")}"""

STREAM_REVERSION_ALERTS = f"""{_WITH_FEATURES}
SELECT ticker, date, close, close_zscore_21d FROM features
WHERE {is_after_watermark("date")} AND {IN_WATCHLIST} AND close_zscore_21d < -2"""

STREAM_MATURED_TARGETS = f"""{_WITH_FEATURES}
SELECT ticker, date, matured_on, ret_1d_f, ret_5d_f, label_5d_up
FROM (SELECT *, lead(date, 5) OVER ({TICKER_WINDOW}) AS matured_on FROM features)
WHERE matured_on IS NOT NULL AND {is_after_watermark("matured_on")}"""

STREAM_COMPLETED_FRAMES = f"""{with_channels(EXTENDED_BARS)}
SELECT * FROM ({CAUSAL_SAMPLES}) WHERE {is_after_watermark("target_date")}"""
