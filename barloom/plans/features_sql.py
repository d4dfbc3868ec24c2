"""DuckDB SQL for the feature blocks, the feature matrix and its reports."""

from barloom.operators.blocks import (
    BLOCKS,
    DERIVED_COLUMNS,
    FEATURE_BLOCKS,
    FEATURE_COLUMNS,
)
from barloom.plans.common_sql import (
    BAR_COLUMNS_SQL,
    TICKER_WINDOW,
    CURRENT_BARS,
    DATED_DROPS,
    EXTENDED_BARS,
    IN_WATCHLIST,
    correlation,
    current,
    rolling_stddev,
    finite,
    is_after_watermark,
    ratio,
)
from barloom.plans.universe_sql import SCREEN_UNIVERSE
from barloom.schemas import BAR_COLUMNS


def _trailing_window(bars: int) -> str:
    return f"({TICKER_WINDOW} ROWS {bars - 1} PRECEDING)"


def _if_full_window(expr: str, bars: int, result_expr: str) -> str:
    return f"CASE WHEN count({expr}) OVER {_trailing_window(bars)} = {bars} THEN {result_expr} END"


def rolling(agg_func: str, expr: str, bars: int) -> str:
    """Return SQL for a rolling aggregate that is NULL unless the window has ``bars`` non-null values."""
    return _if_full_window(
        expr, bars, f"{agg_func}({expr}) OVER {_trailing_window(bars)}"
    )


def _full_window_stddev(expr: str, bars: int) -> str:
    return _if_full_window(expr, bars, rolling_stddev(expr, _trailing_window(bars)))


def _rolling_rank(bars: int) -> str:
    rank_expr = f"len(list_filter(list(daily) OVER {_trailing_window(bars)}, lambda other: other <= daily))"
    return _if_full_window("daily", bars, f"({rank_expr} - 1) / {bars - 1}")


def _with_ema(source: str, expr: str, span: int, output_col: str) -> str:
    """Return SQL that adds an exponential moving average to ``source``, as a cumulative weighted sum.

    Each value's initial weight is scaled by exp(-log decay accumulated since its row). To avoid overflow, sums
    restart in a new segment (``era``) every 200 units of log decay (``age``); only the last two segments contribute.
    """
    alpha = f"(2e0 / {span + 1})"
    return f"""
    WITH steps AS (
        SELECT ticker, date, {expr} AS x, (i - lag(i) OVER ({TICKER_WINDOW})) * ln(1 - {alpha}) AS log_old
        FROM {source} WHERE {expr} IS NOT NULL
    ), aged AS (
        SELECT *, coalesce(sum(ln(exp(log_old) + {alpha}) - log_old) OVER ({TICKER_WINDOW}), 0) AS age
        FROM steps
    ), terms AS (
        SELECT ticker, date, floor(age / 200) AS era, exp(age - 200 * era) AS growth,
            coalesce({alpha} / (exp(log_old) + {alpha}), 1) * x * growth AS term
        FROM aged
    ), averages AS (
        SELECT ticker, date, (sum(term) OVER this_era
            + coalesce(sum(term) OVER last_era, 0) * exp(-200)) / growth AS average
        FROM terms
        WINDOW this_era AS (PARTITION BY ticker, era ORDER BY date),
            last_era AS (PARTITION BY ticker ORDER BY era RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)
    )
    SELECT source.*, last_value(average IGNORE NULLS) OVER ({TICKER_WINDOW}) AS {output_col}
    FROM {source} AS source LEFT JOIN averages USING (ticker, date)"""


def _is_block_complete(block_name: str) -> str:
    return " AND ".join(
        f"{name} IS NOT NULL" for name in [*BAR_COLUMNS, *BLOCKS[block_name].columns]
    )


def _matrix_columns() -> str:
    column_exprs = {}
    for block in BLOCKS.values():
        keep_condition = "true" if block.keeps_incomplete else f"keeps_{block.name}"
        for name in block.columns:
            column_exprs.setdefault(
                name, f"CASE WHEN {keep_condition} THEN {name} END AS {name}"
            )
    return ", ".join([BAR_COLUMNS_SQL, *column_exprs.values()])


def with_features(bars: str, universe_filter: str = IN_WATCHLIST) -> str:
    """Return a WITH clause defining ``features`` for all ``bars`` and ``matrix`` for the filtered universe."""
    returns = (
        f"{ratio('filled', f'lag(filled, {n}) OVER w')} - 1 AS ret_{n}d"
        for n in (1, 5, 21)
    )
    forward_returns = (
        f"{ratio(f'lead(close, {n}) OVER w', 'close')} - 1 AS ret_{n}d_f"
        for n in (1, 5)
    )
    return f"""
WITH filled AS (
    SELECT *, row_number() OVER w AS i, last_value(close IGNORE NULLS) OVER w AS filled,
        last_value(volume IGNORE NULLS) OVER w AS traded, high - low AS true_range
    FROM ({bars}) WINDOW w AS ({TICKER_WINDOW})
), shifted AS (
    SELECT *, {", ".join([*returns, *forward_returns])}, lag(close) OVER w AS prev_close,
        {ratio("traded", "lag(traded) OVER w")} - 1 AS volume_pct_change_1d
    FROM filled WINDOW w AS ({TICKER_WINDOW})
), series AS (SELECT *, {finite("ret_1d")} AS daily FROM shifted
), rolled AS (
    SELECT *, {rolling("avg", "close", 5)} AS sma_5, {rolling("avg", "close", 21)} AS sma_21,
        {_full_window_stddev("close", 21)} AS close_std_21d, {rolling("max", "close", 21)} AS rolling_max_21d,
        {_full_window_stddev("daily", 5)} AS ret_std_5d, {_full_window_stddev("daily", 21)} AS ret_std_21d,
        {_rolling_rank(21)} AS ret_1d_rank_21d, {rolling("avg", "true_range", 14)} AS atr_14d,
        (volume - {rolling("avg", "volume", 21)}) / nullif({_full_window_stddev("volume", 21)}, 0) AS vol_zscore_21d
    FROM series
), fast AS ({_with_ema("rolled", "close", 12, "ema_12")}
), slow AS ({_with_ema("fast", "close", 26, "ema_26")}
), smoothed AS ({_with_ema("slow", "ema_12 - ema_26", 9, "macd_signal")}
), derived AS (
    SELECT *, {ratio("high", "low")} AS hl_ratio, {ratio("close", "open")} AS co_ratio,
        {ratio("true_range", "open")} AS range_pct, close * volume AS dollar_volume,
        {ratio("close - sma_21", "sma_21")} AS price_vs_sma_21,
        sma_21 - lag(sma_21, 5) OVER ({TICKER_WINDOW}) AS sma_21_slope,
        ema_12 - ema_26 AS macd, macd - macd_signal AS macd_hist,
        abs(close - open) AS body_size, high - greatest(open, close) AS upper_wick,
        least(open, close) - low AS lower_wick, true_range AS candle_range,
        {ratio("body_size", "true_range")} AS body_pct_of_range,
        {ratio("upper_wick", "true_range")} AS upper_wick_pct,
        {ratio("lower_wick", "true_range")} AS lower_wick_pct,
        open - prev_close AS gap_open, {ratio("gap_open", "prev_close")} AS gap_pct,
        sma_21 AS close_mean_21d, ret_std_21d AS ret_1d_std_21d,
        (close - sma_21) / nullif(close_std_21d, 0) AS close_zscore_21d,
        {ratio("ret_1d", "ret_std_21d")} AS ret_1d_zscore_21d,
        {ratio("close - rolling_max_21d", "rolling_max_21d")} AS price_pct_from_rolling_max_21d,
        CASE WHEN close_zscore_21d < -2 THEN 1 ELSE 0 END AS mean_reversion_flag,
        (ret_5d_f > 0)::DOUBLE AS label_5d_up
    FROM smoothed
), features AS (
    SELECT *, {", ".join(f"{_is_block_complete(b.name)} AS keeps_{b.name}" for b in FEATURE_BLOCKS)} FROM derived
), matrix AS (SELECT {_matrix_columns()} FROM features WHERE keeps_price_action AND {universe_filter})"""


WITH_FEATURES = with_features(CURRENT_BARS)


def _build_block_query(name: str) -> str:
    keep_condition = "true" if BLOCKS[name].keeps_incomplete else f"keeps_{name}"
    return f"{WITH_FEATURES} SELECT {BAR_COLUMNS_SQL}, {', '.join(BLOCKS[name].columns)} FROM features WHERE {keep_condition}"


PRICE_ACTION_BLOCK = _build_block_query("price_action")
VOLUME_VOLATILITY_BLOCK = _build_block_query("volume_volatility")
TREND_BLOCK = _build_block_query("trend")
PRICE_SHAPE_BLOCK = _build_block_query("price_shape")
STATISTICAL_BLOCK = _build_block_query("statistical")
TARGETS_BLOCK = _build_block_query("targets")
FEATURE_MATRIX = f"{WITH_FEATURES} SELECT * FROM matrix"
MERGE_BLOCKS = FEATURE_MATRIX
NEWEST_DATE = f"{WITH_FEATURES} SELECT max(date) AS newest_date FROM matrix"

MISSING_TARGETS = f"""{WITH_FEATURES}
SELECT count(*) AS row_count, count(*) - count(ret_5d_f) AS rows_without_target FROM shifted"""

_ALL_BAR_VERSIONS = (
    f"(SELECT * FROM daily_bars UNION ALL BY NAME SELECT * FROM {DATED_DROPS})"
)
_CORRECTED_BARS = f"SELECT {BAR_COLUMNS_SQL} FROM ({current(_ALL_BAR_VERSIONS, 'lastupdated DESC, file_name DESC NULLS FIRST')})"

RECONCILE_FEATURE_MATRIX = f"""
SELECT reconciled.*, stored.ticker IS NULL AS is_new
FROM ({with_features(_CORRECTED_BARS, f"ticker IN ({SCREEN_UNIVERSE})")} SELECT * FROM matrix) AS reconciled
LEFT JOIN ({FEATURE_MATRIX}) AS stored USING (ticker, date)"""

EXTEND_FEATURE_MATRIX = f"""{with_features(EXTENDED_BARS)}, changed AS (
    SELECT ticker, date, {is_after_watermark("date")} AS is_new FROM filled
    QUALIFY bool_or(is_new) OVER ({TICKER_WINDOW} ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING)
)
SELECT * FROM matrix JOIN changed USING (ticker, date)"""

YEARLONG_ROLLING_STATISTICS = f"""{WITH_FEATURES}, yearlong AS (
    SELECT *, {rolling("avg", "close", 252)} AS sma_252, {_full_window_stddev("close", 252)} AS spread,
        {rolling("max", "close", 252)} AS peak, {_full_window_stddev("daily", 252)} AS ret_std_252d,
        {_rolling_rank(252)} AS ret_rank_252d
    FROM series
)
SELECT ticker, date, sma_252, (close - sma_252) / nullif(spread, 0) AS close_zscore_252d,
    {ratio("close - peak", "peak")} AS drawdown_252d, ret_std_252d, ret_rank_252d
FROM yearlong"""

MATRIX_FRESHNESS_CHECK = f"""{WITH_FEATURES}, counted AS (
    SELECT count(*) AS rows_before, count(*) FILTER (is_watched) AS rows_after,
        count(DISTINCT ticker) FILTER (is_watched) AS tickers_after,
        max(date) AS newest_before, max(date) FILTER (is_watched) AS newest_after,
        count(*) FILTER (is_watched AND ret_5d_f IS NULL) AS rows_without_target
    FROM (SELECT *, {IN_WATCHLIST} AS is_watched FROM features WHERE keeps_price_action)
)
SELECT * EXCLUDE (rows_without_target),
    newest_before IS DISTINCT FROM newest_after AS newest_date_lost, rows_without_target
FROM counted"""

BLOCK_ROW_LOSS = WITH_FEATURES + " UNION ALL ".join(f"""
    SELECT ticker, '{block.name}' AS block, count(*) AS bar_count,
        count(*) FILTER (keeps_{block.name}) AS kept_rows, bar_count - kept_rows AS dropped_rows,
        arg_max(keeps_{block.name}, date) AS keeps_newest
    FROM features GROUP BY ticker""" for block in FEATURE_BLOCKS)

MATRIX_COLUMN_PROFILE = WITH_FEATURES + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) - count(raw) AS null_rows,
        count(*) FILTER (isinf(raw)) AS infinite_rows, count(v) AS finite_rows, min(v) AS min_value,
        max(v) AS max_value, avg(v) AS mean_value, stddev_samp(v) AS std_value,
        {correlation("v", "target")} AS target_correlation
    FROM (SELECT {name}::DOUBLE AS raw, {finite("raw")} AS v, {finite("ret_5d_f")} AS target FROM matrix)"""
    for name in DERIVED_COLUMNS
)

LATEST_FEATURE_ROWS = f"""{WITH_FEATURES}
SELECT ticker, date, (max(date) OVER () - date)::INT AS days_behind, {", ".join(FEATURE_COLUMNS)}
FROM matrix QUALIFY date = max(date) OVER (PARTITION BY ticker)"""

MEAN_REVERSION_OUTCOMES = f"""{WITH_FEATURES}
SELECT year(date)::INT AS year, mean_reversion_flag, count(*) AS row_count,
    count(DISTINCT ticker) AS ticker_count, avg(ret_5d_f) AS mean_return,
    median(ret_5d_f) AS median_return, avg(label_5d_up) AS up_share
FROM features WHERE {IN_WATCHLIST} AND close_zscore_21d IS NOT NULL AND isfinite(ret_5d_f) GROUP BY ALL"""
