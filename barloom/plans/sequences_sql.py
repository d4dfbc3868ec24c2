"""DuckDB SQL for frames, sliding windows and labelled samples."""

from barloom.plans.common_sql import (
    TICKER_WINDOW,
    CURRENT_BARS,
    IN_WATCHLIST,
    correlation,
    rolling_stddev,
    finite,
    ratio,
)
from barloom.plans.features_sql import rolling


def _volume_zscore_sql(over: str) -> str:
    return f"coalesce((traded - avg(traded) OVER {over}) / nullif({rolling_stddev('traded', over)}, 0), 0)"


def with_channels(bars: str) -> str:
    """Build a WITH clause that defines the ``channels`` and ``frames`` CTEs over ``bars``."""
    return f"""
WITH neighbours AS (
    SELECT *, coalesce(volume, 0) AS traded, row_number() OVER w - 1 AS i,
        lead(closeadj) OVER w AS next_closeadj, lead(date) OVER w AS next_date,
        {finite("next_closeadj / nullif(closeadj, 0)")} AS growth,
        ln(CASE WHEN growth > 0 THEN growth END) AS log_return
    FROM ({bars}) WINDOW w AS ({TICKER_WINDOW})
), channels AS (
    SELECT *, count(*) OVER whole AS bar_count, lag(log_return) OVER w AS past_return,
        {_volume_zscore_sql("whole")} AS volume_z, {_volume_zscore_sql("w")} AS running_z,
        {ratio("closeadj", "first_value(closeadj) OVER w")} AS price_norm,
        {ratio("close", "lag(close) OVER w")} - 1 AS simple_return,
        volume - {rolling("avg", "volume", 21)} AS volume_delta,
        {ratio("close", "avg(close) OVER whole")} AS close_norm
    FROM neighbours WINDOW w AS ({TICKER_WINDOW}), whole AS (PARTITION BY ticker)
), frames AS (
    SELECT *, i // 252 AS frame_id, (i % 252)::INT AS pos, i >= bar_count // 252 * 252 AS is_remainder
    FROM channels WHERE bar_count >= 252
)"""


def _tensors_sql(channels: str) -> str:
    return f"""SELECT ticker, frame_id, min(date) AS start_date, max(date) AS end_date,
        max(next_date) FILTER (pos = 251) AS target_date,
        list([{channels}] ORDER BY date)::FLOAT[][] AS x, (max(log_return) FILTER (pos = 251))::FLOAT AS y
    FROM frames WHERE NOT is_remainder GROUP BY ticker, frame_id"""


def _windows(size: int, ticker_filter: str, skip_last_n: int) -> str:
    return f"""{WITH_CHANNELS}, years AS (
    SELECT ticker, year(date)::INT AS year, date, [simple_return, volume_delta, close_norm] AS step,
        list_count(step) = 3 AS is_complete, count(*) OVER (PARTITION BY ticker, year(date)) AS h,
        row_number() OVER (PARTITION BY ticker, year(date) ORDER BY date) - 1 AS place
    FROM channels WHERE bar_count >= {size} AND {ticker_filter}
), cut AS (
    SELECT ticker, year, date AS start_date, false AS is_remainder, list(step) OVER ahead AS x
    FROM years
    WINDOW ahead AS (
        PARTITION BY ticker, year ORDER BY date ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING
    )
    QUALIFY place <= h - {size + skip_last_n} AND bool_and(is_complete) OVER ahead
    UNION ALL
    SELECT ticker, year, min(date), true, list(step ORDER BY date)
    FROM years WHERE h < {size} AND is_complete GROUP BY ticker, year
)"""


WITH_CHANNELS = with_channels(CURRENT_BARS)
CAUSAL_SAMPLES = (
    f"{_tensors_sql('past_return, running_z, price_norm')} HAVING y IS NOT NULL"
)

_FRAME_COLUMNS = (
    "ticker, date, log_return, volume_z, price_norm, frame_id, pos, is_remainder"
)
_FORWARD_TENSORS = _tensors_sql("log_return, volume_z, price_norm")
_FRAME_POSITIONS = f"{WITH_CHANNELS} SELECT ticker, date, frame_id, pos FROM frames"
_SELECT_WINDOWS = "SELECT * EXCLUDE (is_remainder) FROM cut"

BUILD_FRAMES = f"{WITH_CHANNELS} SELECT {_FRAME_COLUMNS} FROM frames"
COMPLETE_FRAMES = f"{BUILD_FRAMES} WHERE NOT is_remainder"
TUMBLING_FRAMES = f"{_FRAME_POSITIONS} WHERE NOT is_remainder"
FRAME_REMAINDER = f"{_FRAME_POSITIONS} WHERE is_remainder"
ATTACH_NEXT_BAR = f"""{WITH_CHANNELS}
SELECT {_FRAME_COLUMNS}, closeadj AS close_now, next_closeadj, next_date FROM frames"""

FRAME_TENSOR = (
    f"{WITH_CHANNELS} SELECT * EXCLUDE (target_date, y) FROM ({_FORWARD_TENSORS})"
)
BUILD_TRAINING_SET = f"{WITH_CHANNELS} {_FORWARD_TENSORS} HAVING y IS NOT NULL"
FRAME_LABEL = f"SELECT * EXCLUDE (x) FROM ({BUILD_TRAINING_SET})"
CAUSAL_TRAINING_SET = f"{WITH_CHANNELS} {CAUSAL_SAMPLES}"

BUILD_SLIDING_WINDOWS = f"{_windows(252, IN_WATCHLIST, 1)} SELECT * FROM cut"
DENSE_SLIDING_WINDOWS = (
    f"{_windows(60, IN_WATCHLIST, 0)} {_SELECT_WINDOWS} WHERE NOT is_remainder"
)
SLIDING_WINDOWS = f"{_windows(252, 'true', 1)} {_SELECT_WINDOWS} WHERE NOT is_remainder"
SHORT_YEAR_REMAINDER = (
    f"{_windows(252, 'true', 1)} {_SELECT_WINDOWS} WHERE is_remainder"
)

LABEL_LEAK_AUDIT = f"""
WITH cells AS (
    SELECT unnest(range(756)) AS place, unnest(flatten(x))::DOUBLE AS cell, y::DOUBLE AS y
    FROM ({BUILD_TRAINING_SET})
)
SELECT (place // 3)::INT AS step, (place % 3)::INT AS channel, count(cell) AS pairs,
    count(*) FILTER (cell = y) AS equal_to_label, {correlation("cell", "y")} AS correlation
FROM range(756) AS places(place) LEFT JOIN (SELECT * FROM cells WHERE isfinite(cell)) USING (place)
GROUP BY place"""
