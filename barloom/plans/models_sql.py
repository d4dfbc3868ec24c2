"""DuckDB SQL for splits and imputation. Fitted models are tested against direct solutions instead."""

from barloom.plans.common_sql import finite

_USABLE_SAMPLES = """(SELECT * FROM training_samples
    WHERE isfinite(y) AND len(x) = 252 AND len(list_filter(x, lambda step: len(step) = 3)) = 252)"""


def _numbered(order_by: str) -> str:
    return f"""WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY {order_by}) - 1 AS sample_index, count(*) OVER () * 4 // 5 AS seen,
        CASE WHEN sample_index < seen THEN 'train' ELSE 'test' END AS split,
        split = 'train' AND sample_index >= seen * 9 // 10 AS is_validation
    FROM {_USABLE_SAMPLES}
)"""


_WITH_TICKER_ORDER = _numbered("ticker, frame_id")
_WITH_PROFILE = f"""{_WITH_TICKER_ORDER}, cells AS (
    SELECT * REPLACE ({finite("cell")} AS cell) FROM (
        SELECT ticker, frame_id, split, unnest(range(756)) AS place, unnest(flatten(x))::DOUBLE AS cell
        FROM numbered
    )
), profile AS (
    SELECT place::INT AS feature_index, count(split) - count(cell) AS missing_cells,
        count(cell) AS present_cells, avg(cell) AS train_mean
    FROM range(756) AS places(place) LEFT JOIN (SELECT * FROM cells WHERE split = 'train') USING (place)
    GROUP BY place
)"""

READ_TRAINING_SET = "SELECT * FROM training_samples"
FLATTEN_TENSOR = f"SELECT ticker, frame_id, flatten(x) AS cells FROM {_USABLE_SAMPLES}"

ORDERED_SPLIT = f"""{_WITH_TICKER_ORDER}
SELECT ticker, frame_id, sample_index, CASE WHEN is_validation THEN 'validation' ELSE split END AS split
FROM numbered"""

CHRONOLOGICAL_SPLIT = f"""{_numbered("target_date, ticker, frame_id")}
SELECT ticker, frame_id, target_date, sample_index, split FROM numbered"""

VALIDATION_TAIL = f"""{_WITH_TICKER_ORDER}
SELECT ticker, frame_id, start_date, end_date, target_date, x, y FROM numbered WHERE is_validation"""

MISSING_CELL_PROFILE = f"{_WITH_PROFILE} SELECT * FROM profile"

MISSING_CELLS = f"""{_WITH_PROFILE}
SELECT max(missing_cells + present_cells) AS sample_count, sum(missing_cells)::BIGINT AS missing_cells
FROM profile"""

IMPUTE_SAMPLES = f"""{_WITH_PROFILE}
SELECT ticker, frame_id, split, list(coalesce(cell, train_mean, 0) ORDER BY place) AS features,
    (count(*) - count(cell))::INT AS filled_cells
FROM cells JOIN profile ON place = feature_index GROUP BY ticker, frame_id, split"""
