"""DuckDB SQL for CSV conversion, merges and their reports."""

from barloom.plans.common_sql import (
    BAR_COLUMNS_SQL,
    CURRENT_BARS,
    DATED_DROPS,
    EXTENDED_METRICS,
    DROPS_WITH_FILE_DATE,
    NEW_DROPS,
    current,
    file_date,
    is_after_watermark,
    merged_bars,
)
from barloom.plans.features_sql import with_features
from barloom.plans.universe_sql import screened_tickers_sql
from barloom.schemas import BAR_COLUMNS, BAR_VALUE_COLUMNS

_TYPE_PATTERNS = {
    "BOOLEAN": "(?i)true|false",
    "BIGINT": r"[+-]?\d+",
    "DOUBLE": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "DATE": r"\d{4}-\d\d-\d\d",
    "TIMESTAMP": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?",
}


def _try_cast_sql(expr: str, kind: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{_TYPE_PATTERNS[kind]}') THEN try_cast({expr} AS {kind}) END"


def _fields(line: str) -> str:
    return f"""list_transform(regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END)"""


def _validated_lines_sql() -> str:
    column_types = {
        "date": "DATE",
        **dict.fromkeys(BAR_VALUE_COLUMNS, "DOUBLE"),
        "lastupdated": "TIMESTAMP",
    }
    cast_exprs, checks = [], []
    for name, sql_type in column_types.items():
        field_expr = f"trim(fields[list_position(names, '{name}')], ' ')"
        null_values = "'', 'N/A', 'NaN'" if sql_type == "DOUBLE" else "''"
        cast_exprs.append(f"{_try_cast_sql(field_expr, sql_type)} AS {name}")
        checks.append(f"({name} IS NOT NULL OR {field_expr} IN ({null_values}))")
    return f"""(
    SELECT file_name, line, file_date, nullif(fields[list_position(names, 'ticker')], '') AS ticker,
        {", ".join(cast_exprs)},
        coalesce(len(fields) = len(names) AND {" AND ".join(checks)}, false) AS is_accepted
    FROM (SELECT *, {_fields("line")} AS fields FROM drop_lines) LEFT JOIN (
        SELECT file_name, {file_date("csv")} AS file_date, {_fields("header")} AS names FROM landed_files
        WHERE folder = 'daily' AND file_date IS NOT NULL AND list_has_all(names, {BAR_COLUMNS})
    ) USING (file_name))"""


VALIDATED_LINES = _validated_lines_sql()

CONVERT_DAILY_CSV = (
    f"SELECT file_date, {BAR_COLUMNS_SQL} FROM {VALIDATED_LINES} WHERE is_accepted"
)
MERGE_DAILY_DROPS = (
    f"SELECT * FROM daily_bars UNION ALL SELECT {BAR_COLUMNS_SQL} FROM {NEW_DROPS}"
)
BOOTSTRAP_BAR_TABLE = (
    f"SELECT {BAR_COLUMNS_SQL} FROM (SELECT DISTINCT * FROM {DATED_DROPS})"
)
APPEND_NEW_METRICS = f"SELECT * FROM {EXTENDED_METRICS}"
PUBLISH_CURRENT_BARS = CURRENT_BARS
DISTINCT_PER_FILE = "SELECT DISTINCT * FROM bar_drops"
NEW_FILES = f"SELECT DISTINCT file_name, file_date FROM {DATED_DROPS} WHERE {is_after_watermark('file_date')}"

RESUME_STOPPED_MERGE = f"""
WITH first_files AS (
    SELECT file_name FROM ({NEW_FILES})
    QUALIFY row_number() OVER (ORDER BY file_name) <= count(*) OVER () // 2
), first_run AS (SELECT * FROM {NEW_DROPS} WHERE file_name IN (FROM first_files)
), halfway AS (SELECT date FROM daily_bars UNION ALL SELECT date FROM first_run)
SELECT 1 AS run_number, file_name, {BAR_COLUMNS_SQL} FROM first_run
UNION ALL SELECT 2, file_name, {BAR_COLUMNS_SQL} FROM {NEW_DROPS}
WHERE file_name NOT IN (FROM first_files)
    AND {is_after_watermark("file_date", "halfway")} AND {is_after_watermark("date", "halfway")}"""

REPLAY_DAILY_MERGES = f"""
WITH RECURSIVE files AS (
    SELECT file_name, {file_date("parquet")} AS file_date, landed_at::DATE AS run_date, newest,
        dense_rank() OVER (ORDER BY landed_at::DATE) AS run
    FROM landed_files
    LEFT JOIN (SELECT file_name, max(date) AS newest FROM bar_drops GROUP BY ALL) USING (file_name)
    WHERE folder = 'daily' AND file_date IS NOT NULL
), marks AS (
    SELECT 1 AS run, max(date) AS mark FROM daily_bars
    UNION ALL
    SELECT run + 1, greatest(mark, max(newest) FILTER (mark IS NULL OR file_date > mark))
    FROM marks JOIN files USING (run) GROUP BY run, mark
)
SELECT file_name, run_date, mark,
    CASE WHEN file_date <= mark THEN 'skipped' ELSE 'merged' END AS status,
    count(lastupdated) FILTER (mark IS NULL OR file_date > mark AND date > mark) AS appended_rows
FROM files JOIN marks USING (run) LEFT JOIN ({DISTINCT_PER_FILE}) USING (file_name) GROUP BY ALL"""

COMPACT_BAR_TABLE = f"""
SELECT * FROM daily_bars UNION ALL
SELECT {BAR_COLUMNS_SQL} FROM ({DISTINCT_PER_FILE}) JOIN ({REPLAY_DAILY_MERGES}) USING (file_name)
WHERE status = 'merged' AND (mark IS NULL OR date > mark)"""

_UPSERT_CANDIDATES = f"""(SELECT *, bool_or(file_name IS NULL) OVER (PARTITION BY ticker, date) AS was_stored
    FROM (SELECT * FROM daily_bars UNION ALL BY NAME SELECT * FROM {DATED_DROPS}))"""

UPSERT_BAR_CORRECTIONS = f"""
SELECT {BAR_COLUMNS_SQL},
    CASE WHEN file_name IS NULL THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END AS outcome
FROM ({current(_UPSERT_CANDIDATES, "lastupdated DESC, file_name DESC NULLS FIRST")})"""

DROP_FILE_INVENTORY = f"""
WITH files AS (
    SELECT file_name, {file_date("parquet")} AS file_date, CASE
        WHEN file_date IS NULL THEN 'bad_name' WHEN {is_after_watermark("file_date")} THEN 'new' ELSE 'stale'
        END AS status
    FROM landed_files
    WHERE folder = 'daily' AND starts_with(file_name, 'bars_') AND ends_with(file_name, '.parquet')
), once AS (SELECT *, {is_after_watermark("date")} AS is_new FROM (SELECT *, count(*) AS copies FROM bar_drops GROUP BY ALL))
SELECT file_name, file_date, status, coalesce(sum(copies), 0)::BIGINT AS row_count,
    count(copies) AS distinct_rows, count(copies) FILTER (status = 'new' AND is_new) AS new_rows
FROM files LEFT JOIN once USING (file_name) GROUP BY ALL"""

IGNORED_ROW_AUDIT = f"""
SELECT * FROM (
    SELECT file_name, ticker, date, lastupdated, CASE
        WHEN file_date IS NULL THEN 'bad_name'
        WHEN NOT {is_after_watermark("file_date")} THEN 'stale_file'
        WHEN {is_after_watermark("date")} THEN NULL
        WHEN date IS NULL THEN 'no_date'
        ELSE 'old_date' END AS reason,
        CASE WHEN stamp IS NULL THEN 'absent' WHEN lastupdated > stamp THEN 'newer'
        ELSE 'not_newer' END AS versus_stored
    FROM {DROPS_WITH_FILE_DATE}
    LEFT JOIN (SELECT ticker, date, max(lastupdated) AS stamp FROM daily_bars GROUP BY ALL)
    USING (ticker, date)
) WHERE reason IS NOT NULL"""

_WITH_UPLOADS = f"""
WITH records AS (SELECT file_name, {_fields("line")} AS fields FROM upload_lines WHERE line <> ''
), uploads AS (
    SELECT file_name, names, count(fields) AS record_count,
        names IS NOT NULL AND count(*) FILTER (len(fields) <> len(names)) = 0 AS is_sound
    FROM (
        SELECT file_name, {_fields("nullif(header, '')")} AS names FROM landed_files
        WHERE folder = 'uploads' AND lower(file_name) LIKE '%.csv'
    ) LEFT JOIN records USING (file_name) GROUP BY file_name, names
)"""

RELOAD_CSV_TABLES = f"""{_WITH_UPLOADS}
SELECT file_name, lower(file_name)[:-5] AS table_name,
    CASE WHEN is_sound THEN 'loaded' ELSE 'failed' END AS status,
    CASE WHEN is_sound THEN record_count END AS row_count,
    CASE WHEN is_sound THEN len(names)::INT END AS column_count
FROM uploads"""

_TYPE_INFERENCE_CASES = " ".join(
    f"WHEN bool_and({_try_cast_sql('field', sql_type)} IS NOT NULL) FILTER (field <> '') THEN '{sql_type.lower()}'"
    for sql_type in ["BOOLEAN", "BIGINT", "DOUBLE", "DATE"]
)

INFER_UPLOAD_SCHEMAS = f"""{_WITH_UPLOADS}, cells AS (
    SELECT file_name, unnest(range(len(names)))::INT AS ordinal, unnest(names) AS column_name,
        unnest(fields) AS field
    FROM uploads LEFT JOIN records USING (file_name) WHERE is_sound
)
SELECT file_name, ordinal, column_name, CASE {_TYPE_INFERENCE_CASES} ELSE 'string' END AS inferred_type,
    count(*) FILTER (field = '') AS null_count
FROM cells GROUP BY file_name, ordinal, column_name"""

_TYPED_FIELD = """CASE data_type WHEN 'boolean' THEN lower(field) WHEN 'bigint' THEN try_cast(field AS BIGINT)::TEXT
    WHEN 'double' THEN (try_cast(field AS DOUBLE) + 0.0::DOUBLE)::TEXT ELSE field END"""

_STORED_COLUMNS = f"""
    SELECT file_name, lower(file_name)[:-5] AS table_name, ordinal, column_name, inferred_type AS data_type
    FROM ({INFER_UPLOAD_SCHEMAS}) QUALIFY file_name = max(file_name) OVER (PARTITION BY table_name)"""

REOPEN_UPLOADED_TABLES = f"""
WITH stored AS (
    SELECT file_name, table_name, list(data_type ORDER BY ordinal) AS column_types,
        min(ordinal + 1) FILTER (column_name = 'ticker') AS place
    FROM ({_STORED_COLUMNS}) GROUP BY ALL
), records AS (SELECT file_name, {_fields("line")} AS fields FROM upload_lines WHERE line <> '')
SELECT table_name, concat(CASE WHEN column_types[place] = 'string' THEN fields[place] END) AS ticker,
    count(fields) AS row_count, coalesce(sum(len([x FOR x IN fields IF x = ''])), 0)::BIGINT AS null_cells, column_types
FROM stored LEFT JOIN records USING (file_name) GROUP BY ALL"""

CATALOG_UPLOADED_TABLES = f"""
WITH columns AS ({_STORED_COLUMNS}
), named AS (
    SELECT * REPLACE (CASE WHEN column_name = '' THEN 'column_' || ordinal
        WHEN row_number() OVER (PARTITION BY file_name, lower(column_name) ORDER BY ordinal) > 1
        THEN column_name || '_' || ordinal ELSE column_name END AS column_name)
    FROM columns
), cells AS (
    SELECT named.*, nullif(fields[ordinal + 1], '') AS field
    FROM named LEFT JOIN (SELECT file_name, {_fields("line")} AS fields FROM upload_lines) USING (file_name)
)
SELECT table_name, ordinal, column_name, data_type, count(field) AS value_count,
    count(DISTINCT {_TYPED_FIELD}) AS distinct_values,
    min(try_cast(field AS DOUBLE)) FILTER (data_type IN ('bigint', 'double')) AS min_number,
    max(try_cast(field AS DOUBLE)) FILTER (data_type IN ('bigint', 'double')) AS max_number,
    min(try_cast(field AS DATE)) FILTER (data_type = 'date') AS min_date,
    max(try_cast(field AS DATE)) FILTER (data_type = 'date') AS max_date,
    (sum(length(field)) FILTER (data_type = 'string'))::BIGINT AS total_length
FROM cells GROUP BY table_name, ordinal, column_name, data_type"""

_REFRESHED_BARS = merged_bars(
    f"""(SELECT file_date, {BAR_COLUMNS_SQL} FROM {NEW_DROPS} UNION ALL
    SELECT * FROM ({CONVERT_DAILY_CSV}) WHERE {is_after_watermark("file_date")} AND {is_after_watermark("date")})"""
)
_REFRESHED_UNIVERSE = screened_tickers_sql(f"({_REFRESHED_BARS})", EXTENDED_METRICS)

NIGHTLY_REFRESH = f"""{with_features(_REFRESHED_BARS, f"ticker IN ({_REFRESHED_UNIVERSE})")}
SELECT * FROM matrix"""
