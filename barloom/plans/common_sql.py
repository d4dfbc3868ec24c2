"""Shared DuckDB SQL fragments."""

from barloom.schemas import BAR_COLUMNS, BAR_VALUE_COLUMNS

BAR_COLUMNS_SQL = ", ".join(BAR_COLUMNS)
TICKER_WINDOW = "PARTITION BY ticker ORDER BY date"


def finite(value: str) -> str:
    """Build an expression that returns ``value``, or NULL if it is NaN or infinite."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def ratio(numerator: str, denominator: str) -> str:
    """Build a division expression in which nonzero/0 is a signed infinity and 0/0 is NULL."""
    return f"""CASE WHEN ({denominator}) <> 0 THEN ({numerator}) / ({denominator})
        WHEN ({denominator}) = 0 AND ({numerator}) <> 0 THEN sign({numerator}) * 'inf'::DOUBLE END"""


def rolling_stddev(value: str, over: str) -> str:
    """Build a windowed sample standard deviation that is exactly 0 when all values are equal."""
    return f"""CASE WHEN min({value}) OVER {over} = max({value}) OVER {over} THEN 0
        ELSE stddev_samp({value}) OVER {over} END"""


def correlation(left: str, right: str) -> str:
    """Build a Pearson correlation that is NULL if either side is constant over the non-NULL pairs."""
    return f"""CASE WHEN count(DISTINCT {left}) FILTER ({right} IS NOT NULL) > 1
        AND count(DISTINCT {right}) FILTER ({left} IS NOT NULL) > 1 THEN corr({left}, {right}) END"""


def file_date(extension: str) -> str:
    """Build an expression that parses the date from ``file_name``, or NULL if the name is malformed."""
    pattern = f"^bars_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})[.]{extension}$"
    return f"try_cast(regexp_extract(file_name, '{pattern}', 1) AS DATE)"


def is_after_watermark(date_expr: str, table: str = "daily_bars") -> str:
    """Build a predicate that is true if ``date_expr`` is after the table's maximum date, or it has none."""
    watermark = f"(SELECT max(stored.date) FROM {table} AS stored)"
    return f"({watermark} IS NULL OR {date_expr} > {watermark})"


def current(source: str, order_by: str = "lastupdated DESC") -> str:
    """Build a query that keeps the first row by ``order_by`` per ticker and date, nulling non-finite values."""
    finite_exprs = ", ".join(f"{finite(name)} AS {name}" for name in BAR_VALUE_COLUMNS)
    return f"""SELECT * REPLACE ({finite_exprs}) FROM {source}
        WHERE ticker IS NOT NULL AND date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY {order_by}) = 1"""


def merged_bars(new_rows: str) -> str:
    """Build a query that unions the base table with ``new_rows`` and keeps the latest version of each bar."""
    union_sql = f"(SELECT * FROM daily_bars UNION ALL BY NAME SELECT * FROM {new_rows})"
    order_by = "lastupdated DESC NULLS LAST, file_date DESC NULLS LAST"
    return f"SELECT {BAR_COLUMNS_SQL} FROM ({current(union_sql, order_by)})"


CURRENT_BARS = current("daily_bars")
IN_WATCHLIST = "ticker IN (SELECT ticker FROM watchlist)"
DROPS_WITH_FILE_DATE = f"(SELECT *, {file_date('parquet')} AS file_date FROM bar_drops)"
DATED_DROPS = f"(SELECT * FROM {DROPS_WITH_FILE_DATE} WHERE file_date IS NOT NULL)"
NEW_DROPS = f"(SELECT DISTINCT * FROM {DATED_DROPS} WHERE {is_after_watermark('file_date')} AND {is_after_watermark('date')})"
EXTENDED_BARS = merged_bars(NEW_DROPS)
EXTENDED_METRICS = f"""(SELECT * FROM ticker_metrics
    UNION ALL SELECT * FROM metrics_feed WHERE {is_after_watermark("date", "ticker_metrics")})"""
