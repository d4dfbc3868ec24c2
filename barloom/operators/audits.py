"""Data quality checks for stored tables: row counts, duplicate keys, invalid values and gaps in history."""

import datetime as dt
from collections.abc import Mapping
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StringType

from barloom.functions import windows
from barloom.functions.columns import (
    all_not_null,
    first_matching_label,
    to_named_columns,
)
from barloom.functions.dates import day_of_month_bitmask, is_weekday, count_weekdays
from barloom.functions.numeric import change, finite_or_default, is_finite, number
from barloom.functions.text import literal, parse_field, quoted
from barloom.operators.history import Formulas, History, add_indicators
from barloom.operators.panel import (
    HISTORY_START,
    group_by_ticker_month,
    drop_null_keys,
    union_by_name,
)
from barloom.operators.screen import count_trading_days_in_month
from barloom.schemas import (
    BAR_VALUE_COLUMNS,
    BAR_KEYS,
    PRICE_COLUMNS,
    TRADING_DAYS_PER_YEAR,
    build_schema,
)
from barloom.session import create_local_df

# The theta sketch retains 2**14 hashes: counts are exact up to that many tickers, with about 0.8% error beyond.
_HLL_PRECISION_BITS = 14

_COLUMN_POSITION_SCHEMA = build_schema(table_name=StringType(), ordinal=IntegerType())
_CELLS_SCHEMA = build_schema(_COLUMN_POSITION_SCHEMA, value=StringType())
_COLUMNS_SCHEMA = build_schema(
    _COLUMN_POSITION_SCHEMA, column_name=StringType(), data_type=StringType()
)
_KEYED_ROWS_SCHEMA = build_schema(
    table_name=StringType(), key=StringType(), nulls=IntegerType()
)
_TABLE_TYPES_SCHEMA = build_schema(
    table_name=StringType(), column_types=ArrayType(StringType())
)


def compute_table_counts(df: DataFrame) -> DataFrame:
    """Return one row with the row count, exact distinct ticker count, null-key row count and latest date."""
    return df.selectExpr(
        "count(*) AS row_count",
        "count(DISTINCT ticker) AS ticker_count",
        f"count_if(NOT {all_not_null(BAR_KEYS)}) AS missing_key_rows",
        "max(date) AS newest_date",
    )


def compute_counts_by_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``compute_table_counts`` on each table and return one row per ``table_name``."""
    return union_by_name(
        compute_table_counts(df).selectExpr(f"{literal(name)} AS table_name", "*")
        for name, df in tables.items()
    )


def estimate_active_tickers(df: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct ticker count per year and overall (period ``all``).

    The table is scanned once, as the overall estimate merges the yearly sketches.
    """
    sketch = f"theta_sketch_agg(xxhash64(ticker), {_HLL_PRECISION_BITS})"
    sketches_df = (
        drop_null_keys(df)
        .groupBy(*to_named_columns(year="year(date)"))
        .agg(*to_named_columns(row_count="count(*)", sketch=sketch))
    )
    aggregates = to_named_columns(
        row_count="coalesce(sum(row_count), 0)",
        approx_tickers=f"theta_sketch_estimate(theta_union_agg(sketch, {_HLL_PRECISION_BITS}))",
    )
    yearly_df = sketches_df.groupBy(
        *to_named_columns(period="format_string('%04d', year)")
    ).agg(*aggregates)
    return yearly_df.unionByName(
        sketches_df.agg(*to_named_columns(period="'all'"), *aggregates)
    )


def find_duplicate_keys(df: DataFrame) -> DataFrame:
    """Return duplicate ``(ticker, date)`` keys with their version counts and their update and close ranges."""
    aggregates = to_named_columns(
        row_count="count(*)",
        versions="count(DISTINCT lastupdated)",
        first_updated="min(lastupdated)",
        last_updated="max(lastupdated)",
        min_close=f"min({finite_or_default('close')})",
        max_close=f"max({finite_or_default('close')})",
    )
    return drop_null_keys(df).groupBy(*BAR_KEYS).agg(*aggregates).where("row_count > 1")


def validate_bars(df: DataFrame) -> DataFrame:
    """Add a ``reason`` column naming the first check a row fails, or NULL if the row is valid.

    Rows that fail a check would produce missing or distorted features.
    """
    reason = first_matching_label(
        {
            "missing_key": f"NOT {all_not_null(BAR_KEYS)}",
            "missing_value": f"({' AND '.join(map(is_finite, BAR_VALUE_COLUMNS))}) IS NOT TRUE",
            "out_of_range": f"least({', '.join(PRICE_COLUMNS)}) <= 0 OR volume < 0",
            "inconsistent": "greatest(open, close) > high OR least(open, close) < low",
        }
    )
    return df.selectExpr("*", f"{reason} AS reason")


def find_adjustment_jumps(bars: DataFrame, threshold: float = 0.0025) -> DataFrame:
    """Return the current bars whose raw and adjusted returns differ by more than ``threshold``.

    Features and targets use the unadjusted close, so they treat a split or dividend as a price move.
    Each return is measured from the most recent earlier bar that has both closes.
    """

    def build_return_formulas(history: History) -> Formulas:
        return {
            "raw_return": change("close", history.lag("close")),
            "adjusted_return": change("closeadj", history.lag("closeadj")),
        }

    returns_df = add_indicators(
        bars.where("close > 0 AND closeadj > 0"), build_return_formulas
    )
    jumps_df = returns_df.where(
        f"abs(raw_return - adjusted_return) > {number(threshold)}"
    )
    return jumps_df.select(*BAR_KEYS, "raw_return", "adjusted_return")


def compute_history_coverage(
    df: DataFrame,
    start: str | dt.date = HISTORY_START,
    frame_size: int = TRADING_DAYS_PER_YEAR,
) -> DataFrame:
    """Return each ticker's date range, gap statistics and number of full frames."""
    # In a month's bitmask, each run of zeros between two ones represents consecutive days without a bar.
    zero_runs = f"split(trim(BOTH '0' FROM bin({day_of_month_bitmask('date')})), '1')"
    monthly_df = group_by_ticker_month(df).agg(
        *to_named_columns(
            row_count="count(*)",
            days=f"bit_count({day_of_month_bitmask('date')})",
            weekdays=f"bit_count({day_of_month_bitmask('date', is_weekday('date'))})",
            trading_days=count_trading_days_in_month(start),
            gap_within=f"if(min(date) < max(date), length(array_max({zero_runs})) + 1, NULL)",
            last_date="max(date)",
            date="min(date)",
        )
    )
    gaps_df = monthly_df.selectExpr(
        "*", f"datediff(date, {windows.lag('last_date')}) AS gap_before"
    )
    return gaps_df.groupBy("ticker").agg(
        *to_named_columns(
            row_count="sum(row_count)",
            bar_days="sum(days)",
            first_date="min(date)",
            last_date="max(last_date)",
            trading_days="sum(trading_days)",
            missing_weekdays=f"{count_weekdays('min(date)', 'max(last_date)')} - sum(weekdays)",
            longest_gap_days="max(greatest(gap_within, gap_before))",
            full_frames=f"sum(days) div {frame_size}",
        )
    )


def _unpivot_to_cells(name: str, table: DataFrame) -> DataFrame:
    """Unpivot a table to one row per cell, casting values to strings in a way that preserves equality."""
    # Adding zero normalises -0.0 to 0.0.
    casts = (
        f"string({quoted(column)}{' + 0' * (dtype == 'double')})"
        for column, dtype in table.dtypes
    )
    return table.selectExpr(
        literal(name), f"posexplode(array({', '.join(casts)}))"
    ).toDF(*_CELLS_SCHEMA.fieldNames())


def summarize_columns(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Profile each column of each table: data type, non-null and distinct counts, and min/max or total length.

    All tables share the same two aggregations, and partial aggregation deduplicates values before the shuffle.
    """
    columns = [
        (name, ordinal, *column)
        for name, table in tables.items()
        for ordinal, column in enumerate(table.dtypes)
    ]
    cells_df = union_by_name(
        [
            create_local_df(spark, [], _CELLS_SCHEMA),
            *starmap(_unpivot_to_cells, tables.items()),
        ]
    ).where("value IS NOT NULL")
    value_counts_df = cells_df.groupBy(*cells_df.columns).count()
    range_specs = {
        "number": (
            "if(value RLIKE '^[-0-9I]', try_cast(value AS double), NULL)",
            "data_type IN ('bigint', 'double')",
        ),
        "date": (parse_field("value", "date"), "data_type = 'date'"),
    }
    metrics = {
        f"{agg}_{name}": (f"{agg}({expr})", condition)
        for name, (expr, condition) in range_specs.items()
        for agg in ("min", "max")
    }
    metrics["total_length"] = ("sum(count * length(value))", "data_type = 'string'")
    stats_df = value_counts_df.groupBy("table_name", "ordinal").agg(
        *to_named_columns(
            value_count="sum(count)",
            distinct_values="count(*)",
            **{name: expr for name, (expr, _) in metrics.items()},
        )
    )
    return (
        create_local_df(spark, columns, _COLUMNS_SCHEMA)
        .join(stats_df, ["table_name", "ordinal"], "left")
        .selectExpr(
            *_COLUMNS_SCHEMA.fieldNames(),
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in ("value_count", "distinct_values")
            ),
            *(
                f"if({condition}, {name}, NULL) AS {name}"
                for name, (_, condition) in metrics.items()
            ),
        )
    )


def _to_keyed_rows(name: str, table: DataFrame, key_column: str | None) -> DataFrame:
    null_count = f"size(array_remove(array({', '.join(f'{quoted(column)} IS NULL' for column in table.columns)}), false))"
    keyed_df = table.selectExpr(
        literal(name),
        f"coalesce({quoted(key_column)}, '')" if key_column else "''",
        null_count,
    )
    return keyed_df.toDF(*_KEYED_ROWS_SCHEMA.fieldNames())


def summarize_by_key(
    spark: SparkSession, tables: Mapping[str, DataFrame], keys: Mapping[str, str | None]
) -> DataFrame:
    """Return the row count, NULL count and column types for each table and ``key`` value.

    ``keys`` maps each table to the string column to group by. The ``key`` is an empty string if that value is
    NULL or the table has no key column. An empty table produces one row with zero counts.
    """
    keyed_df = union_by_name(
        [
            create_local_df(spark, [], _KEYED_ROWS_SCHEMA),
            *(_to_keyed_rows(name, tables[name], keys[name]) for name in tables),
        ]
    )
    counts_df = keyed_df.groupBy("table_name", "key").agg(
        *to_named_columns(row_count="count(*)", null_cells="sum(nulls)")
    )
    types_df = create_local_df(
        spark,
        [(name, [dtype for _, dtype in tables[name].dtypes]) for name in tables],
        _TABLE_TYPES_SCHEMA,
    )
    summary_df = types_df.join(counts_df, "table_name", "left").fillna(
        {"key": "", "row_count": 0, "null_cells": 0}
    )
    return summary_df.select(*counts_df.columns, "column_types")
