"""Basic operations on a panel: a table keyed by ticker and date."""

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from barloom.functions import windows
from barloom.functions.columns import to_select_exprs, all_not_null, to_named_columns
from barloom.functions.dates import date_literal, is_weekday
from barloom.functions.numeric import finite_or_default
from barloom.functions.text import quoted
from barloom.schemas import BAR_KEYS, TRADING_DAYS_PER_YEAR

HISTORY_START = dt.date(1998, 1, 1)

# Small enough for a task to sort in memory, even with all feature columns added.
BARS_PER_TASK = 500_000

# A repartitioning function that keeps all versions of a bar in the same partition.
Layout = Callable[[DataFrame], DataFrame]

_EARLIEST = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_STAMP = f"coalesce(lastupdated, {_EARLIEST})"
_FILE_DAY = "unix_date(coalesce(file_date, DATE '0001-01-01'))"

# Pack the timestamp and file date into one fixed-width number so Spark can aggregate without sorting.
_STAMP_THEN_FILE_DAY = f"cast(timestampdiff(MICROSECOND, {_EARLIEST}, {_STAMP}) AS decimal(19)) * {2**32} + {_FILE_DAY}"


def drop_null_keys(rows: DataFrame) -> DataFrame:
    """Drop rows with a NULL ticker or date."""
    return rows.where(all_not_null(BAR_KEYS))


def filter_since(rows: DataFrame, start: str | dt.date = HISTORY_START) -> DataFrame:
    """Keep rows dated on or after ``start``."""
    return rows.where(f"date >= {date_literal(start)}")


def select_series(
    rows: DataFrame, columns: Sequence[str], ticker: str | None = None
) -> DataFrame:
    """Select the key columns and ``columns``, optionally filtered to one ticker."""
    series_df = rows.select(*BAR_KEYS, *columns)
    return series_df if ticker is None else series_df.where(F.col("ticker") == ticker)


def drop_incomplete(rows: DataFrame) -> DataFrame:
    """Drop rows with NULL or NaN in any column. Infinities are not treated as missing."""
    return rows.dropna(subset=[quoted(name) for name in rows.columns])


def nullify_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinities with NULL in every floating-point column."""
    column_exprs = {
        name: (
            finite_or_default(quoted(name))
            if dtype in ("double", "float")
            else quoted(name)
        )
        for name, dtype in rows.dtypes
    }
    return rows.selectExpr(*to_select_exprs(column_exprs))


def bucket_count(rows: DataFrame) -> int:
    """Count ``rows`` and return a partition or bucket count that keeps tasks small and uses every core."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        -(-rows.count() // BARS_PER_TASK),
    )


def keep_max_per_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the row with the maximum ``order`` per key. ``order`` must not be NULL for all rows of a key.

    This uses an aggregation, so skewed keys are partially aggregated in each task before the
    shuffle, and unused columns are pruned.
    """
    agg_exprs = {
        name: f"max_by({quoted(name)}, {order})"
        for name in rows.columns
        if name not in keys
    }
    return (
        rows.groupBy(*keys)
        .agg(*to_named_columns(**agg_exprs))
        .selectExpr(*map(quoted, rows.columns))
    )


def _deduplicate_skewed_tickers(df: DataFrame) -> DataFrame:
    """Deduplicate only tickers with over ``BARS_PER_TASK`` rows. There are fewer such tickers than tasks."""
    skewed_tickers = [
        row.ticker
        for row in df.groupBy("ticker")
        .count()
        .where(f"count > {BARS_PER_TASK}")
        .collect()
    ]
    if not skewed_tickers:
        return df
    is_skewed = F.col("ticker").isin(skewed_tickers)
    return union_by_name(
        [df.where(~is_skewed), get_latest_versions(df.where(is_skewed))]
    )


def get_latest_versions(rows: DataFrame, layout: Layout | None = None) -> DataFrame:
    """Deduplicate by ticker and date, keeping the latest ``lastupdated``, then the latest ``file_date``.

    Rows with a NULL key are dropped, NULL timestamps rank as oldest, and values are left unchanged.

    By default this is a lazy aggregation in which each task holds every bar of its input split, which suits
    narrow rows. For full-width bars, pass the ``layout`` that the next step needs: deduplication then runs
    on the sorted output of that single shuffle, after a scan of the keys has detected any skewed tickers.
    """
    valid_df = drop_null_keys(rows)
    sort_exprs = [
        expr
        for name, expr in (("lastupdated", _STAMP), ("file_date", _FILE_DAY))
        if name in rows.columns
    ]
    if layout:
        order_by = ", ".join(f"{expr} DESC" for expr in sort_exprs) or "date"
        row_number_expr = f"row_number() OVER (PARTITION BY ticker, date ORDER BY {order_by}) AS _version"
        return (
            layout(_deduplicate_skewed_tickers(valid_df))
            .selectExpr("*", row_number_expr)
            .where("_version = 1")
            .drop("_version")
        )
    if not sort_exprs:
        return valid_df.dropDuplicates(BAR_KEYS)
    return keep_max_per_key(
        valid_df,
        BAR_KEYS,
        sort_exprs[0] if len(sort_exprs) == 1 else _STAMP_THEN_FILE_DAY,
    )


def current_bars(rows: DataFrame, layout: Layout | None = None) -> DataFrame:
    """Return the latest version of every bar, with non-finite values replaced by NULL.

    Every per-ticker operator expects this form. Each ticker has at most one row per calendar day,
    however often its bars were resent, which bounds skew in downstream tasks.
    For ``layout``, see ``get_latest_versions``.
    """
    return get_latest_versions(nullify_non_finite(rows.drop("file_name")), layout).drop(
        "file_date"
    )


def get_current_histories(rows: DataFrame, buckets: int | None = None) -> DataFrame:
    """Return ``current_bars`` hash-partitioned by ticker and sorted, so per-ticker steps need no shuffle or sort."""
    num_partitions = buckets or bucket_count(rows)
    return current_bars(rows, lambda df: df.repartition(num_partitions, "ticker"))


def restrict_to_universe(rows: DataFrame, universe: DataFrame) -> DataFrame:
    """Keep rows whose ticker is in ``universe``, ignoring its duplicate and NULL entries.

    No broadcast hint is set. Spark broadcasts a universe that it measures to be small and pushes the
    join below ``current_bars``, down to the scan. A large universe reuses the shuffle by ticker.
    """
    return rows.join(universe.select("ticker"), "ticker", "left_semi")


def _add_deterministic_row_id(rows: DataFrame) -> DataFrame:
    """Add ``_position``, a row ID that is unique even for duplicate rows and stable across task retries.

    Each partition is first sorted by row hash, because its rows may arrive in a different order on retry.
    """
    hashable_cols = [
        quoted(name)
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return rows.sortWithinPartitions(F.xxhash64(*hashable_cols)).withColumn(
        "_position", F.monotonically_increasing_id()
    )


def salted_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str, salts: int = 16
) -> DataFrame:
    """Perform an inner, left or semi join, using salting to handle skewed join keys in ``rows``.

    ``rows`` is distributed round-robin over ``salts`` salt values, and ``other`` is replicated for each one.
    """
    salted_df = _add_deterministic_row_id(rows).selectExpr(
        "* EXCEPT (_position)", f"_position % {salts} AS _salt"
    )
    replicated_df = other.selectExpr(
        "*", f"explode(sequence(0L, {salts - 1})) AS _salt"
    )
    joined_df = salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
    return joined_df.selectExpr(
        *map(quoted, dict.fromkeys([*rows.columns, *joined_df.columns]))
    )


def salted_semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi join ``rows`` on all columns of ``keys_df``, using salting to handle skewed join keys."""
    return salted_join(rows, keys_df, keys_df.columns, "left_semi")


def filter_by_min_bars(
    bars: DataFrame, count: int = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Keep the bars of tickers that have at least ``count`` bars."""
    counted_df = bars.selectExpr("*", f"{windows.overall('count(*)')} AS _bars")
    return counted_df.where(f"_bars >= {count}").drop("_bars")


def get_distinct_tickers(rows: DataFrame) -> DataFrame:
    """Return the distinct non-NULL tickers."""
    return rows.select("ticker").where("ticker IS NOT NULL").distinct()


def group_by_ticker_month(rows: DataFrame) -> GroupedData:
    """Group rows with non-NULL keys by ticker and ``month_end``."""
    return drop_null_keys(rows).groupBy(
        "ticker", *to_named_columns(month_end="last_day(date)")
    )


def get_latest_dates(rows: DataFrame) -> DataFrame:
    """Return the latest ``date`` for each ticker."""
    return (
        drop_null_keys(rows).groupBy("ticker").agg(*to_named_columns(date="max(date)"))
    )


def get_latest_per_ticker(rows: DataFrame) -> DataFrame:
    """Return all rows on each ticker's own latest date, however old that date is."""
    return salted_semi_join(rows, get_latest_dates(rows))


def newest_date(rows: DataFrame) -> DataFrame:
    """Return a single row with the table's maximum date, or NULL if it has no dates."""
    return rows.selectExpr("max(date) AS newest_date")


def high_water_mark(rows: DataFrame) -> dt.date | None:
    """Collect the table's maximum date for use as a filter in later scans."""
    return newest_date(rows).collect()[0].newest_date


def add_calendar_columns(rows: DataFrame) -> DataFrame:
    """Add the ``year`` and ``is_weekday`` columns."""
    return rows.selectExpr(
        "*", "year(date) AS year", f"{is_weekday('date')} AS is_weekday"
    )


def sort_panel(
    rows: DataFrame, unique_keys: bool = False, count: int | None = None
) -> DataFrame:
    """Sort by ticker and date into ``count`` range partitions, or as many as Spark chooses.

    A row ID breaks ties, so duplicates of a skewed key are spread over as many partitions as
    they need. With ``unique_keys``, ties stay in the same partition, which saves a local sort.
    """
    partition_args = [count, *BAR_KEYS] if count else BAR_KEYS
    if unique_keys:
        return rows.repartitionByRange(*partition_args).sortWithinPartitions(*BAR_KEYS)
    return (
        _add_deterministic_row_id(rows)
        .repartitionByRange(*partition_args, "_position")
        .drop("_position")
        .sortWithinPartitions(*BAR_KEYS)
    )


def sort_into_ranges(rows: DataFrame, order: Sequence[str], count: int) -> DataFrame:
    """Sort ``rows`` into ``count`` range partitions of similar size, even if most rows tie on ``order``."""
    partitioned_df = _add_deterministic_row_id(rows).repartitionByRange(
        count, *order, "_position"
    )
    return partitioned_df.sortWithinPartitions(*order, "_position").drop("_position")


def union_by_name(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. Their columns may differ only if ``fill_missing`` is set."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)
