"""Select the incoming rows to merge, and report why the others are ignored.

A merge appends a row only if both the date in its file name and its own date are after the
table's high-water mark.
"""

import datetime as dt

from pyspark.sql import DataFrame

from barloom.functions.columns import (
    all_not_null,
    first_matching_label,
    to_named_columns,
)
from barloom.functions.dates import DAILY_PARQUET, DailyFilePattern, is_after
from barloom.functions.text import quoted
from barloom.operators.panel import (
    current_bars,
    drop_null_keys,
    salted_join,
    union_by_name,
)
from barloom.schemas import BAR_KEYS


def with_file_date(
    df: DataFrame, file_pattern: DailyFilePattern = DAILY_PARQUET
) -> DataFrame:
    """Add ``file_date``, parsed from ``file_name``. It is NULL if the name is invalid."""
    return df.selectExpr("*", f"{file_pattern.date_sql()} AS file_date")


def filter_dated_files(
    incoming_df: DataFrame, file_pattern: DailyFilePattern = DAILY_PARQUET
) -> DataFrame:
    """Keep the rows from validly named files and add their ``file_date``."""
    return with_file_date(incoming_df, file_pattern).where("file_date IS NOT NULL")


def filter_after_watermark(df: DataFrame, watermark: dt.date | None) -> DataFrame:
    """Keep the rows whose ``date``, and ``file_date`` if that column exists, are after ``watermark``."""
    date_columns = [name for name in ("date", "file_date") if name in df.columns]
    return df.where(
        " AND ".join(is_after(column, watermark) for column in date_columns)
    )


def deduplicate_per_file(incoming_df: DataFrame) -> DataFrame:
    """Remove exact duplicate rows within each file. Duplicates across files are kept."""
    if "file_name" not in incoming_df.columns:
        raise ValueError("the rows must carry their file_name")
    return incoming_df.distinct()


def build_file_inventory(
    listing_df: DataFrame,
    incoming_df: DataFrame,
    watermark: dt.date | None,
    file_pattern: DailyFilePattern = DAILY_PARQUET,
) -> DataFrame:
    """Return each listed daily file's date, status and row counts, including how many rows a merge would append."""
    files_df = with_file_date(
        listing_df.where(file_pattern.resembles_sql()).select("file_name"), file_pattern
    )
    counts_df = (
        incoming_df.groupBy(*incoming_df.columns)
        .agg(*to_named_columns(_copies="count(*)"))
        .groupBy("file_name")
        .agg(
            *to_named_columns(
                total="sum(_copies)",
                once="count(*)",
                new=f"count_if({is_after('date', watermark)})",
            )
        )
    )
    status_expr = first_matching_label(
        {"bad_name": "file_date IS NULL", "new": is_after("file_date", watermark)},
        otherwise="stale",
    )
    return files_df.join(counts_df, "file_name", "left").selectExpr(
        "file_name",
        "file_date",
        f"{status_expr} AS status",
        "coalesce(total, 0) AS row_count",
        "coalesce(once, 0) AS distinct_rows",
        f"if({status_expr} = 'new', coalesce(new, 0), 0) AS new_rows",
    )


def find_ignored_rows(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    watermark: dt.date | None,
    file_pattern: DailyFilePattern = DAILY_PARQUET,
) -> DataFrame:
    """Return the incoming rows that a merge ignores, with the reason and a comparison to the stored bar."""
    reasons = {"bad_name": "file_date IS NULL"}
    if watermark is not None:
        reasons |= {
            "stale_file": f"NOT {is_after('file_date', watermark)}",
            "no_date": "date IS NULL",
            "old_date": f"NOT {is_after('date', watermark)}",
        }
    ignored_df = (
        with_file_date(incoming_df, file_pattern)
        .selectExpr(
            "file_name",
            *BAR_KEYS,
            "lastupdated",
            f"{first_matching_label(reasons)} AS reason",
        )
        .where("reason IS NOT NULL")
    )
    stored_versions_df = (
        drop_null_keys(stored_df)
        .groupBy(*BAR_KEYS)
        .agg(*to_named_columns(stored_stamp="max(lastupdated)"))
    )
    # When the incoming data is small enough to broadcast, Spark pushes this semi-join down to the table scan.
    matched_versions_df = stored_versions_df.join(
        ignored_df.select(*BAR_KEYS).distinct(), BAR_KEYS, "left_semi"
    )
    comparison_expr = first_matching_label(
        {"absent": "stored_stamp IS NULL", "newer": "lastupdated > stored_stamp"},
        otherwise="not_newer",
    )
    joined_df = salted_join(
        drop_null_keys(ignored_df), matched_versions_df, BAR_KEYS, "left"
    )
    null_key_df = ignored_df.where(f"NOT {all_not_null(BAR_KEYS)}")
    return union_by_name([joined_df, null_key_df], fill_missing=True).selectExpr(
        *ignored_df.columns, f"{comparison_expr} AS versus_stored"
    )


def get_bar_upserts(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the incoming bars that are new or have a later ``lastupdated`` than the stored bar.

    ``stored_df`` must be deduplicated. ``outcome`` is ``inserted`` or ``updated``; ties keep the stored bar.
    """
    latest_df = current_bars(incoming_df)
    stored_versions_df = stored_df.selectExpr(
        *BAR_KEYS, "lastupdated AS _stamp", "true AS _is_stored"
    )
    joined_df = latest_df.join(
        stored_versions_df.join(latest_df, BAR_KEYS, "left_semi"), BAR_KEYS, "left"
    )
    upsert_condition = (
        "_is_stored IS NULL OR coalesce(lastupdated > _stamp, lastupdated IS NOT NULL)"
    )
    return joined_df.where(upsert_condition).selectExpr(
        *map(quoted, latest_df.columns),
        "if(_is_stored, 'updated', 'inserted') AS outcome",
    )
