"""Queries that ingest landed files into tables and audit merge behavior."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs import merge
from barloom.jobs.compaction import compact_table
from barloom.jobs.convert import convert_daily_files
from barloom.jobs.nightly import run_nightly_refresh
from barloom.jobs.publish import publish_bars
from barloom.jobs.uploads import (
    reload_tables,
    register_stored_tables,
    summarise_by_ticker,
    summarise_loaded_tables,
)
from barloom.operators import drops
from barloom.operators.csv_lines import profile_uploads
from barloom.schemas import BAR_COLUMNS, BAR_SCHEMA, BAR_KEYS, SOURCE_FILE_SCHEMA
from barloom.session import new_scratch_path, create_isolated_session, create_local_df
from barloom.sources.market import Market
from barloom.sources.tables import LOAD, KeyedTable, AppendOnlyTable


def convert_daily_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Convert landed daily CSV files to typed bars partitioned by file date, and return the accepted rows."""
    output_path = new_scratch_path(spark, "convert")
    csv_files = Market(spark, folder).daily_csv_files()
    return convert_daily_files(
        csv_files, f"{output_path}/bars", f"{output_path}/rejected"
    ).accepted.read()


def merge_daily_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Append rows newer than the watermark from pending daily files, and return the base table."""
    market = Market(spark, folder)
    table = market.writable("daily_bars")
    merge.merge_daily_files(table, market.drops())
    return table.read()


def bootstrap_bar_table(spark: SparkSession, folder: str) -> DataFrame:
    """Run an initial load that creates the base table from the pending daily files."""
    table = AppendOnlyTable(spark, new_scratch_path(spark, "bootstrap"))
    merge.merge_daily_files(table, Market(spark, folder).drops())
    return table.read() if table.exists() else create_local_df(spark, [], BAR_SCHEMA)


def resume_stopped_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a merge after half of its files, resume it, and return the rows appended by each run."""
    market = Market(spark, folder)
    table = market.writable("daily_bars")
    landed_files = market.drops()
    first_run_file_count = len(merge.preview_merge(table, landed_files).files) // 2
    merge.merge_daily_files(table, landed_files, max_files=first_run_file_count)
    reopened_table = AppendOnlyTable(spark, table.path)
    second_run = merge.merge_daily_files(reopened_table, landed_files)
    run_number_expr = f"if(load = '{second_run.load or ''}', 2, 1) AS run_number"
    return reopened_table.read_loads(SOURCE_FILE_SCHEMA, LOAD).selectExpr(
        run_number_expr, "file_name", *BAR_COLUMNS
    )


def append_new_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Append newer rows from the metrics feed and return the updated metric history."""
    market = Market(spark, folder)
    table = market.writable("ticker_metrics")
    merge.append_metrics(table, market.table("metrics_feed"))
    return table.read()


def replay_daily_merges(spark: SparkSession, folder: str) -> DataFrame:
    """Replay one merge per landing date and count appended rows per file; late-arriving files are skipped."""
    market = Market(spark, folder)
    return merge.replay_merges(
        market.writable("daily_bars"), market.drops(), market.listing("daily")
    )


def compact_bar_table(spark: SparkSession, folder: str) -> DataFrame:
    """Run one merge per landing date, compact small files halfway and at the end, and return the base table."""
    market = Market(spark, folder)
    table = market.writable("daily_bars")
    daily_batches = merge.group_by_landing_date(market.drops(), market.listing("daily"))
    for batches in (
        daily_batches[: len(daily_batches) // 2],
        daily_batches[len(daily_batches) // 2 :],
    ):
        for batch in batches:
            merge.merge_daily_files(table, batch)
        compact_table(table)
    return table.read()


def upsert_bar_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all delivered corrections and backfills, and return the current bars with each row's outcome."""
    market = Market(spark, folder)
    table = KeyedTable(spark, new_scratch_path(spark, "keyed-bars"), BAR_KEYS).replace(
        market.histories()
    )
    return merge.upsert_bars(table, drops.filter_dated_files(market.table("bar_drops")))


def reload_csv_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite one table per uploaded CSV file and report its load status and row and column counts."""
    uploads = Market(spark, folder).uploads()
    return reload_tables(uploads, new_scratch_path(spark, "uploads")).drop("cause")


def infer_upload_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the schema of each well-formed upload from all of its lines."""
    uploads = Market(spark, folder).uploads()
    return (
        profile_uploads(uploads.lines, uploads.headers)
        .where("fault IS NULL")
        .drop("fault")
    )


def publish_current_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the bars, deduplicated to one row per ticker and date."""
    bars_df = Market(spark, folder).table("daily_bars")
    return publish_bars(bars_df, new_scratch_path(spark, "current-bars")).read()


def nightly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all landed data and return the feature matrix for the screened universe."""
    market = Market(spark, folder)
    return run_nightly_refresh(
        csv_files=market.daily_csv_files(),
        drops=market.drops(),
        metrics_feed=market.table("metrics_feed"),
        master=market.table("ticker_master"),
        bars=market.writable("daily_bars"),
        metrics=market.writable("ticker_metrics"),
        output=new_scratch_path(spark, "nightly"),
        as_of=dt.date.today(),
    ).read()


def drop_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List the landed daily Parquet files and the number of rows a merge would append from each."""
    market = Market(spark, folder)
    return drops.build_file_inventory(
        market.listing("daily"), market.table("bar_drops"), market.mark()
    )


def ignored_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the delivered rows that a merge would silently ignore, with the reason for each."""
    market = Market(spark, folder)
    return drops.find_ignored_rows(
        market.table("bar_drops"), market.table("daily_bars"), market.mark()
    )


def new_files(spark: SparkSession, folder: str) -> DataFrame:
    """List pending files whose filename date is after the base table's watermark, regardless of row dates."""
    market = Market(spark, folder)
    files_df = drops.filter_dated_files(
        market.table("bar_drops").select("file_name").distinct()
    )
    return drops.filter_after_watermark(files_df, market.mark())


def distinct_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pending rows, deduplicated within each file."""
    return drops.deduplicate_per_file(Market(spark, folder).table("bar_drops"))


def catalog_uploaded_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the uploads as tables that can be queried by name, and profile every column."""
    return summarise_loaded_tables(
        reload_tables(
            Market(spark, folder).uploads(), new_scratch_path(spark, "uploads")
        )
    )


def reopen_uploaded_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Reopen the uploaded tables in a new session using only the store path, and summarize them by ticker."""
    store_path = new_scratch_path(spark, "uploads")
    reader_session = create_isolated_session(spark)
    reload_tables(Market(create_isolated_session(spark), folder).uploads(), store_path)
    return summarise_by_ticker(
        reader_session, register_stored_tables(reader_session, store_path)
    )
