"""Queries that stream all available data from a feed and return the resulting sink table."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators.drops import filter_dated_files
from barloom.schemas import BAR_COLUMNS, SOURCE_FILE_SCHEMA
from barloom.session import new_scratch_path
from barloom.sources.market import Market
from barloom.streaming import aggregates, signals
from barloom.streaming.continuation import IncrementalComputation, continue_history
from barloom.streaming.ingest import CsvIntake, append_daily_files, ingest_csv_lines
from barloom.streaming.progress import StreamCheckpoint


def _read_drop_stream(spark: SparkSession, folder: str) -> DataFrame:
    return filter_dated_files(Market(spark, folder).stream("bar_drops"))


def _create_progress(spark: SparkSession) -> StreamCheckpoint:
    return StreamCheckpoint(spark, new_scratch_path(spark, "progress"))


def stream_daily_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the daily files into the base table and return the appended rows with their source file names."""
    table = Market(spark, folder).writable("daily_bars")
    append_daily_files(_read_drop_stream(spark, folder), table, _create_progress(spark))
    return table.read_loads(SOURCE_FILE_SCHEMA).select("file_name", *BAR_COLUMNS)


def stream_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the daily CSV files and count the accepted, quarantined and skipped lines per file."""
    market = Market(spark, folder)
    intake = CsvIntake.under(spark, new_scratch_path(spark, "intake"))
    lines_stream = market.stream("drop_lines")
    ingest_csv_lines(
        lines_stream, lambda: market.listing("daily"), intake, _create_progress(spark)
    )
    return intake.file_counts()


def stream_metrics_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the metrics feed and return each ticker's latest liquidity and candidate status."""
    market = Market(spark, folder)
    inputs = (
        market.stream("metrics_feed"),
        market.table("ticker_metrics"),
        market.table("ticker_master"),
    )
    return aggregates.keep_candidates(
        *inputs, new_scratch_path(spark, "candidates"), _create_progress(spark)
    ).read()


def stream_bar_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the streamed bars and return the latest version of each."""
    output_path = new_scratch_path(spark, "latest-bars")
    return aggregates.keep_latest_bars(
        _read_drop_stream(spark, folder), output_path, _create_progress(spark)
    ).read()


def stream_daily_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the streamed rows, distinct tickers and late-arriving rows for each bar date."""
    output_path = new_scratch_path(spark, "daily-loads")
    return aggregates.count_daily_loads(
        _read_drop_stream(spark, folder), output_path, _create_progress(spark)
    ).read()


def _run_incremental(
    spark: SparkSession,
    folder: str,
    computation: IncrementalComputation,
    universe: DataFrame | None = None,
) -> DataFrame:
    history_df = Market(spark, folder).table("daily_bars")
    output_path = new_scratch_path(spark, "signal")
    bars_stream = _read_drop_stream(spark, folder)
    return continue_history(
        computation,
        bars_stream,
        history_df,
        output_path,
        _create_progress(spark),
        universe,
    ).read()


def stream_macd(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the EMAs and MACD of each streamed bar incrementally, starting from the stored history."""
    return _run_incremental(spark, folder, signals.Macd())


def stream_reversion_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the streamed bars of watchlist tickers that close far below their 21-bar mean."""
    watchlist_df = Market(spark, folder).table("watchlist")
    return _run_incremental(spark, folder, signals.ReversionAlerts(), watchlist_df)


def stream_matured_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the forward-looking targets that become available as streamed bars arrive."""
    return _run_incremental(spark, folder, signals.MaturedTargets())


def stream_completed_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training samples that are completed and labelled as streamed bars arrive."""
    return _run_incremental(spark, folder, signals.CompletedFrames())
