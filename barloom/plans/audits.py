"""Data quality queries for the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs.publish import quarantine_bars
from barloom.operators import audits
from barloom.session import new_scratch_path
from barloom.sources.market import Market


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts for the base table after deduplicating to the latest version of each bar."""
    return audits.compute_table_counts(Market(spark, folder).bars())


def table_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count, ticker count and latest date of each stored table and pending feed."""
    market = Market(spark, folder)
    table_names = ["daily_bars", "bar_drops", "ticker_metrics", "metrics_feed"]
    return audits.compute_counts_by_table(
        {name: market.table(name) for name in table_names}
    )


def approx_active_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Return a low-cost approximate count of distinct tickers with bars, per year and overall."""
    return audits.estimate_active_tickers(Market(spark, folder).table("daily_bars"))


def repeated_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate (ticker, date) keys, which would misalign every lookback window."""
    return audits.find_duplicate_keys(Market(spark, folder).table("daily_bars"))


def quarantine_bad_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the base table and return the quarantined rows with their rejection reasons."""
    output_path = new_scratch_path(spark, "validation")
    bars_df = Market(spark, folder).table("daily_bars")
    _, quarantine_table = quarantine_bars(
        bars_df, f"{output_path}/valid", f"{output_path}/quarantine"
    )
    return quarantine_table.read()


def ticker_history_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the date range, completeness and usable length of each ticker's history."""
    return audits.compute_history_coverage(Market(spark, folder).table("daily_bars"))


def price_adjustment_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find splits and dividends that appear as spurious price moves in features and targets."""
    return audits.find_adjustment_jumps(Market(spark, folder).bars())
