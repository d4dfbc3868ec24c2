"""Queries for basic operations on the base bar table."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import panel
from barloom.schemas import BAR_KEYS
from barloom.sources.bars import read_bars
from barloom.sources.market import Market


def _read_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    return Market(spark, folder).table("daily_bars")


def scan_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Read all stored rows with the declared schema, replacing non-finite values with NULL."""
    return panel.nullify_non_finite(
        read_bars(spark, Market(spark, folder).path("daily_bars"))
    )


def select_series(spark: SparkSession, folder: str) -> DataFrame:
    """Select the adjusted close and volume of every current bar, pruning unused columns."""
    return panel.select_series(Market(spark, folder).bars(), ["closeadj", "volume"])


def since(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored rows dated on or after the start of the research period."""
    return panel.filter_since(_read_daily_bars(spark, folder))


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored rows that have no missing values."""
    return panel.drop_incomplete(_read_daily_bars(spark, folder))


def require_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored rows with a non-null ticker and date."""
    return panel.drop_null_keys(_read_daily_bars(spark, folder))


def min_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current bars of tickers with at least one trading year of history."""
    return panel.filter_by_min_bars(Market(spark, folder).histories())


def latest_per_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """Return all stored versions of each ticker's latest bar."""
    return panel.get_latest_per_ticker(_read_daily_bars(spark, folder))


def restrict_to_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current bars of tickers on the watchlist."""
    return Market(spark, folder).watched_bars()


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Return the base table's maximum date. A merge appends only rows after this watermark."""
    return panel.newest_date(_read_daily_bars(spark, folder))


def latest_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest date for each ticker."""
    return panel.get_latest_dates(_read_daily_bars(spark, folder))


def distinct_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct tickers in the base table."""
    return panel.get_distinct_tickers(_read_daily_bars(spark, folder))


def sort_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Sort the stored rows by ticker and date."""
    return panel.sort_panel(_read_daily_bars(spark, folder))


def stack(spark: SparkSession, folder: str) -> DataFrame:
    """Union the stored rows with all rows pending ingestion."""
    pending_df = Market(spark, folder).table("bar_drops").drop("file_name")
    return panel.union_by_name([_read_daily_bars(spark, folder), pending_df])


def calendar_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the year and a weekday flag for every current bar."""
    return panel.add_calendar_columns(Market(spark, folder).bars().select(*BAR_KEYS))
