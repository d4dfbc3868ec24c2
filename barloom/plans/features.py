"""Queries for the feature blocks, the feature matrix and reports on it."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs.features import (
    extend_matrix,
    rebuild_matrix,
    reconcile_matrix,
    write_and_merge_blocks,
    write_block,
    write_matrix,
)
from barloom.jobs.merge import upsert_bars
from barloom.jobs.publish import publish_bars
from barloom.operators import blocks, panel, profiles
from barloom.operators.drops import filter_dated_files, filter_after_watermark
from barloom.operators.history import add_indicators
from barloom.operators.indicators import rolling_statistics
from barloom.operators.screen import screen_universe
from barloom.schemas import BAR_KEYS, TRADING_DAYS_PER_YEAR
from barloom.session import new_scratch_path
from barloom.sources.market import Market
from barloom.sources.parquet import write_parquet
from barloom.sources.tables import KeyedTable


def _write_and_read_block(
    spark: SparkSession, folder: str, block: blocks.Block
) -> DataFrame:
    store_path = new_scratch_path(spark, "features")
    return write_block(
        Market(spark, folder).histories(), block, store_path, dt.date.today()
    ).read()


def price_action_block(spark: SparkSession, folder: str) -> DataFrame:
    """Build a snapshot of returns, price ratios and daily ranges."""
    return _write_and_read_block(spark, folder, blocks.PRICE_ACTION)


def volume_volatility_block(spark: SparkSession, folder: str) -> DataFrame:
    """Build a snapshot of liquidity, volume spike and volatility features."""
    return _write_and_read_block(spark, folder, blocks.VOLUME_VOLATILITY)


def trend_block(spark: SparkSession, folder: str) -> DataFrame:
    """Build a snapshot of moving averages, their slope and MACD."""
    return _write_and_read_block(spark, folder, blocks.TREND)


def price_shape_block(spark: SparkSession, folder: str) -> DataFrame:
    """Build a snapshot of candlestick shapes and opening gaps."""
    return _write_and_read_block(spark, folder, blocks.PRICE_SHAPE)


def statistical_block(spark: SparkSession, folder: str) -> DataFrame:
    """Build a snapshot of z-scores, return ranks, drawdown and the mean-reversion flag."""
    return _write_and_read_block(spark, folder, blocks.STATISTICAL)


def targets_block(spark: SparkSession, folder: str) -> DataFrame:
    """Build a snapshot of forward returns and the five-day direction label for every bar."""
    return _write_and_read_block(spark, folder, blocks.TARGETS)


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build a snapshot of all 41 features and 3 targets for the watchlist tickers."""
    market = Market(spark, folder)
    store_path = new_scratch_path(spark, "features")
    bars_df = market.table("daily_bars")
    return write_matrix(
        bars_df,
        market.publish_watchlist(),
        store_path,
        dt.date.today(),
        all_versions=True,
    ).read()


def merge_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature matrix by writing six identically bucketed blocks and joining them without a shuffle."""
    market = Market(spark, folder)
    store_path = new_scratch_path(spark, "features")
    today = dt.date.today()
    bars_df = market.table("daily_bars")
    published_bars = publish_bars(
        bars_df, f"{store_path}/bars", panel.bucket_count(bars_df)
    )
    return write_and_merge_blocks(
        published_bars, market.publish_watchlist(), store_path, today
    ).read()


def extend_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update a stored matrix with pending bars and return the inserted and updated rows."""
    market = Market(spark, folder)
    matrix_table = KeyedTable(spark, new_scratch_path(spark, "matrix"), BAR_KEYS)
    matrix_table.replace(market.matrix())
    new_bars_df = panel.current_bars(
        filter_after_watermark(
            filter_dated_files(market.table("bar_drops")), market.mark()
        )
    )
    return extend_matrix(
        matrix_table, market.bars(), new_bars_df, market.table("watchlist")
    )


def reconcile_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the stored watchlist matrix with all delivered corrections and switch to the screened universe."""
    market = Market(spark, folder)
    num_buckets = panel.bucket_count(market.table("daily_bars"))
    bars_table = KeyedTable(
        spark, new_scratch_path(spark, "keyed-bars"), BAR_KEYS, num_buckets
    ).replace(market.histories(num_buckets))
    matrix_table = KeyedTable(
        spark, new_scratch_path(spark, "matrix"), BAR_KEYS, num_buckets
    )
    rebuild_matrix(matrix_table, bars_table.read(), market.table("watchlist"))
    corrected_df = upsert_bars(
        bars_table, filter_dated_files(market.table("bar_drops"))
    ).drop("outcome")
    # Materialize the universe so its size is known and a small one can filter the bars before any shuffle.
    universe = write_parquet(
        screen_universe(*market.screen_inputs()), new_scratch_path(spark, "universe")
    )
    return reconcile_matrix(matrix_table, corrected_df, universe.read())


def yearlong_rolling_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling statistics for every bar over a lookback window of one trading year."""
    closes_df = panel.select_series(Market(spark, folder).bars(), ["close"])
    return add_indicators(
        closes_df, partial(rolling_statistics, bars=TRADING_DAYS_PER_YEAR)
    ).drop("close")


def matrix_freshness_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the watchlist matrix retains the latest date, and count its rows with missing targets."""
    market = Market(spark, folder)
    return profiles.check_freshness(
        blocks.feature_matrix(market.histories()), market.table("watchlist")
    )


def newest_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest date in the feature matrix."""
    return panel.newest_date(Market(spark, folder).matrix())


def missing_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bars with no five-bar forward return."""
    return profiles.count_missing_targets(blocks.TARGETS(Market(spark, folder).bars()))


def block_row_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows each block drops per ticker, and report whether the latest bar is retained."""
    return blocks.block_row_loss(Market(spark, folder).histories())


def matrix_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each derived column: null and infinite counts, summary statistics and target correlation."""
    return profiles.profile_columns(Market(spark, folder).matrix())


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of each derived column, to inspect its tails before modelling."""
    return profiles.estimate_feature_quantiles(Market(spark, folder).matrix())


def latest_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each watchlist ticker's latest feature vector and its staleness, for live scoring."""
    return profiles.get_latest_feature_rows(
        blocks.get_latest_matrix_rows(Market(spark, folder).watched_bars())
    )


def mean_reversion_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize five-bar forward returns by year and mean-reversion flag."""
    return profiles.summarize_mean_reversion(Market(spark, folder).watched_bars())
