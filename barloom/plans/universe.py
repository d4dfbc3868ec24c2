"""Queries that run the universe screen and explain its results."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs.universe import ScreenedUniverse, run_screen
from barloom.operators import screen
from barloom.operators.drops import filter_dated_files, filter_after_watermark
from barloom.operators.panel import (
    get_latest_per_ticker,
    nullify_non_finite,
    union_by_name,
)
from barloom.operators.profiles import estimate_liquidity_thresholds
from barloom.schemas import UNIVERSE_SCHEMA
from barloom.session import new_scratch_path
from barloom.sources.market import Market
from barloom.sources.parquet import WriteResult, read_snapshots, write_snapshot
from barloom.sources.universe import read_universe


def _run_screen(
    spark: SparkSession, folder: str
) -> tuple[ScreenedUniverse, WriteResult]:
    inputs = Market(spark, folder).screen_inputs()
    return run_screen(*inputs, new_scratch_path(spark, "screen"), dt.date.today())


def screen_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the universe of liquid, listed common stocks with sufficient history."""
    universe, _ = _run_screen(spark, folder)
    return read_universe(spark, universe.path)


def extract_universe_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the research extract: all stored rows for the screened universe since the start date."""
    _, extract = _run_screen(spark, folder)
    return extract.read()


def replace_dated_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write two dated universe snapshots, overwrite the second using a higher minimum volume, and return both."""
    inputs = Market(spark, folder).screen_inputs()
    snapshots_path = new_scratch_path(spark, "universes")
    first_snapshot = write_snapshot(
        screen.screen_universe(*inputs), snapshots_path, "2025-07-02"
    )
    write_snapshot(first_snapshot.read(), snapshots_path, "2025-07-03")
    high_volume_df = screen.screen_universe(
        *inputs, screen.ScreenCriteria(min_volume=5_000_000)
    )
    write_snapshot(high_volume_df, snapshots_path, "2025-07-03")
    return read_snapshots(spark, snapshots_path, UNIVERSE_SCHEMA)


def latest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return all metric rows for each ticker's latest date."""
    return nullify_non_finite(
        get_latest_per_ticker(Market(spark, folder).table("ticker_metrics"))
    )


def screen_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Report why the screen accepts or rejects each ticker in the ticker master."""
    return screen.explain_screen_decisions(*Market(spark, folder).screen_inputs())


def universe_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Report which tickers enter, leave or stay in the universe after appending the pending bars and metrics."""
    market = Market(spark, folder)
    bars, master, metrics = market.screen_inputs()
    new_bars = filter_after_watermark(
        filter_dated_files(market.table("bar_drops")), market.mark()
    ).select(*bars.columns)
    new_metrics = filter_after_watermark(
        market.table("metrics_feed"), market.mark("ticker_metrics")
    )
    return screen.diff_universes(
        screen.screen_universe(bars, master, metrics),
        screen.screen_universe(
            union_by_name([bars, new_bars]),
            master,
            union_by_name([metrics, new_metrics]),
        ),
    )


def point_in_time_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Build the universe at each month end from only the data available then, for unbiased backtests."""
    return screen.build_point_in_time_universe(*Market(spark, folder).screen_inputs())


def approx_liquidity_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate yearly quantiles of average volume, to help choose the screen's minimum volume."""
    return estimate_liquidity_thresholds(Market(spark, folder).table("ticker_metrics"))


def common_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ticker master rows for common stocks."""
    return screen.filter_common_stock(Market(spark, folder).table("ticker_master"))


def still_listed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ticker master rows that are not marked as delisted."""
    return screen.filter_listed(Market(spark, folder).table("ticker_master"))


def liquid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the metric rows that meet the screen's minimum volume."""
    return screen.liquid(Market(spark, folder).table("ticker_metrics"))


def screen_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tickers that pass the screen before the minimum-history check is applied."""
    _, master, metrics = Market(spark, folder).screen_inputs()
    return screen.screen_candidates(master, metrics)


def min_trading_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tickers that meet the screen's minimum history, with their trading-day counts."""
    return screen.filter_by_min_trading_days(Market(spark, folder).table("daily_bars"))
