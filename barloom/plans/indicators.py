"""Queries that each compute a single indicator over the current bars of every ticker."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import channels
from barloom.operators import indicators as ind
from barloom.operators.history import Indicator, add_indicators
from barloom.schemas import BAR_VALUE_COLUMNS
from barloom.sources.market import Market


def _compute_indicator(
    spark: SparkSession, folder: str, indicator: Indicator
) -> DataFrame:
    return add_indicators(Market(spark, folder).bars(), indicator).drop(
        *BAR_VALUE_COLUMNS, "lastupdated"
    )


def returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute returns over 1, 5 and 21 bars."""
    return _compute_indicator(spark, folder, ind.returns)


def volume_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the relative change in volume from the previous bar."""
    return _compute_indicator(spark, folder, ind.volume_change)


def opening_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the gap between the previous close and the open."""
    return _compute_indicator(spark, folder, ind.opening_gap)


def sma(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 5- and 21-bar simple moving averages of the close."""
    return _compute_indicator(spark, folder, ind.sma)


def sma_slope(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the five-bar change in the 21-bar simple moving average."""
    return _compute_indicator(spark, folder, ind.sma_slope)


def ema(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exponential moving averages of the close with spans 12 and 26."""
    return _compute_indicator(spark, folder, ind.ema)


def macd(spark: SparkSession, folder: str) -> DataFrame:
    """Compute MACD with its underlying EMAs, signal line and histogram."""
    return _compute_indicator(spark, folder, ind.macd)


def close_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 21-bar rolling z-score of the close."""
    return _compute_indicator(spark, folder, ind.close_zscore)


def volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rolling standard deviation of daily returns over 5 and 21 bars."""
    return _compute_indicator(spark, folder, ind.volatility)


def volume_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 21-bar rolling z-score of volume."""
    return _compute_indicator(spark, folder, ind.volume_zscore)


def return_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Divide the daily return by its 21-bar rolling standard deviation."""
    return _compute_indicator(spark, folder, ind.return_zscore)


def drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the drawdown from the 21-bar rolling maximum of the close."""
    return _compute_indicator(spark, folder, ind.drawdown)


def rolling_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 21-bar rolling percentile rank of the daily return."""
    return _compute_indicator(spark, folder, ind.rolling_rank)


def atr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 14-bar moving average of the daily high-low range."""
    return _compute_indicator(spark, folder, ind.atr)


def forward_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 1- and 5-bar forward returns of the close."""
    return _compute_indicator(spark, folder, ind.forward_returns)


def price_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the high/low and close/open ratios."""
    return _compute_indicator(spark, folder, ind.price_ratios)


def bar_range(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily high-low range, both absolute and relative to the open."""
    return _compute_indicator(spark, folder, ind.bar_range)


def candle_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the body and wick sizes of each candlestick."""
    return _compute_indicator(spark, folder, ind.candle_parts)


def candle_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the body and wick sizes as fractions of the high-low range."""
    return _compute_indicator(spark, folder, ind.candle_shares)


def dollar_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the dollar volume (close times volume) of each bar."""
    return _compute_indicator(spark, folder, ind.dollar_volume)


def price_vs_sma(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the relative difference between the close and its 21-bar moving average."""
    return _compute_indicator(spark, folder, ind.price_vs_sma)


def mean_reversion_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag closes more than two standard deviations below their 21-bar moving average."""
    return _compute_indicator(spark, folder, ind.mean_reversion_flag)


def direction_label(spark: SparkSession, folder: str) -> DataFrame:
    """Label each bar by whether the close is higher five bars later."""
    return _compute_indicator(spark, folder, ind.direction_label)


def next_bar(spark: SparkSession, folder: str) -> DataFrame:
    """Return the next bar's adjusted close and date for each bar."""
    return _compute_indicator(spark, folder, channels.next_bar)


def log_return(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the log return to the next bar."""
    return _compute_indicator(spark, folder, channels.log_return)


def history_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the z-score of volume over the ticker's full history."""
    return _compute_indicator(spark, folder, channels.history_zscore)


def rebase_to_first(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the adjusted close by the ticker's first adjusted close."""
    return _compute_indicator(spark, folder, channels.rebase_to_first)


def simple_return(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily return without forward-filling missing values."""
    return _compute_indicator(spark, folder, channels.simple_return)


def volume_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Compute volume minus its 21-bar moving average."""
    return _compute_indicator(spark, folder, channels.volume_delta)


def rebase_to_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the close by the ticker's mean close."""
    return _compute_indicator(spark, folder, channels.rebase_to_mean)
