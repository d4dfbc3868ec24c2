"""Tests for individual indicators and their null handling, using hand-calculated expected values."""

from functools import partial
from math import inf, log, nan

import pytest

from barloom.operators import channels
from barloom.operators import indicators as ind
from barloom.operators.history import add_indicators, get_latest_bars
from barloom.operators.panel import (
    current_bars,
    drop_incomplete,
    select_series,
    sort_panel,
)
from barloom.schemas import BAR_SCHEMA
from barloom.session import create_local_df
from tests.markets import bar, column, make_series_df, make_timestamp

CASES = [
    (
        partial(ind.sma, lengths=[2]),
        "close",
        [1, 3, None, 5, 7],
        "sma_2",
        [None, 2, None, None, 6],
    ),
    (
        partial(ind.sma_slope, bars=2, over=1),
        "close",
        [1, 3, 9],
        "sma_2_slope",
        [None, None, 4],
    ),
    (
        partial(ind.price_vs_sma, bars=2),
        "close",
        [1, 3, -3],
        "price_vs_sma_2",
        [None, 0.5, -inf],
    ),
    (ind.returns, "close", [10, None, 12], "ret_1d", [None, 0, 0.2]),
    (partial(ind.returns, fill=False), "close", [10, None, 12], "ret_1d", [None] * 3),
    (
        ind.volume_change,
        "volume",
        [100, 0, 0, 50],
        "volume_pct_change_1d",
        [None, -1, None, inf],
    ),
    (partial(ind.ema, spans=[4]), "close", [10, 20, 9], "ema_4", [10, 14, 12]),
    (
        partial(ind.ema, spans=[4]),
        "close",
        [None, 10, None, 29],
        "ema_4",
        [None, 10, 10, 20],
    ),
    (
        partial(ind.close_zscore, bars=3),
        "close",
        [1, 2, 3],
        "close_zscore_3d",
        [None, None, 1],
    ),
    (
        partial(ind.close_zscore, bars=3),
        "close",
        [0.1] * 3,
        "close_zscore_3d",
        [None] * 3,
    ),
    (
        partial(ind.volatility, lengths=[2]),
        "close",
        [0, 1, 2, 4],
        "ret_std_2d",
        [None, None, None, 0],
    ),
    (
        partial(ind.return_zscore, bars=2),
        "close",
        [1, 2, 4],
        "ret_1d_zscore_2d",
        [None, None, inf],
    ),
    (
        partial(ind.rolling_rank, bars=3),
        "close",
        [1, 4, 8, 24],
        "ret_1d_rank_3d",
        [None] * 3 + [0.5],
    ),
    (
        partial(ind.rolling_rank, bars=3),
        "close",
        [1, 2, 6, 18],
        "ret_1d_rank_3d",
        [None] * 3 + [1],
    ),
    (partial(ind.rolling_rank, bars=1), "close", [1, 2], "ret_1d_rank_1d", [None, 0.5]),
    (
        partial(ind.drawdown, bars=2),
        "close",
        [4, 3, 5],
        "price_pct_from_rolling_max_2d",
        [None, -0.25, 0],
    ),
    (
        partial(ind.mean_reversion_flag, bars=3, below=-1),
        "close",
        [3, 2, 1, -5],
        "mean_reversion_flag",
        [0, 0, 0, 1],
    ),
    (ind.direction_label, "close", [5] * 6, "label_5d_up", [0] + [None] * 5),
    (
        ind.forward_returns,
        "close",
        [0, 2, None, 4],
        "ret_1d_f",
        [inf, None, None, None],
    ),
    (channels.history_zscore, "volume", [None, 10, 20], "volume_z", [-1, 0, 1]),
    (channels.history_zscore, "volume", [0.7] * 3, "volume_z", [0, 0, 0]),
    (channels.running_zscore, "volume", [None, 10, 20], "volume_z", [0, 0.5**0.5, 1]),
    (
        channels.log_return,
        "closeadj",
        [1, 2, 0, 3, -3],
        "log_return",
        [log(2), None, None, None, None],
    ),
    (
        partial(channels.log_return, align="backward"),
        "closeadj",
        [1, 2],
        "log_return",
        [None, log(2)],
    ),
    (channels.rebase_to_first, "closeadj", [None, 2], "price_norm", [None, None]),
    (channels.rebase_to_mean, "close", [1, None, 3], "price_norm", [0.5, None, 1.5]),
]


@pytest.mark.parametrize(("indicator", "source", "values", "name", "expected"), CASES)
def test_indicator_matches_expected_values(
    spark, indicator, source, values, name, expected
):
    result_df = add_indicators(make_series_df(spark, **{source: values}), indicator)
    assert column(result_df, name) == pytest.approx(expected)


def test_candle_parts_and_shares(spark):
    bars_df = make_series_df(
        spark, open=[10, 5], high=[14, 5], low=[9, 5], close=[12, 5]
    )
    candles_df = (
        add_indicators(bars_df, ind.candle_parts, ind.candle_shares)
        .orderBy("date")
        .drop(*bars_df.columns)
    )
    assert candles_df.collect() == [
        (2, 2, 1, 0.4, 0.4, 0.2),
        (0, 0, 0, None, None, None),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_drop_incomplete_keeps_infinite_values(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    changes_df = add_indicators(
        make_series_df(spark, volume=[100, 0, 0, 50]), ind.volume_change
    )
    assert column(drop_incomplete(changes_df), "volume_pct_change_1d") == [-1, inf]


def test_custom_indicator_can_compose_window_functions(spark):
    def rolling_max_change(history):
        rolling_max = history.rolling("max", "close", 2)
        return {"rise": f"{rolling_max} - {history.lag(rolling_max)}"}

    bars_df = make_series_df(spark, close=[1, 3, 2, 7])
    result_df = add_indicators(bars_df, rolling_max_change)
    assert result_df.columns == [*bars_df.columns, "rise"]
    assert column(result_df, "rise") == [None, None, 0, 4]


@pytest.mark.parametrize(
    "indicator", [partial(ind.atr, bars=0), partial(channels.log_return, align="up")]
)
def test_invalid_parameters_are_rejected(spark, indicator):
    with pytest.raises(ValueError):
        add_indicators(make_series_df(spark, close=[1]), indicator)


def test_deduplication_keeps_entire_latest_record(spark):
    versions = [
        bar("A", 0, 1.0),
        *[bar("A", 0, nan, lastupdated=make_timestamp(1))] * 2,
        bar("A", 0, lastupdated=None),
    ]
    other_bars = [
        bar("a", 0, 2.0, lastupdated=None),
        bar(None, 0),
        bar("A", 0, date=None),
    ]
    bars_df = current_bars(create_local_df(spark, versions + other_bars, BAR_SCHEMA))
    assert column(bars_df, "close") == [None, 2.0]
    assert column(select_series(bars_df, ["close"], ticker="a"), "close") == [2.0]


def test_get_latest_bars_computes_indicators_over_full_history(spark):
    latest_df = get_latest_bars(
        make_series_df(spark, closeadj=[2, 4, 6]), 2, channels.rebase_to_first
    )
    assert column(latest_df, "price_norm") == [2, 3]


def test_sort_panel_spreads_skewed_key_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(0, 8000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 'HOT', string(id)) AS ticker", "DATE '2020-01-01' AS date"
    )
    sorted_rows = (
        sort_panel(skewed_df)
        .selectExpr("ticker", "spark_partition_id() AS task")
        .collect()
    )
    assert [row.ticker for row in sorted_rows] == sorted(
        row.ticker for row in sorted_rows
    )
    assert len({row.task for row in sorted_rows if row.ticker == "HOT"}) >= 3
