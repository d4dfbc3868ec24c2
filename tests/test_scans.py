"""Test the vectorised scans against reference loops across tickers, nulls and Arrow batch boundaries."""

import statistics
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from barloom.functions import scans
from barloom.operators import indicators as ind
from barloom.operators.history import MAX_NATIVE_WINDOW_SIZE, add_indicators
from barloom.schemas import BAR_SCHEMA
from barloom.session import create_local_df
from barloom.sources.market import Market
from tests.markets import bar, column, make_series_df


def compute_reference_ema(values, span):
    alpha = 2 / (span + 1)
    average = None
    old_weight = 1
    result = []
    for value in values:
        old_weight *= 1 - alpha
        if value is not None:
            average = (
                value
                if average is None
                else (old_weight * average + alpha * value) / (old_weight + alpha)
            )
            old_weight = 1
        result.append(average)
    return result


def compute_reference_macd_signal(closes):
    pairs = zip(compute_reference_ema(closes, 12), compute_reference_ema(closes, 26))
    return compute_reference_ema(
        [None if fast is None else fast - slow for fast, slow in pairs], 9
    )


def group_by_ticker(df):
    rows_by_ticker = {}
    for row in df.orderBy("ticker", "date").collect():
        rows_by_ticker.setdefault(row.ticker, []).append(row)
    return rows_by_ticker.values()


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.lists(st.none() | st.floats(-1e3, 1e3), max_size=40), max_size=6),
    st.integers(1, 30),
)
def test_ema_matches_reference_for_arbitrary_histories(spark, histories, span):
    rows = [
        bar(str(t), day, close)
        for t, closes in enumerate(histories)
        for day, close in enumerate(closes)
    ]
    result = add_indicators(
        create_local_df(spark, rows[::-1], BAR_SCHEMA), partial(ind.ema, spans=[span])
    )
    expected = [
        value for closes in histories for value in compute_reference_ema(closes, span)
    ]
    assert column(result, f"ema_{span}") == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_macd_does_not_depend_on_batch_boundaries(
    spark, configure, odd_market, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    for rows in group_by_ticker(
        add_indicators(Market(spark, odd_market).bars(), ind.macd)
    ):
        expected = compute_reference_macd_signal([row.close for row in rows])
        assert [row.macd_signal for row in rows] == pytest.approx(expected, abs=1e-11)


def test_macd_is_exactly_zero_for_constant_price(spark):
    assert (
        column(
            add_indicators(make_series_df(spark, close=[0.1] * 50), ind.macd),
            "macd_hist",
        )
        == [0] * 50
    )


def test_downstream_filter_is_not_pushed_below_scan_udf(spark):
    ema_df = add_indicators(
        make_series_df(spark, close=[10, 20, 9]), partial(ind.ema, spans=[4])
    )
    assert column(ema_df.where("close < 15"), "ema_4") == pytest.approx([10, 12])


def test_scans_and_window_functions_can_be_chained(spark):
    def build_chained_ema(history):
        first_ema = f"{history.scan(scans.ema, 'close', 4)}.average"
        second_ema = f"{history.scan(scans.ema, first_ema, 4)}.average"
        return {
            "chained": f"{history.scan(scans.ema, history.lag(second_ema), 4)}.average"
        }

    closes = [10, 20, 9, None, 14, 3]
    expected = compute_reference_ema(
        [None, *compute_reference_ema(compute_reference_ema(closes, 4), 4)[:-1]], 4
    )
    assert column(
        add_indicators(make_series_df(spark, close=closes), build_chained_ema),
        "chained",
    ) == pytest.approx(expected)


def test_scan_rejects_out_of_order_rows(spark):
    df = spark.range(0, 3, numPartitions=1).selectExpr(
        "3 - id AS number", "1D AS close"
    )
    with pytest.raises(PythonException, match="date order"):
        df.select(scans.ema("number", "close", 3)).collect()


@pytest.mark.parametrize("bars", [MAX_NATIVE_WINDOW_SIZE, MAX_NATIVE_WINDOW_SIZE + 1])
def test_native_and_scan_based_rolling_windows_match_reference(
    spark, configure, odd_market, bars
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    reference_funcs = {
        "avg": statistics.fmean,
        "stddev": statistics.stdev,
        "max": max,
        "rank": lambda window: sum(value <= window[-1] for value in window[:-1])
        / (bars - 1),
    }
    result = add_indicators(
        Market(spark, odd_market).bars().where("ticker IN ('GAPS', 'daily', 'EXACT')"),
        lambda history: {
            name: history.rolling(name, "close", bars) for name in reference_funcs
        },
        partial(ind.sma_slope, bars=bars, over=1),
    )
    for rows in group_by_ticker(result):
        for i, row in enumerate(rows):
            window = [
                r.close
                for r in rows[max(i - bars + 1, 0) : i + 1]
                if r.close is not None
            ]
            actual = [row[name] for name in reference_funcs]
            if len(window) < bars:
                assert actual == [None] * 4
                continue
            assert actual == pytest.approx(
                [func(window) for func in reference_funcs.values()], rel=1e-11, abs=0
            )
            if rows[i - 1].avg is not None:
                assert row[f"sma_{bars}_slope"] == pytest.approx(
                    row.avg - rows[i - 1].avg
                )
