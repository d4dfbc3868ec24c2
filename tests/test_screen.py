"""Test the universe screening rules and the job that publishes the universe."""

import pyarrow.parquet as pq
import pytest

from barloom.jobs.universe import run_screen
from barloom.operators import screen
from barloom.schemas import (
    BAR_SCHEMA,
    TICKER_MASTER_SCHEMA,
    METRICS_SCHEMA,
    UNIVERSE_SCHEMA,
)
from barloom.session import create_local_df
from barloom.sources.market import Market
from barloom.sources.universe import read_universe, write_universe
from tests.compare import assert_same_rows
from tests.markets import EDGE_CASE_TICKERS, bar, make_date


def tickers(df):
    return sorted(row.ticker for row in df.collect())


def test_filter_listed_keeps_null_and_false_delisting_flags(spark):
    flags = [None, "N", "No", "0", "FALSE", "Y", "", " N"]
    master = create_local_df(
        spark,
        [(str(i), None, None, flag) for i, flag in enumerate(flags)],
        TICKER_MASTER_SCHEMA,
    )
    assert tickers(screen.filter_listed(master)) == list("01234")


def test_screen_uses_only_latest_volume(spark):
    latest_volumes = {"FELL": 999_999.0, "EDGE": 1e6, "GONE": None, "NAN": float("nan")}
    metrics = [
        row
        for t, volume in latest_volumes.items()
        for row in [(t, make_date(0), 2e6), (t, make_date(1), volume)]
    ]
    master = create_local_df(
        spark,
        [(t, None, "Common Stock", "N") for t in latest_volumes] * 2,
        TICKER_MASTER_SCHEMA,
    )
    assert tickers(
        screen.screen_candidates(
            master, create_local_df(spark, metrics * 2, METRICS_SCHEMA)
        )
    ) == ["EDGE"]


def test_trading_days_exclude_weekends_and_duplicates(spark):
    friday, saturday, monday = 4, 5, 7
    bars = create_local_df(
        spark,
        [bar("A", day) for day in (0, friday, saturday, monday, monday)],
        BAR_SCHEMA,
    )
    assert screen.trading_days(bars, start=make_date(1)).collect() == [("A", 2)]


def test_edge_case_tickers_round_trip_through_universe_file(spark, tmp_path):
    universe = create_local_df(
        spark, [(t,) for t in [*EDGE_CASE_TICKERS, None]], UNIVERSE_SCHEMA
    )
    path = write_universe(universe, str(tmp_path / "universe"))
    assert tickers(read_universe(spark, path)) == sorted(EDGE_CASE_TICKERS)


def test_run_screen_reports_counts_and_writes_sorted_extract(
    spark, odd_market, tmp_path
):
    inputs = Market(spark, odd_market).screen_inputs()
    run_screen(*inputs, tmp_path, "2025-01-01", bucket="tight")
    criteria = screen.ScreenCriteria(min_days=400, start=make_date(100))
    universe, extract = run_screen(*inputs, tmp_path, "2025-01-01", criteria, "tight")
    assert (universe.candidates, universe.passed) == (13, 3)
    assert tickers(read_universe(spark, universe.path)) == ["DAILY", "GAPS", "WEEKDAY"]
    files = sorted((tmp_path / "tight/bars/as_of=2025-01-01").glob("*.parquet"))
    keys = [
        (row["ticker"], row["date"])
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert keys == sorted(keys)
    assert (len(keys), keys[0]) == (extract.row_count, ("DAILY", make_date(100)))


def test_salted_join_for_large_universe_matches_broadcast_join(
    spark, odd_market, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    market = Market(spark, odd_market)
    bars = market.table("daily_bars")
    universe = market.table("ticker_master")
    salted_df = screen.get_universe_bars(
        bars, universe, screen.MAX_BROADCAST_TICKERS + 1
    )
    assert_same_rows(salted_df, screen.get_universe_bars(bars, universe, 1))
    ticker_partitions = (
        salted_df.selectExpr("ticker", "spark_partition_id() AS task")
        .distinct()
        .collect()
    )
    assert sum(row.ticker == "WEEKDAY" for row in ticker_partitions) >= 4


def test_invalid_settings_are_rejected(spark, odd_market, tmp_path):
    with pytest.raises(ValueError):
        screen.ScreenCriteria(start="1998-13-01")
    with pytest.raises(ValueError, match="bucket"):
        run_screen(
            *Market(spark, odd_market).screen_inputs(),
            tmp_path,
            "2025-01-01",
            bucket="../up",
        )
