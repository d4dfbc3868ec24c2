"""Tests for screens, audits and the backtest on small synthetic datasets with hand-computed expected results."""

import datetime as dt
from math import inf, nan

import pytest
from pyspark.sql.types import DoubleType

from barloom.models.backtest import backtest, add_long_short_weights
from barloom.plans import audits, ingest, models, universe
from barloom.schemas import PANEL_SCHEMA, build_schema
from barloom.session import create_local_df
from tests.markets import bar, make_date, file_name, make_timestamp, write

# Day 0 is Monday, 2 January 2023. The 252nd weekday is day 351, and the table ends on day 364.
WEEKDAYS = [day for day in range(365) if day % 7 < 5]


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    full_history_bars = [
        bar(ticker, day)
        for ticker in ("BIG", "DEAD", "FADING", "FUND", "THIN")
        for day in WEEKDAYS
    ]
    stock_split_bars = [
        bar("SPLIT", 0, 20.0, closeadj=10.0),
        *[bar("SPLIT", 1, 11.0)] * 2,
        bar("SPLIT", 12, 12.1),
    ]
    categories = dict.fromkeys(
        ["BIG", "DEAD", "FADING", "THIN", "YOUNG", "SPLIT"], "Common Stock"
    ) | {"FUND": "ETF"}
    volumes = {
        "BIG": 1e6,
        "DEAD": 2e6,
        "FADING": 3e6,
        "FUND": 2e6,
        "THIN": 999_999.0,
        "YOUNG": 2e6,
        "SPLIT": nan,
    }
    landing_files = {
        file_name(364): [bar("BIG", 365)],
        file_name(365): [
            *[bar("YOUNG", 365)] * 2,
            bar("BIG", 364, lastupdated=make_timestamp(365)),
            bar("THIN", 364),
            bar("THIN", 0, date=None),
        ],
        file_name(366): [],
        "bars_latest.parquet": [bar(None, 365)],
    }
    tables = {
        "daily_bars": [
            *full_history_bars,
            *stock_split_bars,
            *(bar("YOUNG", day) for day in WEEKDAYS[-251:]),
        ],
        "ticker_master": [
            (ticker, None, category, "Y" if ticker == "DEAD" else "N")
            for ticker, category in categories.items()
        ],
        "ticker_metrics": [
            *((ticker, make_date(300), volume) for ticker, volume in volumes.items()),
            ("DEAD", make_date(364), 5.0),
        ],
        "metrics_feed": [
            ("FADING", make_date(365), 10.0),
            ("BIG", make_date(364), 10.0),
        ],
        "bar_drops": [
            (name, *row) for name, rows in landing_files.items() for row in rows
        ],
        "landed_files": [
            (name, "daily", make_timestamp(366), None) for name in landing_files
        ],
    }
    return write(tmp_path_factory.mktemp("worked"), tables)


def test_screen_decisions(spark, market):
    assert sorted(universe.screen_decisions(spark, market).collect()) == [
        ("BIG", 1e6, 261, "accepted"),
        ("DEAD", 5, 261, "delisted"),
        ("FADING", 3e6, 261, "accepted"),
        ("FUND", 2e6, 261, "not_common"),
        ("SPLIT", None, 2, "no_volume"),
        ("THIN", 999_999, 261, "illiquid"),
        ("YOUNG", 2e6, 251, "short_history"),
    ]


def test_universe_changes(spark, market):
    changes = dict(universe.universe_changes(spark, market).collect())
    assert changes == {"BIG": "stayed", "FADING": "left", "YOUNG": "entered"}


def test_point_in_time_universe(spark, market):
    december_end = dt.date(2023, 12, 31)
    january_end = dt.date(2024, 1, 31)
    assert sorted(universe.point_in_time_universe(spark, market).collect()) == [
        ("BIG", december_end, make_date(300), 1e6, 260),
        ("BIG", january_end, make_date(300), 1e6, 261),
        ("DEAD", december_end, make_date(300), 2e6, 260),
        ("FADING", december_end, make_date(300), 3e6, 260),
        ("FADING", january_end, make_date(300), 3e6, 261),
    ]


def test_ignored_row_audit(spark, market):
    assert sorted(
        ingest.ignored_row_audit(spark, market)
        .select("reason", "versus_stored", "ticker")
        .collect()
    ) == [
        ("bad_name", "absent", None),
        ("no_date", "absent", "THIN"),
        ("old_date", "newer", "BIG"),
        ("old_date", "not_newer", "THIN"),
        ("stale_file", "absent", "BIG"),
    ]


def test_drop_file_inventory(spark, market):
    assert sorted(ingest.drop_file_inventory(spark, market).collect()) == [
        (file_name(364), make_date(364), "stale", 1, 1, 0),
        (file_name(365), make_date(365), "new", 5, 4, 1),
        (file_name(366), make_date(366), "new", 0, 0, 0),
        ("bars_latest.parquet", None, "bad_name", 1, 1, 0),
    ]


def test_ticker_history_coverage(spark, market):
    coverage_by_ticker = {
        row.ticker: row[1:]
        for row in audits.ticker_history_coverage(spark, market).collect()
    }
    assert coverage_by_ticker["BIG"] == (
        261,
        261,
        make_date(0),
        make_date(364),
        261,
        0,
        3,
        1,
    )
    assert coverage_by_ticker["SPLIT"] == (
        4,
        3,
        make_date(0),
        make_date(12),
        2,
        8,
        11,
        0,
    )


def test_price_adjustment_audit(spark, market):
    (row,) = audits.price_adjustment_audit(spark, market).collect()
    assert row == ("SPLIT", make_date(1), pytest.approx(-0.45), pytest.approx(0.1))


def test_backtest_turnover_includes_closed_and_reopened_positions(spark):
    predictions = [
        *[("A", make_date(0), 3.0, -0.2), ("B", make_date(0), 1.0, None)],
        *[
            ("A", make_date(1), 2.0, 0.8),
            ("C", make_date(1), 2.0, inf),
            ("D", make_date(1), -1.0, -0.2),
        ],
        *[("A", make_date(4), 0.0, 0.1), ("B", make_date(4), 1.0, 0.0)],
        ("B", make_date(5), 9.0, 1.0),
    ]
    schema = build_schema(PANEL_SCHEMA, prediction=DoubleType(), ret_1d_f=DoubleType())
    rows = sorted(
        backtest(
            add_long_short_weights(create_local_df(spark, predictions, schema))
        ).collect()
    )
    expected = [
        (2, -0.1, 1, -0.1, -0.1),
        (3, 0.3, 1.5, 0.2, 0),
        (2, -0.05, 2, 0.15, -0.05),
        (1, 0, 1, 0.15, -0.05),
    ]
    assert [row[1:] for row in rows] == [pytest.approx(row) for row in expected]


def test_backtest_covers_every_prediction(spark, odd_market):
    prediction_counts = dict(
        models.matrix_return_regression(spark, odd_market)
        .groupBy("date")
        .count()
        .collect()
    )
    assert (
        dict(
            models.backtest_return_model(spark, odd_market)
            .select("date", "ticker_count")
            .collect()
        )
        == prediction_counts
    )
    assert prediction_counts
