"""Tests that approximate aggregates stay within their error bounds and the accompanying counts are exact."""

import numpy as np
import pytest

from barloom.operators.audits import estimate_active_tickers
from barloom.operators.ranking import rank_rows, flag_median_rows
from barloom.plans.audits import approx_active_tickers
from barloom.plans.features import approx_feature_quantiles
from barloom.plans.features_sql import FEATURE_MATRIX
from barloom.plans.panel_sql import REQUIRE_KEYS
from barloom.plans.universe import approx_liquidity_thresholds
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(params=["odd_market", "medium_market", "empty_market"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_is_quantile(row, values):
    assert row.n == len(values)
    if not len(values):
        assert row.estimate is None
        return
    is_equal = np.isclose(values, row.estimate, rtol=1e-9, atol=1e-9)
    assert is_equal.any()
    assert np.mean((values < row.estimate) & ~is_equal) <= row.quantile + 0.002
    assert np.mean((values < row.estimate) | is_equal) >= row.quantile - 0.002


def test_feature_quantiles(spark, folder):
    matrix = run_sql(FEATURE_MATRIX, folder)
    rows = approx_feature_quantiles(spark, folder).collect()
    assert len({(row.column_name, row.quantile) for row in rows}) == len(rows) == 220
    for row in rows:
        values = matrix[row.column_name].to_numpy()
        assert_is_quantile(row, values[np.isfinite(values)])


def test_liquidity_quantiles(spark, folder):
    yearly_volumes_sql = """SELECT year(date) AS year, list(volumeavg1m) AS volumes FROM ticker_metrics
        WHERE ticker IS NOT NULL AND date IS NOT NULL AND isfinite(volumeavg1m) GROUP BY ALL"""
    volumes_by_year = {
        row["year"]: np.array(row["volumes"])
        for row in run_sql(yearly_volumes_sql, folder).to_pylist()
    }
    rows = approx_liquidity_thresholds(spark, folder).collect()
    assert len(rows) == 5 * len(volumes_by_year)
    for row in rows:
        assert row.liquid_rows == (volumes_by_year[row.year] >= 1e6).sum()
        assert_is_quantile(row, volumes_by_year[row.year])


def test_approx_ticker_count_is_exact_at_low_cardinality(spark, folder):
    exact_counts_sql = f"""SELECT coalesce(year(date)::VARCHAR, 'all') AS period, count(*) AS row_count,
        count(DISTINCT ticker) AS approx_tickers FROM ({REQUIRE_KEYS}) GROUP BY ROLLUP (year(date))"""
    assert_same_rows(
        approx_active_tickers(spark, folder), run_sql(exact_counts_sql, folder)
    )


def test_approx_ticker_count_is_accurate_at_high_cardinality_and_ignores_duplicates(
    spark,
):
    df = spark.range(200_000).selectExpr(
        "string(id) AS ticker", "make_date(2020 + sign(id % 8), 1, 1) AS date"
    )
    without_duplicates, with_duplicates = (
        {
            row.period: row.approx_tickers
            for row in estimate_active_tickers(input_df).collect()
        }
        for input_df in (df.coalesce(1), df.union(df.limit(70_000)).repartition(7))
    )
    assert without_duplicates == with_duplicates
    assert without_duplicates == pytest.approx(
        {"2020": 25_000, "2021": 175_000, "all": 200_000}, rel=0.03
    )


def test_ranks_and_medians_are_exact_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(5001).selectExpr(
        "id", "least(id % 10, 2) AS kind", "if(id % 3 = 0, -1, sin(id)) AS value"
    )
    ranked = rank_rows(df.repartition(3), ["id"])
    assert (ranked.count, ranked.rows.where("position = id").count()) == (5001, 5001)
    median_df = flag_median_rows(df, ["kind"], ["value", "id"]).where("is_middle")
    expected = dict(df.groupBy("kind").agg({"value": "median"}).collect())
    assert dict(median_df.groupBy("kind").avg("value").collect()) == pytest.approx(
        expected
    )
