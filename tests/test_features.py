"""Tests for the feature blocks, the feature matrix and the jobs that write them."""

import pytest

from barloom.jobs.features import (
    extend_matrix,
    merge_stored_blocks,
    write_block,
    write_matrix,
)
from barloom.operators import blocks
from barloom.operators.panel import get_distinct_tickers
from barloom.schemas import BAR_SCHEMA, BAR_KEYS
from barloom.session import create_local_df
from barloom.sources.market import Market
from barloom.sources.parquet import read_snapshot, write_snapshot
from barloom.sources.tables import KeyedTable
from tests.compare import assert_same_rows
from tests.markets import bar, make_date, make_series_df, generate_bars


def test_all_block_columns_are_null_when_block_drops_a_bar(spark):
    flat_bar = bar("A", 30, 50.0, open=50.0, high=50.0, low=50.0)
    matrix_df = blocks.feature_matrix(
        create_local_df(
            spark, [*generate_bars("A", range(30), 0), flat_bar], BAR_SCHEMA
        )
    ).orderBy("date")
    null_columns = [
        [name for name, value in row.asDict().items() if value is None]
        for row in matrix_df.collect()
    ]
    assert (len(blocks.FEATURE_COLUMNS), len(null_columns)) == (41, 10)
    assert null_columns[:5] == [blocks.TREND.columns] * 4 + [[]]
    assert null_columns[-1] == [*blocks.PRICE_SHAPE.columns, *blocks.TARGETS.columns]


def test_extra_columns_pass_through_and_must_be_non_null(spark):
    bars_df = create_local_df(
        spark, generate_bars("A", range(30), 0), BAR_SCHEMA
    ).selectExpr("*", f"if(date = '{make_date(25)}', NULL, 'X') AS `listing.venue`")
    matrix_df = blocks.feature_matrix(bars_df)
    assert matrix_df.count() == 8
    assert_same_rows(
        matrix_df,
        blocks.merge_blocks([block(bars_df) for block in blocks.BLOCKS.values()]),
    )


def test_features_are_independent_of_future_bars_other_tickers_and_input_order(
    spark, odd_market
):
    bars_df = Market(spark, odd_market).bars()
    predicate = f"ticker = 'GAPS' AND date < '{make_date(600)}'"
    assert_same_rows(
        blocks.feature_matrix(bars_df.where(predicate).repartition(5)).drop(
            *blocks.TARGETS.columns
        ),
        blocks.feature_matrix(bars_df).where(predicate).drop(*blocks.TARGETS.columns),
    )


@pytest.mark.parametrize("first_new_day", [10, 172, 795])
def test_incremental_matrix_update_matches_full_rebuild(
    spark, odd_market, tmp_path, first_new_day
):
    bars_df = Market(spark, odd_market).bars()
    old_df, new_df = (
        bars_df.where(f"date {op} '{make_date(first_new_day)}'") for op in ("<", ">=")
    )
    matrix_table = KeyedTable(spark, tmp_path, BAR_KEYS).replace(
        blocks.feature_matrix(old_df)
    )
    for _ in range(2):
        extend_matrix(matrix_table, old_df, new_df, get_distinct_tickers(bars_df))
    assert_same_rows(matrix_table.read(), blocks.feature_matrix(bars_df))


def test_rerun_overwrites_only_its_own_snapshot(spark, tmp_path):
    bars_df = make_series_df(spark, close=range(1, 8))
    for as_of, df in [
        ("2025-01-01", bars_df),
        ("2025-01-02", bars_df),
        ("2025-01-02", bars_df.limit(0)),
    ]:
        result = write_block(df, blocks.TARGETS, tmp_path, as_of)
        assert result.figures["rows_without_target"] == min(result.row_count, 5)
    assert [
        read_snapshot(spark, tmp_path / "targets", d).count()
        for d in ("2025-01-01", "2025-01-02")
    ] == [7, 0]


def test_failed_rerun_preserves_previous_snapshot(spark, tmp_path):
    previous_snapshot = write_snapshot(spark.range(3), tmp_path, "2025-01-01")
    failing_df = spark.range(0, 8, numPartitions=8).selectExpr(
        "if(id < 7, id, raise_error('made-up failure')) AS id"
    )
    with pytest.raises(Exception, match="made-up failure"):
        write_snapshot(failing_df, tmp_path, "2025-01-01")
    assert previous_snapshot.read().count() == 3


@pytest.mark.parametrize(
    "as_of", ["2025-02-30", "20250101", "2025-1-1", "../2025-01-01"]
)
def test_invalid_snapshot_date_is_rejected(spark, tmp_path, as_of):
    with pytest.raises(ValueError):
        write_block(make_series_df(spark, close=[1]), blocks.TARGETS, tmp_path, as_of)


@pytest.mark.parametrize(
    ("other_days", "is_lost"),
    [(range(31), True), (range(25, 31), False), (range(30), False)],
)
def test_write_matrix_only_warns_when_latest_date_is_dropped(
    spark, tmp_path, caplog, other_days, is_lost
):
    universe_path = tmp_path / "universe.csv"
    universe_path.write_text("note,ticker\nfirst,007\nagain,007\nnone,\n")
    bars_df = create_local_df(
        spark,
        generate_bars("007", range(30), 0) + generate_bars("7", other_days, 1),
        BAR_SCHEMA,
    )
    assert (
        write_matrix(bars_df, str(universe_path), tmp_path, "2025-01-01").row_count == 9
    )
    assert ("lost the newest date" in caplog.text) == is_lost


def test_merge_stored_blocks_warns_when_latest_date_is_dropped(spark, tmp_path, caplog):
    universe_path = tmp_path / "universe.csv"
    universe_path.write_text("ticker\nA\n")
    bars_df = create_local_df(
        spark,
        generate_bars("A", range(30), 0) + generate_bars("B", range(31), 1),
        BAR_SCHEMA,
    )
    for block in blocks.BLOCKS.values():
        write_block(bars_df, block, tmp_path, "2025-01-01")
    assert (
        merge_stored_blocks(spark, str(universe_path), tmp_path, "2025-01-01").row_count
        == 9
    )
    assert "lost the newest date" in caplog.text
