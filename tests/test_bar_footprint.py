"""Test the shuffle, task memory and storage footprint of bar jobs."""

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from barloom.jobs import features
from barloom.operators import blocks, panel
from barloom.plans.features import (
    feature_matrix,
    merge_blocks,
    reconcile_feature_matrix,
    statistical_block,
    trend_block,
    volume_volatility_block,
)
from barloom.plans.ingest import upsert_bar_corrections
from barloom.plans.panel import min_rows
from barloom.schemas import BAR_SCHEMA, BAR_KEYS, SOURCE_FILE_SCHEMA, build_schema
from barloom.session import create_local_df
from barloom.sources import parquet
from barloom.sources.tables import KeyedTable
from tests.compare import assert_same_rows
from tests.markets import bar, make_date, make_timestamp, generate_bars, write_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame written to Parquet, in write order."""

    def record_write(df, measure, original=parquet._measured):
        written_dfs.append(df)
        return original(df, measure)

    written_dfs = []
    monkeypatch.setattr(parquet, "_measured", record_write)
    return written_dfs


@pytest.fixture(scope="module")
def long_histories(spark, tmp_path_factory):
    """Return enough bars in one partition for the Parquet encoding to affect file size."""
    rows = [row for i in range(30) for row in generate_bars(f"T{i}", range(i, 2000), i)]
    path = write_rows(tmp_path_factory.mktemp("histories") / "bars.parquet", rows)
    return panel.get_current_histories(spark.read.schema(BAR_SCHEMA).parquet(path), 1)


def get_column_sizes(dataset):
    """Return the compressed size in bytes of each column in a written dataset."""
    sizes = Counter()
    for file in Path(dataset.path).glob("*.parquet"):
        for row_group in pq.read_metadata(file).to_dict()["row_groups"]:
            sizes.update(
                {
                    column["path_in_schema"]: column["total_compressed_size"]
                    for column in row_group["columns"]
                }
            )
    return sizes


def count_shuffles_with_columns(column_pattern, plan):
    """Count the shuffles in ``plan`` whose input includes a column matching ``column_pattern``."""
    return len(re.findall(rf"\d\) Exchange\nInput .*\b(?:{column_pattern})#", plan))


def test_reconcile_does_not_shuffle_features(
    spark, odd_market, configure, written, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = reconcile_feature_matrix(spark, odd_market)
    plans = "".join(map(plan_of, [*written, result_df]))
    assert count_shuffles_with_columns("close", plans) > 0
    assert count_shuffles_with_columns("macd|wanted|stored", plans) == 0


def test_reconcile_bucketed_matrix_is_idempotent(spark, tmp_path):
    rows = (
        generate_bars("A", range(40), 0)
        + generate_bars("B", range(40), 1)
        + generate_bars("C", range(40), 2)
    )
    before_df = create_local_df(spark, rows, BAR_SCHEMA)
    after_df = create_local_df(
        spark, [*rows[:35], bar("A", 35, 77.0), *rows[36:]], BAR_SCHEMA
    )
    universe_df = after_df.where("ticker != 'B'")
    matrix = features.rebuild_matrix(
        KeyedTable(spark, tmp_path, BAR_KEYS, 3),
        before_df,
        before_df.where("ticker != 'C'"),
    )
    expected = (
        blocks.feature_matrix(universe_df)
        .selectExpr("*", "ticker = 'C' AS is_new")
        .toArrow()
    )
    assert_same_rows(features.reconcile_matrix(matrix, after_df, universe_df), expected)
    features.reconcile_matrix(matrix, after_df, universe_df)
    assert next(matrix.log.newest_receipts())["row_count"] == 0
    assert_same_rows(
        KeyedTable.open(spark, tmp_path).read(), expected.drop_columns("is_new")
    )


def test_writing_and_merging_blocks_does_not_shuffle_features(
    spark, odd_market, written, plan_of
):
    merge_blocks(spark, odd_market)
    assert (
        count_shuffles_with_columns(
            "|".join(blocks.DERIVED_COLUMNS), "".join(map(plan_of, written))
        )
        == 0
    )


def test_trend_block_shuffles_bars_once(spark, odd_market, written, plan_of):
    trend_block(spark, odd_market)
    assert count_shuffles_with_columns("close", plan_of(written[0])) == 1


def test_snapshots_use_zstd_compression(spark, tmp_path):
    snapshot = parquet.write_snapshot(
        create_local_df(spark, generate_bars("A", range(9), 0), BAR_SCHEMA),
        tmp_path,
        "2025-01-01",
    )
    files = Path(snapshot.path).glob("*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(2).compression for file in files
    } == {"ZSTD"}


def test_histories_deduplicate_by_latest_timestamp_then_file_date(spark):
    versions = [
        (1.0, None, make_date(9)),
        (2.0, make_timestamp(1), None),
        (3.0, make_timestamp(1), make_date(2)),
        (4.0, make_timestamp(1), make_date(1)),
    ]
    rows = [
        (*bar("A", 0, close, lastupdated=updated_at), "file", file_date)
        for close, updated_at, file_date in versions
    ]
    incoming_df = create_local_df(
        spark,
        [*rows, *rows, (*bar(None, 0), None, None)],
        build_schema(BAR_SCHEMA, SOURCE_FILE_SCHEMA),
    )
    assert [
        row.close for row in panel.get_current_histories(incoming_df).collect()
    ] == [3.0]
    assert panel.get_current_histories(incoming_df.select(*BAR_KEYS)).count() == 1


def test_skewed_ticker_is_deduplicated_before_repartitioning(spark, monkeypatch):
    def check_and_repartition(versions_df):
        assert Counter(row.ticker for row in versions_df.collect()) == {
            "HOT": 5,
            "A": 10,
        }
        return versions_df.repartition("ticker")

    monkeypatch.setattr(panel, "BARS_PER_TASK", 100)
    bars_df = create_local_df(
        spark,
        generate_bars("HOT", range(5), 0) * 100 + generate_bars("A", range(5), 1) * 2,
        BAR_SCHEMA,
    )
    assert_same_rows(
        panel.current_bars(bars_df, check_and_repartition), panel.current_bars(bars_df)
    )


def test_statistical_block_shuffles_bars_once(spark, odd_market, written, plan_of):
    statistical_block(spark, odd_market)
    assert count_shuffles_with_columns("close", plan_of(written[0])) == 1


@pytest.mark.parametrize("buckets", [None, 1])
def test_statistical_block_encoding_is_compact_and_lossless(
    long_histories, tmp_path, buckets
):
    baseline = parquet.write_parquet(
        blocks.STATISTICAL(long_histories), f"{tmp_path}/ordinary"
    )
    snapshot = features.write_block(
        long_histories, blocks.STATISTICAL, tmp_path, "2025-01-01", buckets
    )
    baseline_sizes = get_column_sizes(baseline)
    snapshot_sizes = get_column_sizes(snapshot)
    assert snapshot_sizes.total() < 0.95 * baseline_sizes.total()
    for name in ("date", "lastupdated", "close", "ret_1d_rank_21d"):
        assert snapshot_sizes[name] < 0.9 * baseline_sizes[name], name
    assert (
        snapshot.read()
        .sort(*BAR_KEYS)
        .toArrow()
        .equals(baseline.read().sort(*BAR_KEYS).toArrow())
    )


def test_volume_volatility_block_shuffles_bars_once(
    spark, odd_market, written, plan_of
):
    volume_volatility_block(spark, odd_market)
    assert count_shuffles_with_columns("close", plan_of(written[0])) == 1


def test_volume_volatility_block_range_encoding_is_compact_and_lossless(
    long_histories, tmp_path
):
    baseline = parquet.write_parquet(
        blocks.VOLUME_VOLATILITY(long_histories), f"{tmp_path}/ordinary"
    )
    snapshot = features.write_block(
        long_histories, blocks.VOLUME_VOLATILITY, tmp_path, "2025-01-01"
    )
    baseline_sizes = get_column_sizes(baseline)
    snapshot_sizes = get_column_sizes(snapshot)
    assert snapshot_sizes.total() < 0.95 * baseline_sizes.total()
    row_group = pq.read_metadata(next(Path(snapshot.path).glob("*.parquet"))).row_group(
        0
    )
    for name, max_ratio in (("true_range", 0.8), ("atr_14d", 0.85)):
        assert row_group.column(
            snapshot.schema.names.index(name)
        ).has_dictionary_page, name
        assert snapshot_sizes[name] < max_ratio * baseline_sizes[name], name
    assert (
        snapshot.read()
        .sort(*BAR_KEYS)
        .toArrow()
        .equals(baseline.read().sort(*BAR_KEYS).toArrow())
    )


def test_feature_matrix_filters_to_universe_before_single_shuffle(
    spark, odd_market, written, plan_of
):
    feature_matrix(spark, odd_market)
    plan = plan_of(next(df for df in written if "macd" in df.columns))
    assert count_shuffles_with_columns("close", plan) == 1
    assert plan.index("- Exchange") < plan.index("BroadcastHashJoin")


def test_min_rows_partitions_by_bucket_count_without_aggregation(
    spark, odd_market, monkeypatch, plan_of
):
    monkeypatch.setattr(panel, "bucket_count", lambda df: 13)
    result_df = min_rows(spark, odd_market)
    assert "Aggregate" not in plan_of(result_df)
    assert result_df.rdd.getNumPartitions() == 13


def test_bucket_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(panel, "BARS_PER_TASK", 10)
    counts = [
        panel.bucket_count(spark.range(num_rows)) for num_rows in (0, 10_000, 60_001)
    ]
    assert counts == [spark.sparkContext.defaultParallelism, 1000, 6001]


def test_upsert_target_is_written_with_one_shuffle_and_no_aggregation(
    spark, odd_market, written, plan_of
):
    upsert_bar_corrections(spark, odd_market)
    plan = plan_of(written[0])
    assert count_shuffles_with_columns("close", plan) == 1
    assert "Aggregate" not in plan
