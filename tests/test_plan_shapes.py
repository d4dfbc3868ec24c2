"""Test the physical plan properties required to run at scale."""

import re
from collections import Counter

import pytest
from barloom.operators import blocks, frames, screen, sliding
from barloom.operators.drops import find_ignored_rows
from barloom.operators.panel import (
    current_bars,
    restrict_to_universe,
    select_series,
    sort_panel,
)
from barloom.schemas import BAR_SCHEMA, DROP_SCHEMA, SOURCE_FILE_SCHEMA
from barloom.sources.market import Market
from tests.markets import bar, make_date, write_rows

# The JVM interprets methods larger than this many bytes instead of JIT-compiling them.
HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def market(spark, small_market, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    return Market(spark, small_market)


@pytest.fixture
def explained(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def get_shuffle_keys(plan):
    """Return the partitioning keys of each shuffle, ordered from the scan upwards."""
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange \w+\((.*?)\)", plan)
    ][::-1]


@pytest.mark.parametrize(
    "operator",
    [
        *blocks.BLOCKS.values(),
        blocks.feature_matrix,
        blocks.block_row_loss,
        frames.training_set,
        sliding.sliding_windows,
    ],
)
def test_per_ticker_operators_use_one_shuffle_and_no_join(
    spark, market, explained, operator
):
    bars = spark.read.schema(BAR_SCHEMA).parquet(market.path("daily_bars"))
    plan = explained(operator(bars))
    assert get_shuffle_keys(plan) == [["ticker"]]
    assert "Join" not in plan
    assert "SinglePartition" not in plan


def test_feature_matrix_uses_one_sort_and_one_python_eval(market, explained):
    plan = explained(blocks.feature_matrix(market.bars()))
    assert (plan.count(" Sort "), plan.count("EvalPython")) == (1, 1)


def test_feature_matrix_codegen_stays_under_jit_limit(market, explained):
    code = explained(blocks.feature_matrix(market.watched_bars()), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < HUGE_METHOD_LIMIT
    )


def test_unused_features_are_pruned(market, explained):
    plan = explained(blocks.feature_matrix(market.bars()).select("ticker", "ret_5d_f"))
    assert "EvalPython" not in plan
    assert "stddev" not in plan


def test_small_universe_is_broadcast_joined_before_deduplication(market, explained):
    merged_bars = current_bars(market.writable("daily_bars").read(SOURCE_FILE_SCHEMA))
    for bars in (market.bars(), merged_bars):
        plan = explained(restrict_to_universe(bars, market.table("watchlist")))
        assert plan.index("BroadcastHashJoin") > plan.index("partial_max_by")


def test_versions_are_deduplicated_before_shuffle_join_with_large_universe(
    market, configure, explained
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = explained(blocks.feature_matrix(market.watched_bars()))
    assert "Broadcast" not in plan
    assert plan.index("SortMergeJoin") < plan.index("partial_max_by")
    assert sorted(get_shuffle_keys(plan)) == [
        ["ticker"],
        ["ticker"],
        ["ticker", "date"],
    ]


def test_scans_use_column_pruning_and_predicate_pushdown(market, explained):
    assert (
        "struct<ticker:string,date:date,close:double,lastupdated:timestamp_ntz>"
        in explained(select_series(market.bars(), ["close"]))
    )
    plan = explained(screen.screen_universe(*market.screen_inputs()))
    assert "GreaterThanOrEqual(date,1998-01-01)" in plan
    assert "struct<ticker:string,date:date>" in plan


def test_versions_from_multiple_files_are_deduplicated_without_sorting(
    market, explained
):
    assert "Sort" not in explained(
        current_bars(market.writable("daily_bars").read(SOURCE_FILE_SCHEMA))
    )


@pytest.mark.parametrize(
    "operator",
    [sort_panel, lambda df: find_ignored_rows(df, df, make_date(5))],
    ids=["sort", "audit"],
)
def test_skewed_key_is_spread_across_partitions(spark, tmp_path, configure, operator):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_rows = [
        ("misnamed", *bar("HOT" if i % 10 else str(i), 0)) for i in range(20_000)
    ]
    df = spark.read.parquet(
        write_rows(tmp_path / "drops.parquet", skewed_rows, DROP_SCHEMA)
    )
    partition_sizes = Counter(
        row.task
        for row in operator(df)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert partition_sizes.total() == 20_000
    assert max(partition_sizes.values()) < 0.4 * partition_sizes.total()
