"""Tests for skewed joins: a hot key shared by a third of all documents must be split across tasks."""

import re

import pytest

from barloom.llm import jaccard, passages, workspace
from barloom.llm.components import connected_components
from tests.llm.corpora import make_df, generate_text

N_DOCS = 6000

# Simulate a large corpus: multiple input partitions, no broadcast joins, and low AQE skew thresholds.
SCALED_DOWN_CONF = {
    "spark.sql.files.maxPartitionBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
}


@pytest.fixture
def shuffled_joins(configure, monkeypatch):
    """Record each executed single-key sort-merge join: its join key and whether AQE split a skewed partition."""
    joins = []

    def make_spy(materialize):
        def spy(df, *args):
            df.collect()
            plan = (
                df._jdf.queryExecution()
                .executedPlan()
                .toString()
                .partition("== Initial Plan ==")[0]
            )
            matches = re.findall(r"SortMergeJoin(\(skew=true\))? \[(\w+)#\w+\]", plan)
            joins.extend((join_key, bool(skew_flag)) for skew_flag, join_key in matches)
            return materialize(df, *args)

        return spy

    configure(SCALED_DOWN_CONF)
    monkeypatch.setattr(workspace, "store", make_spy(workspace.store))
    monkeypatch.setattr(jaccard, "checkpointed", make_spy(jaccard.checkpointed))
    return joins


@pytest.fixture
def near_copies(spark):
    return make_df(
        spark,
        [
            (x, generate_text(x, 21) if x % 3 else f"{generate_text('hot', 20)} own{x}")
            for x in range(N_DOCS)
        ],
    )


def test_splits_skewed_shingle_and_component_joins(near_copies, shuffled_joins):
    groups = jaccard.find_similarity_groups(near_copies.repartition(8)).collect()
    assert {row.doc_id: row.component_id for row in groups} == {
        x: x if x % 3 else 0 for x in range(N_DOCS)
    }
    assert {
        is_split for join_key, is_split in shuffled_joins if join_key == "token"
    } == {True}
    assert {
        is_split for join_key, is_split in shuffled_joins if join_key == "component"
    } == {True}


def test_splits_skewed_hub_joins_in_both_star_steps(spark, shuffled_joins):
    edges_df = spark.range(N_DOCS, numPartitions=8).selectExpr(
        "id AS a", f"{N_DOCS // 2}L AS b"
    )
    with workspace.Workspace(spark, "hub") as ws:
        assert dict(connected_components(ws, edges_df).collect()) == dict.fromkeys(
            range(1, N_DOCS), 0
        )
    assert shuffled_joins[:2] == [("component", True), ("node", True)]


def test_splits_skewed_anchor_join(near_copies, shuffled_joins):
    repeated_spans = passages.find_repeated_spans(near_copies.repartition(8)).collect()
    assert sorted(row.doc_order for row in repeated_spans) == list(range(3, N_DOCS, 3))
    assert {
        is_split for join_key, is_split in shuffled_joins if join_key == "anchor"
    } == {True}
