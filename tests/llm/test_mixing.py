"""Tests for source mixing, using an iterative budget allocation as the reference."""

from collections import Counter
from itertools import cycle
from math import floor

import pytest

from barloom.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    make_df,
    preserves_conflicting_columns,
    generate_text,
    split_words,
)

SOURCES = ["B", "a", "blank", "odd", "￿", "😀", None]
ROWS = [
    *((*row, "odd") for row in EDGE_CASE_ROWS),
    *(
        (
            doc_id,
            generate_text(doc_id, 50 + 7 * doc_id),
            ["a", "a", "￿", "😀", None][doc_id % 5],
        )
        for doc_id in range(60)
    ),
    *[(60, "a tiny source", "B"), (61, " ", "blank")],
]
SCHEMA = "doc_id long, text string, source string"
RECIPE = MixConfig(weights=(5, 2, 1))


def expected_allocation(weights, scale):
    sizes = {
        source: sum(
            len(split_words(text))
            for _, text, row_source in ROWS
            if row_source == source
        )
        for source in SOURCES
    }
    targets = dict.fromkeys(SOURCES, 0)
    remaining_weights = dict(weights)
    while remaining_weights:
        rate = (scale * sum(sizes.values()) - sum(targets.values())) / sum(
            remaining_weights.values()
        )
        capped_sources = [
            source
            for source, weight in remaining_weights.items()
            if weight * rate > 3 * sizes[source]
        ]
        for source in capped_sources or list(remaining_weights):
            targets[source] = min(
                remaining_weights.pop(source) * rate, 3 * sizes[source]
            )
    return sizes, targets


@pytest.mark.parametrize(
    "recipe",
    [RECIPE, MixConfig({"a": 1, None: 0.25}, scale=9)],
    ids=["dealt", "exhausted"],
)
def test_allocates_exact_budget_per_source(spark, recipe):
    weights = (
        recipe.weights
        if isinstance(recipe.weights, dict)
        else zip(SOURCES, cycle(recipe.weights))
    )
    sizes, targets = expected_allocation(weights, recipe.scale)
    plan_rows = plan_mix(
        add_conflicting_columns(make_df(spark, ROWS, SCHEMA)), recipe
    ).collect()
    assert Counter(row[:2] for row in plan_rows) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in ROWS
    )
    for source in SOURCES:
        source_rows = [row for row in plan_rows if row.source == source]
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in source_rows
        )
        assert sum(row.taken for row in source_rows) == floor(targets[source] + 0.5)
        assert all(row.taken <= 3 * row.size for row in source_rows)
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1


def test_mix_matches_plan_regardless_of_partitioning(spark, configure):
    planned_word_counts = Counter()
    for row in plan_mix(make_df(spark, ROWS, SCHEMA), RECIPE).collect():
        planned_word_counts[row.doc_id] += row.taken
    configure({"spark.sql.shuffle.partitions": "3"})
    mixed_rows = mix_sources(
        add_conflicting_columns(make_df(spark, ROWS[::-1], SCHEMA), "epoch"), RECIPE
    ).collect()
    assert (
        Counter(row.doc_id for row in mixed_rows for _ in split_words(row.text))
        == planned_word_counts
    )
    texts = {doc_id: text for doc_id, text, _ in ROWS}
    assert all(
        texts[row.doc_id].startswith(row.text)
        and row.n_words == len(split_words(row.text))
        for row in mixed_rows
    )
    assert sorted(row.epoch for row in mixed_rows if row.doc_id == 60) == [0, 1, 2]
    assert preserves_conflicting_columns(mixed_rows)


def test_handles_budget_cutoff_among_duplicate_rows(spark):
    rows = [(7, "one two three", "hot", i) for i in range(1000)] + [
        (8, "four " * 3000, "other", -1)
    ]
    mixed_df = mix_sources(
        add_conflicting_columns(make_df(spark, rows, f"{SCHEMA}, tie long")),
        MixConfig({"hot": 1, "other": 2}),
    )
    assert "Window" not in mixed_df._jdf.queryExecution().executedPlan().toString()
    duplicates = mixed_df.where("doc_id = 7").collect()
    assert Counter(row.text for row in duplicates) == {
        "one two three": 666,
        "one two": 1,
    }
    assert len({row.tie for row in duplicates}) == len(duplicates)
    assert preserves_conflicting_columns(duplicates)


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_df(spark, [], SCHEMA), RECIPE).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="weights"):
        MixConfig({"a": -1})
