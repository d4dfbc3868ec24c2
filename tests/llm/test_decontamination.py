"""Tests for benchmark n-gram matching, checked against a brute-force search."""

from collections import Counter

import pytest

from barloom.llm import workspace
from barloom.llm.decontamination import drop_contaminated, mark_contamination
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    edited,
    make_df,
    preserves_conflicting_columns,
    generate_text,
    split_words,
)

QUESTION = generate_text("question", 25)
BENCHMARK_ITEMS = [
    *[
        (10, QUESTION),
        (10, QUESTION),
        (9, " ".join(QUESTION.split()[5:17])),
        (None, "no name for this one"),
    ],
    *[
        (1, "Solo"),
        (2, "two words"),
        (3, "ha " * 12),
        (4, None),
        (5, "?!"),
        (6, "Été là"),
    ],
]
ROWS = [
    *EDGE_CASE_ROWS,
    *[
        (
            1,
            f"{generate_text(1)} {QUESTION.replace(' ', ', ').replace('k', 'K')} {generate_text(2)}",
        )
    ]
    * 2,
    (2, edited(QUESTION, 9, 19)),
    (3, edited(QUESTION, 12)),
    (4, "SOLO_two\x00words; no name for this one"),
    (5, "ha " * 30 + "ho" + " ha" * 9),
    (6, "words two été là no name for this"),
    (None, "Été Là"),
]
SCHEMA = "item_id long, text string"


def brute_force(text):
    def tokenize(text):
        return split_words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower=True)

    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        for window in (
            item_words[i : i + 10]
            for i in range(max(1, len(item_words) - 9))
            if item_words
        ):
            for start in (
                i for i in range(len(words)) if words[i : i + len(window)] == window
            ):
                matched_positions.update(range(start, start + len(window)))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(map(str, matched_item_ids - {None}))),
        bool(matched_positions),
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000], ids=["shuffled", "broadcast"])
def test_finds_all_benchmark_ngram_matches(spark, broadcast_rows):
    docs = add_conflicting_columns(make_df(spark, ROWS), "n_hit", "item_ids")
    benchmark_df = add_conflicting_columns(make_df(spark, BENCHMARK_ITEMS, SCHEMA))
    marked_rows = mark_contamination(
        docs, benchmark_df, broadcast_rows=broadcast_rows
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in marked_rows
    )
    assert actual == Counter((doc_id, *brute_force(text)) for doc_id, text in ROWS)
    assert preserves_conflicting_columns(marked_rows)


def test_empty_inputs_produce_no_matches(spark):
    assert Counter(
        drop_contaminated(make_df(spark, ROWS), make_df(spark, [], SCHEMA)).collect()
    ) == Counter(ROWS)
    assert (
        mark_contamination(
            make_df(spark, []), make_df(spark, BENCHMARK_ITEMS, SCHEMA)
        ).collect()
        == []
    )


def test_materializes_item_ids_once_for_shared_prompt(spark, monkeypatch):
    def store_spy(df, path, store=workspace.store):
        stored_df = store(df, path)
        row_counts[tuple(stored_df.columns)] = stored_df.count()
        return stored_df

    prompt = generate_text("prompt", 12)
    row_counts = {}
    monkeypatch.setattr(workspace, "store", store_spy)
    benchmark_df = make_df(
        spark, [(item_id, f"{prompt} q{item_id}") for item_id in range(4000)], SCHEMA
    )
    marked_df = mark_contamination(
        make_df(
            spark, [(n, f"{prompt} {generate_text(n, 5)} " * 20) for n in range(200)]
        ),
        benchmark_df,
    )
    assert marked_df.selectExpr("n_hit", "size(item_ids)").distinct().collect() == [
        (12 * 20, 4000)
    ]
    assert row_counts["combination", "item_ids"] == 1


def test_checks_both_edited_and_original_text(spark):
    original_rows = [
        (1, f"{QUESTION} It is B."),
        (2, f"{generate_text(2)} tail"),
        (3, QUESTION),
        (3, "another text"),
        (4, None),
    ]
    edited_rows = [
        (1, " It is B."),
        (2, "tail"),
        (3, "another text"),
        (4, None),
        (5, QUESTION),
    ]
    clean_df = drop_contaminated(
        add_conflicting_columns(make_df(spark, edited_rows)),
        make_df(spark, BENCHMARK_ITEMS, SCHEMA),
        make_df(spark, original_rows),
    )
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(edited_rows[1:4])
