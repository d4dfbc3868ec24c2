"""Tests for quality metrics, policies and ablations, using a pure-Python reference and worked examples."""

from collections import Counter

from barloom.llm import quality
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    make_df,
    preserves_conflicting_columns,
    generate_text,
    split_words,
)

EXAMPLES = [
    (generate_text(0), []),
    (generate_text(1, 49), ["too_short"]),
    (f"{generate_text(2, 30)} " * 2, ["repeated_phrases"]),
    (generate_text(3).replace(" ", "## "), ["many_symbols"]),
    (generate_text(4) + "\nmenu\nmenu\nmenu\nmenu", ["repeated_lines"]),
    (" ".join(map(str, range(100, 160))), ["few_letters"]),
    (generate_text(5).replace(" ", " | "), ["many_symbols", "few_letters"]),
    (generate_text(6).replace(" ", "z" * 20 + " "), ["odd_word_length"]),
]


def compute_reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        ),
        len(lines),
        sum(any(map(str.isalpha, word)) for word in words),
    )


def test_metrics_cover_full_text_and_respect_document_boundaries(spark):
    edge_case_texts = [
        "a a a a",
        "a b",
        "c a b c",
        "a b c",
        "x\n\nx\r\nx\n \n \nX",
        *(text for text, _ in EXAMPLES),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(edge_case_texts)]
    metric_rows = quality.compute_quality_metrics(
        add_conflicting_columns(make_df(spark, rows).coalesce(2), "N_Words", "failures")
    ).collect()
    actual = Counter(
        (row.doc_id, *(row[name] for name in quality.METRIC_COLUMNS))
        for row in metric_rows
    )
    assert actual == Counter(
        (doc_id, *compute_reference_metrics(text)) for doc_id, text in rows
    )
    assert preserves_conflicting_columns(metric_rows)


def test_policies_and_ablations_do_not_require_text_column(spark):
    metrics_df = quality.compute_quality_metrics(
        make_df(spark, enumerate(text for text, _ in EXAMPLES))
    ).drop("text")
    assert [row.failures for row in metrics_df.collect()] == [
        quality.rule_mask(failed_rules) for _, failed_rules in EXAMPLES
    ]
    assert [row.doc_id for row in metrics_df.where(quality.passes()).collect()] == [0]
    assert {
        row.version: row.kept_docs
        for row in quality.compare_policies(metrics_df).collect()
    } == {1: 6, 2: 1}
    ablations = {
        row.rule: row[1:] for row in quality.compute_ablations(metrics_df).collect()
    }
    assert (ablations["too_short"], ablations["many_symbols"]) == (
        (1, 1, 49),
        (2, 1, 60),
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        quality.compute_ablations(
            quality.compute_quality_metrics(make_df(spark, []))
        ).collect()
        == []
    )
