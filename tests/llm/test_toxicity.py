"""Test learning sentence-level toxicity from document-level labels. The toxic words are synthetic."""

import re
from math import exp, prod

import pytest

from barloom.llm import toxicity
from barloom.llm.documents import sample_per_label
from barloom.llm.toxicity import fit_toxicity_model
from tests.llm.corpora import (
    TOXIC_WORDS,
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    make_df,
    preserves_conflicting_columns,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(seed):
    return f"Pé «{TOXIC_WORDS[seed % 3].upper()}» {generate_text(seed, 4)}"


def documents(doc_ids):
    """Return (doc_id, text) rows in which every fourth document has one toxic sentence."""
    return [
        (
            n,
            f"{generate_text(n, 30)} {make_toxic_text(n) + '!' if n % 4 == 0 else ''}\n{generate_text(-n, 30)}",
        )
        for n in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    labels += [(0, 0), (None, 1), (901, 1), (902, 0), (904, None), (5000, 1)]
    docs_df = add_conflicting_columns(
        make_df(spark, [*documents(range(400)), *EDGE_CASE_ROWS]), "toxic"
    )
    return fit_toxicity_model(
        docs_df,
        add_conflicting_columns(make_df(spark, labels, LABELS_SCHEMA), "text"),
        docs_per_label=120,
    )


def test_classifies_held_out_documents_and_locates_toxic_sentences(spark, model):
    for row in model.score(make_df(spark, documents(range(400, 480)))).collect():
        flagged = [
            row.text.encode()[start:stop].decode()
            for start, stop, _ in row.toxic_sentences
        ]
        assert (row.predicted, flagged) == (
            (1, [make_toxic_text(row.doc_id)]) if row.doc_id % 4 == 0 else (0, [])
        )


def test_predictions_are_robust_to_document_length(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{generate_text('long', 20_000)} {make_toxic_text(0)}"),
    ]
    scored_rows = model.score(
        add_conflicting_columns(make_df(spark, rows), "score")
    ).collect()
    assert [(row.doc_id, row.predicted) for row in scored_rows] == [
        (doc_id, doc_id == 1) for doc_id, _ in rows
    ]
    assert all(0 < row.score <= 1 for row in scored_rows)
    assert preserves_conflicting_columns(scored_rows)
    non_toxic_rows = model.drop_toxic(
        add_conflicting_columns(make_df(spark, rows), "predicted")
    ).collect()
    assert [(*row[:2], row.predicted) for row in non_toxic_rows] == [
        (*row, "clutter") for row in EDGE_CASE_ROWS
    ]


def test_learns_toxic_word_that_always_co_occurs_with_another(spark):
    def make_text(doc_id):
        toxic_words = (
            TOXIC_WORDS[0] * (doc_id % 4 == 0),
            TOXIC_WORDS[1] * (doc_id % 16 == 0),
        )
        return f"{generate_text(doc_id, 30)} {toxic_words[0]}. {generate_text(-doc_id, 30)} {toxic_words[1]}."

    labels_df = make_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)], LABELS_SCHEMA
    )
    model = fit_toxicity_model(
        make_df(spark, [(doc_id, make_text(doc_id)) for doc_id in range(400)]),
        labels_df,
    )
    unseen_df = make_df(
        spark,
        [(1, generate_text("new")), (2, f"{generate_text('new')} {TOXIC_WORDS[1]}.")],
    )
    assert [row.predicted for row in model.score(unseen_df).collect()] == [0, 1]


def test_score_equals_leak_probability_without_predictive_words(spark):
    labels_df = make_df(
        spark, [(doc_id, int(doc_id == 0)) for doc_id in range(10)], LABELS_SCHEMA
    )
    model = fit_toxicity_model(
        make_df(spark, [(doc_id, f"word{doc_id}") for doc_id in range(10)]), labels_df
    )
    assert model.score(make_df(spark, [(1, "word0")])).first().score == pytest.approx(
        0.1, abs=0.01
    )


def test_model_fit_without_labels_flags_nothing(spark):
    model = fit_toxicity_model(make_df(spark, []), make_df(spark, [], LABELS_SCHEMA))
    assert (
        model.drop_toxic(
            make_df(spark, [*EDGE_CASE_ROWS, (1, "a. " * 100_000)])
        ).count()
        == len(EDGE_CASE_ROWS) + 1
    )
    assert model.score(make_df(spark, [])).collect() == []


def test_scores_and_sentences_match_reference_noisy_or(spark, model):
    weights = dict(zip(model.cues.to_pylist(), model.weights))

    def non_toxic_prob(sentence):
        words = [word.lower().strip("«»") for word in sentence.split()]
        cues = [
            *words,
            *(
                f"{word[:length]}-"
                for word in words
                for length in range(3, 9)
                if len(word) > length
            ),
        ]
        return (1 + exp(-7)) / (1 + exp(-7 + sum(weights.get(cue, 0) for cue in cues)))

    rows = [
        *documents(range(500, 540)),
        (1, f"{make_toxic_text(1)}? Ka. {make_toxic_text(2)} {TOXIC_WORDS[0]}ish"),
    ]
    for row in model.score(make_df(spark, rows)).collect():
        sentences = [
            part.strip() for part in re.split("[.!?\n]", row.text) if part.strip()
        ]
        assert row.score == pytest.approx(
            1 - prod(map(non_toxic_prob, sentences)) / (1 + exp(model.leak))
        )
        flagged = [
            row.text.encode()[start:stop].decode()
            for start, stop, _ in row.toxic_sentences
        ]
        assert flagged == [
            sentence for sentence in sentences if non_toxic_prob(sentence) <= 0.5
        ]


def test_selects_all_predictive_words_as_cues(spark):
    words = [f"w{i}" for i in range(6000)]
    rows = [
        (1, " ".join(words)),
        (1, " ".join(words[::-1])),
        *((0, generate_text(seed)) for seed in range(9)),
    ]
    cues, _ = toxicity._select_cues(make_df(spark, rows, "label int, text string"))
    assert set(words) <= set(cues.to_pylist())


def test_majority_toxic_labels_do_not_flag_text_without_cues(spark):
    labels_df = make_df(
        spark, [(doc_id, int(doc_id < 7)) for doc_id in range(10)], LABELS_SCHEMA
    )
    model = fit_toxicity_model(
        make_df(spark, [(doc_id, f"word{doc_id}") for doc_id in range(10)]), labels_df
    )
    assert model.drop_toxic(make_df(spark, EDGE_CASE_ROWS)).count() == len(
        EDGE_CASE_ROWS
    )


def test_sample_per_label_deduplicates_rows(spark):
    df = spark.range(30_000).selectExpr(
        "if(id < 100, id, 0) AS doc_id", "int(id BETWEEN 1 AND 5) AS label"
    )
    sample_df, label_counts = sample_per_label(df, 20)
    assert label_counts == {0: 29_995, 1: 5}
    assert dict(sample_df.groupBy("label").count().collect()) == {0: 20, 1: 5}
