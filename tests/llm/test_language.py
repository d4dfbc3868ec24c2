"""Tests for language identification on synthetic languages, including two pairs that differ by only a few syllables."""

from itertools import combinations

import numpy as np
import pytest

from barloom.llm.language import (
    OneVsOneClassifier,
    _extract_features,
    cluster_families,
    fit_language_model,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    add_conflicting_columns,
    make_df,
    preserves_conflicting_columns,
    generate_text,
)

NORDIC_SYLLABLES = ["sk", "øl", "hv", "dag", "ten", "gr"]
LANGUAGES = {
    "da": [*NORDIC_SYLLABLES, "æg"],
    "no": [*NORDIC_SYLLABLES, "kj"],
    "es": [*SYLLABLES, "ón", "ll"],
    "pt": [*SYLLABLES, "ão", "nh"],
    "xx": ["ж", "щу", "ды"],
}
SCHEMA = "doc_id long, text string, lang string"


def documents(doc_ids):
    return [
        (doc_id, generate_text(f"{lang}{doc_id}", 60, LANGUAGES[lang]), lang)
        for lang in LANGUAGES
        for doc_id in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    unusable_rows = [
        *((*row, None) for row in EDGE_CASE_ROWS),
        (1, None, "zz"),
        (2, "12 34", "zz"),
    ]
    train_df = add_conflicting_columns(
        make_df(spark, [*documents(range(80)), *unusable_rows], SCHEMA)
    )
    return fit_language_model(train_df, docs_per_language=30)


def test_distinguishes_similar_languages_within_family(spark, model):
    predictions = model.predict(
        make_df(spark, documents(range(100, 130)), SCHEMA)
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )
    assert {(row.lang, row.family) for row in predictions} >= {
        ("no", "Germanic"),
        ("pt", "Romance"),
    }


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "12 ² Ⅷ _ 😀")]
    predictions = model.predict(
        add_conflicting_columns(make_df(spark, rows), "score")
    ).collect()
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    undetermined = {
        row.doc_id: row.score for row in predictions if row.lang_pred == "und"
    }
    assert undetermined == dict.fromkeys([901, 902, 903, 1], 0)
    assert {row.lang_pred for row in predictions} <= {"und", *LANGUAGES}
    assert preserves_conflicting_columns(predictions)
    assert model.predict(make_df(spark, [])).collect() == []


def test_classification_uses_full_text(model):
    assert (
        model.classify(
            generate_text(0, 500, LANGUAGES["xx"])
            + generate_text(0, 20_000, LANGUAGES["da"])
        )[1]
        == "da"
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "only one", "en")], ("en", 1))]
)
def test_handles_zero_or_one_training_language(spark, rows, expected):
    assert (
        fit_language_model(make_df(spark, rows, SCHEMA)).classify("some text")[1:]
        == expected
    )


def reference_vote(classifier, features):
    margins = {label: [np.inf] for label in classifier.classes}
    for (first, second), weights in zip(
        combinations(classifier.classes, 2), classifier.weights
    ):
        margin = sum(
            float(weights[i]) * float(features[i]) for i in np.flatnonzero(features)
        )
        margins[first].append(margin)
        margins[second].append(-margin)
    return max(
        margins,
        key=lambda label: (
            sum(margin > 0 for margin in margins[label]),
            min(margins[label]),
        ),
    )


def test_predictions_match_reference_vote(spark, model):
    mixed_rows = [
        (n, generate_text(n, 6, [*NORDIC_SYLLABLES, *SYLLABLES, "kj", "ll", "ão", "ж"]))
        for n in range(60)
    ]
    for row in model.predict(make_df(spark, mixed_rows)).collect():
        family = reference_vote(model.contests[""], _extract_features(row.text))
        assert (row.family, row.lang_pred) == (
            family,
            reference_vote(model.contests[family], _extract_features(row.text)),
        )


def test_breaks_ties_by_highest_min_margin_then_class_order():
    cyclic_classifier = OneVsOneClassifier(
        ["a", "b", "c"], np.array([[0.1], [-0.5], [0.3]])
    )
    assert (
        cyclic_classifier.decide(np.ones(1))[0]
        == reference_vote(cyclic_classifier, np.ones(1))
        == "b"
    )
    assert (
        OneVsOneClassifier(["a", "b", "c"], np.array([[1.0], [-1.0], [1.0]])).decide(
            np.ones(1)
        )[0]
        == "a"
    )


def test_resolves_families_for_tag_variants_and_clusters_unlisted_languages(spark):
    def make_syllables(family, member):
        letters = [chr(0x4E00 + 977 * family + i) for i in range(12)]
        return [*letters[:6], letters[6 + member]]

    syllables_by_lang = {
        f"q{family}{member}": make_syllables(family, member)
        for family in range(10)
        for member in range(5)
    }
    syllables_by_lang |= {
        "pt-BR": LANGUAGES["pt"],
        "spa_Latn": LANGUAGES["es"],
        "DAN": LANGUAGES["da"],
    }
    rows = [
        (n, generate_text(f"{lang}{n}", 60, syllables), lang)
        for lang, syllables in syllables_by_lang.items()
        for n in range(8)
    ]
    model = fit_language_model(make_df(spark, rows, SCHEMA))
    for lang, syllables in syllables_by_lang.items():
        family = {"pt-BR": "Romance", "spa_Latn": "Romance", "DAN": "Germanic"}.get(
            lang, f"like {lang[:2]}0"
        )
        assert model.classify(generate_text("unseen", 60, syllables))[:2] == (
            family,
            lang,
        )
    assert (
        sum(len(classifier.weights) for classifier in model.contests.values())
        == 66 + 10 * 10 + 1
    )


def test_clustering_reduces_classifier_count_for_unrelated_languages():
    families = cluster_families(dict(zip(map(str, range(200)), np.eye(200))))
    assert sorted(sum(families, [])) == sorted(map(str, range(200)))
    assert (
        sum(len(classes) * (len(classes) - 1) // 2 for classes in (families, *families))
        < 2000
    )
