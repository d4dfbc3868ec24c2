"""Tests for the distributed Katz backoff model, using a recursive in-memory model as the reference."""

from collections import Counter, defaultdict
from functools import cache
from math import log10

import numpy as np
import pytest

from barloom.llm import ngram_shards
from barloom.llm.backoff import good_turing_discounts
from barloom.llm.katz import (
    SHARD_TOKENS,
    KatzModel,
    Training,
    fit_and_score,
    fit_katz_model,
)
from barloom.llm.ngram_shards import ShardLayout
from barloom.llm.queries import language_model_scores
from barloom.llm.vocabulary import TokenCounts
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    add_conflicting_columns,
    make_df,
    generate_text,
    split_words,
)

START, END, UNKNOWN = " start", " end", " unknown"
TRAINING_ROWS = [
    *((doc_id, generate_text(doc_id, 80, SYLLABLES[:5])) for doc_id in range(60)),
    *EDGE_CASE_ROWS,
]
SCORING_ROWS = [
    *TRAINING_ROWS[50:],
    (70, generate_text(70, 80, SYLLABLES[:5])),
    (71, "never seen before"),
]


def tokens_of(text):
    return (START, *split_words(text, lower=True), END)


def fit_reference_model(texts, order, min_count):
    """Return the n-gram counts and a function that computes P(token | history)."""
    counts = Counter()
    discounted_counts = defaultdict(dict)
    for tokens in map(tokens_of, texts):
        counts.update(
            tokens[i : i + n]
            for n in range(1, order + 1)
            for i in range(len(tokens) - n + 1)
        )
    for n in range(1, order + 1):
        ngram_counts = {
            ngram: count
            for ngram, count in counts.items()
            if len(ngram) == n and ngram != (START,)
        }
        discounts = good_turing_discounts(Counter(ngram_counts.values()), 5)
        for ngram, count in ngram_counts.items():
            if n == 1 or count >= min_count:
                discounted_counts[ngram[:-1]][ngram[-1]] = (
                    count - discounts[min(count, 6)]
                )
    counts[()] = sum(counts[(token,)] for token in discounted_counts[()])

    def denominator(history):
        return counts[history] + (
            sum(discounted_counts[history].values()) >= counts[history]
        )

    @cache
    def backoff_weight(history):
        remaining_mass = 1 - sum(discounted_counts[history].values()) / denominator(
            history
        )
        return remaining_mass / (
            1
            - sum(
                probability(history[1:], token)
                for token in discounted_counts[history]
                if history
            )
        )

    @cache
    def probability(history, token):
        if token in discounted_counts[history]:
            return discounted_counts[history][token] / denominator(history)
        return backoff_weight(history) * (
            probability(history[1:], token) if history else 1
        )

    return counts, probability


def test_good_turing_discounts_sum_to_singleton_mass():
    count_of_counts = {1: 100, 2: 30, 3: 15, 4: 10}
    discounts = good_turing_discounts(count_of_counts, 3)
    assert discounts == pytest.approx([0, 2 / 3, 5 / 6, 5 / 9, 0])
    assert sum(
        count_of_counts[count] * discounts[count] for count in count_of_counts
    ) == pytest.approx(count_of_counts[1])
    assert (
        good_turing_discounts({}, 3)
        == good_turing_discounts({1: 1, 2: 9}, 3)
        == [0] * 5
    )


@pytest.mark.parametrize(
    ("order", "min_count", "shard_tokens"),
    [(3, 2, SHARD_TOKENS), (4, 1, SHARD_TOKENS), (4, 2, 50), (2, 1, 50)],
)
def test_scores_match_normalised_reference_model(
    spark, tmp_path, configure, order, min_count, shard_tokens
):
    configure({"spark.sql.files.maxPartitionBytes": "128k"})
    counts, probability = fit_reference_model(
        [text for _, text in TRAINING_ROWS], order, min_count
    )
    vocabulary = [ngram[0] for ngram in counts if len(ngram) == 1 and ngram != (START,)]
    for history in [
        (),
        (START,),
        ("ka",),
        ("ka", "lo"),
        (START, "word"),
        (UNKNOWN, "mi"),
    ]:
        assert sum(
            probability(history, token) for token in (*vocabulary, UNKNOWN)
        ) == pytest.approx(1, abs=1e-12)

    training = Training(order, min_count=min_count, shard_tokens=shard_tokens)
    model = fit_katz_model(
        add_conflicting_columns(make_df(spark, TRAINING_ROWS)),
        f"{tmp_path}/model",
        training,
    )
    assert bool(model.layout.n_split) == (shard_tokens < SHARD_TOKENS)
    scored = (
        KatzModel.load(spark, f"{tmp_path}/model")
        .score(add_conflicting_columns(make_df(spark, SCORING_ROWS)))
        .collect()
    )
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in SCORING_ROWS
    )
    for row in scored:
        tokens = tokens_of(dict(SCORING_ROWS)[row.doc_id])
        histories = (tokens[max(0, i - order + 1) : i] for i in range(1, len(tokens)))
        assert row.score == pytest.approx(
            sum(map(log10, map(probability, histories, tokens[1:]))), rel=1e-6
        )
        unigram_counts = [counts[(token,)] for token in tokens[1:]]
        assert (row.n_tokens, row.n_known) == (
            len(unigram_counts),
            sum(map(bool, unigram_counts)),
        )
        assert row.base_score == pytest.approx(
            sum(
                log10((c + 1) / (counts[()] + len(vocabulary) + 1))
                for c in unigram_counts
            )
        )


def test_query_uses_discounted_counts_for_singleton_ngrams(spark, tmp_path):
    texts = dict(TRAINING_ROWS[:60])
    make_df(spark, texts.items()).write.parquet(f"{tmp_path}/documents.parquet")
    scored = language_model_scores(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in scored) == sorted(texts)
    assert {row.held_out for row in scored} == {True, False}
    _, probability = fit_reference_model(
        [texts[row.doc_id] for row in scored if not row.held_out], 3, min_count=1
    )
    for row in scored:
        tokens = tokens_of(texts[row.doc_id])
        histories = (tokens[max(0, i - 2) : i] for i in range(1, len(tokens)))
        assert row.score == pytest.approx(
            sum(map(log10, map(probability, histories, tokens[1:]))), rel=1e-6
        )


@pytest.mark.parametrize(
    ("training", "n_fitted", "in_the_fit"),
    [
        (Training(4, min_count=2, shard_tokens=150), None, True),
        (Training(2, shard_tokens=10), 0, False),
    ],
    ids=["split pivots", "overloaded shard"],
)
def test_fit_and_score_matches_reference_model(
    spark, tmp_path, training, n_fitted, in_the_fit
):
    train_rows = [*TRAINING_ROWS[:n_fitted], (5000, "ka lo mi")]
    held_out_rows = [
        (6000 + i, f"{generate_text(-1 - i, 30)} novel ka lo " + "mi " * 30)
        for i in range(3)
    ]
    model, scores_df = fit_and_score(
        make_df(spark, train_rows),
        make_df(spark, held_out_rows),
        f"{tmp_path}/model",
        training,
    )
    assert bool(model.layout.n_split) == in_the_fit
    assert (
        "answers" in spark.read.parquet(f"{tmp_path}/model/contexts").columns
    ) == in_the_fit
    _, probability = fit_reference_model(
        [text for _, text in train_rows], training.order, training.min_count
    )
    scored = scores_df.collect()
    texts = dict(train_rows + held_out_rows)
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in train_rows + held_out_rows
    )
    for row in scored:
        tokens = tokens_of(texts[row.doc_id])
        histories = (
            tokens[max(0, i - training.order + 1) : i] for i in range(1, len(tokens))
        )
        assert row.score == pytest.approx(
            sum(map(log10, map(probability, histories, tokens[1:]))), rel=1e-6
        )


def test_hash_collisions_do_not_merge_distinct_ngrams(monkeypatch):
    monkeypatch.setattr(
        ngram_shards, "hash_rows", lambda columns: np.zeros(len(columns[0]), np.uint64)
    )
    tokens = np.random.default_rng(0).integers(3, 7, 500)
    result = ShardLayout(
        order=3, n_ids=7, shard_tokens=1000, salts=[0], n_whole=2
    ).distinct_ngrams(tokens)
    assert sorted(result.ends) == list(range(len(tokens)))
    for lag, column in enumerate(result.ngrams.columns):
        assert (column.to_numpy()[result.places] == tokens[result.ends - lag]).all()


@pytest.mark.parametrize("bits", [2, 20, 27, 35])
def test_sorts_ids_of_any_bit_width(bits):
    columns = list(
        np.random.default_rng(bits).choice(
            [0, 1, 2 ** (bits - 1), 2**bits - 1], (3, 1000)
        )
    )
    order, is_run_start = ngram_shards.sort_and_mark_runs(columns)
    assert (order == np.lexsort(columns[::-1])).all()
    assert is_run_start.sum() == len(set(zip(*columns)))


def test_looks_up_counts_for_frequent_and_rare_ids():
    counts = TokenCounts(
        first_ids=[0, 1, 500_000, 600_000, 2**33], counts=[0, 9, 3, 2, 1]
    )
    assert counts[
        np.array([0, 1, 499_999, 2**19 - 1, 2**19, 600_000, 2**34])
    ].tolist() == [0, 9, 9, 3, 3, 2, 1]


def test_training_and_scoring_handle_empty_input(spark, tmp_path):
    model = fit_katz_model(make_df(spark, []), f"{tmp_path}/model")
    scored_df = model.score(make_df(spark, [(1, None), (2, "a b")])).select(
        "doc_id", "n_tokens", "base_score", "score"
    )
    assert sorted(scored_df.collect()) == [(1, 1, 0, 0), (2, 3, 0, 0)]
    assert model.score(make_df(spark, [])).collect() == []
    _, scores_df = fit_and_score(
        make_df(spark, []), make_df(spark, [(1, None), (2, "a b")]), f"{tmp_path}/again"
    )
    assert sorted(scores_df.select("doc_id", "score").collect()) == [(1, 0), (2, 0)]


def test_salting_spreads_skewed_bigram_across_shards():
    unique_ids = np.arange(6, 30_006)
    tokens = np.column_stack(
        [np.full_like(unique_ids, 4), np.full_like(unique_ids, 5), unique_ids]
    ).ravel()
    layout = ShardLayout(
        order=3, n_ids=30_006, shard_tokens=1000, salts=[0, 0, 0, 0, 30, 30], n_whole=30
    )
    result = layout.distinct_ngrams(tokens)
    assert len(result.ngrams) == len(tokens)
    assert np.bincount(result.shards).max() < 2 * layout.shard_tokens
    assert layout.distinct_ngrams(
        tokens, slice(1, None, 4)
    ).ngrams == result.ngrams.filter(result.shards % 4 == 1)


def test_rejects_unigram_order():
    with pytest.raises(ValueError, match="order"):
        Training(order=1)
