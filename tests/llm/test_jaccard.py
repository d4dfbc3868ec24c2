"""Tests for the Jaccard similarity join, using a brute-force all-pairs comparison as the reference."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm import jaccard
from barloom.llm.components import connected_components
from barloom.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_groups,
)
from barloom.llm.workspace import Workspace
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    edited,
    make_df,
    preserves_conflicting_columns,
    generate_text,
    split_words,
)

RNG = random.Random(0)
BASE_TEXT = generate_text("base", 120)
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (doc_id, edited(BASE_TEXT, *RNG.sample(range(120), RNG.randint(0, 5))))
        for doc_id in range(60)
    ),
    *(
        (100 + step, " ".join(generate_text("chain", 300).split()[4 * step :][:100]))
        for step in range(20)
    ),
    *((200 + i, " ".join(RNG.choices("ab", k=RNG.randint(1, 14)))) for i in range(60)),
    *[(300, "WORD"), (301, generate_text("nameless")), (302, "")],
    *[(303, "1 2 3 4 5 6 7 8 9 10 11 12"), (304, "1 2 3 4 5 6 7 8 9 10 11")],
]


def shingles(text, width):
    words = split_words(text, lower=True)
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(1, len(words) - width + 1))
        if words
    )


def all_links(rows, similarity):
    shingle_sets = {
        doc_id: shingles(text, similarity.ngram_words) for doc_id, text in rows
    }
    threshold = Fraction(str(similarity.threshold))
    pairs = ((a, b) for a, b in combinations(shingle_sets, 2) if shingle_sets[a])
    return shingle_sets, [
        (a, b)
        for a, b in pairs
        if len(shingle_sets[a] & shingle_sets[b])
        >= threshold * len(shingle_sets[a] | shingle_sets[b])
    ]


def min_doc_id(ids):
    return min(ids, key=lambda doc_id: (doc_id is None, doc_id))


@settings(deadline=None)
@given(
    *[st.sets(st.integers(0, 14), min_size=1)] * 2,
    st.sampled_from([0.3, 0.5, 0.8, 0.9, 1.0]),
)
def test_suffix_filter_has_no_false_negatives(left, right, threshold):
    exact = len(left & right) / len(left | right)
    actual = SimilarityConfig(threshold=threshold).verify(
        *(np.array(sorted(x), np.uint64) for x in (left, right))
    )
    assert actual == (exact if exact >= threshold else None)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(3, 0.9), SimilarityConfig()], ids=str
)
def test_similarity_groups_match_brute_force(spark, configure, similarity):
    configure({"spark.sql.files.maxPartitionBytes": "64k"})
    shingle_sets, edges = all_links(ROWS, similarity)
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in edges:
        groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    actual = find_similarity_groups(
        add_conflicting_columns(make_df(spark, ROWS)), similarity
    ).collect()
    assert Counter(row[:3] for row in actual) == Counter(
        (x, len(shingle_sets[x]), min_doc_id(groups[x])) for x, _ in ROWS
    )


def test_pairs_and_membership_preserve_all_edges(spark):
    shingle_sets, edges = all_links(ROWS, SimilarityConfig(3, 0.8))
    canonical_ids = {
        x: (
            min_doc_id(
                other
                for other in shingle_sets
                if shingle_sets[other] == shingle_sets[x]
            )
            if shingle_sets[x]
            else x
        )
        for x in shingle_sets
    }
    degrees = Counter(vertex for edge in edges for vertex in edge) + Counter([907])
    pairs_df, members_df = find_similar_pairs(
        make_df(spark, ROWS), SimilarityConfig(3, 0.8)
    )
    expected = {
        tuple(sorted([canonical_ids[a], canonical_ids[b]]))
        for a, b in edges
        if canonical_ids[a] != canonical_ids[b]
    }
    assert sorted(row[:2] for row in pairs_df.collect()) == sorted(expected)
    assert Counter(members_df.collect()) == Counter(
        (x, len(shingle_sets[x]), canonical_ids[x], degrees[x]) for x, _ in ROWS
    )


def test_deduplicates_large_group_with_linear_comparisons(spark, monkeypatch):
    def spy_verify(index, pairs):
        compared_pairs.extend(pairs.collect())
        return original_verify(index, pairs)

    compared_pairs = []
    original_verify = jaccard._PrefixIndex.verified
    monkeypatch.setattr(jaccard._PrefixIndex, "verified", spy_verify)
    near_duplicates = [
        (doc_id, edited(BASE_TEXT, doc_id % 120, word=f"own{doc_id}-"))
        for doc_id in range(600)
    ]
    deduplicated = drop_near_duplicates(
        add_conflicting_columns(
            make_df(
                spark, [*near_duplicates, near_duplicates[0], (700, None), (701, "")]
            )
        )
    ).collect()
    assert sorted(row[:2] for row in deduplicated) == [
        near_duplicates[0],
        (700, None),
        (701, ""),
    ]
    assert preserves_conflicting_columns(deduplicated)
    assert len(set(compared_pairs)) == len(compared_pairs) < 5 * len(near_duplicates)


def test_shuffled_chain_forms_one_connected_component(spark):
    chain = random.Random(1).sample(range(40), 40)
    with Workspace(spark, "chain") as workspace:
        components_df = connected_components(
            workspace,
            make_df(spark, [*pairwise(chain), (51, 50), (7, 7)], "a long, b long"),
        )
        assert dict(components_df.collect()) == dict.fromkeys(range(1, 40), 0) | {
            51: 50
        }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_has_no_similar_pairs(spark, rows):
    assert sorted(
        row[:3] for row in find_similarity_groups(make_df(spark, rows)).collect()
    ) == [(x, 0, x) for x, _ in rows]
