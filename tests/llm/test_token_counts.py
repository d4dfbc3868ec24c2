"""Test token counts against a reference Viterbi search and the Hugging Face unigram tokenizer."""

from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from barloom.llm.token_counts import (
    UNKNOWN_PENALTY,
    WORD_BOUNDARY_MARKER,
    UnigramVocabulary,
    count_tokens,
    read_pieces,
    aggregate_token_counts,
    build_trie_levels,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    make_df,
    preserves_conflicting_columns,
    generate_text,
    split_words,
)


def best_count(word, pieces):
    """Return the token count of a word's optimal segmentation, using the plain Viterbi recurrence."""
    unknown_score = min(pieces.values()) - UNKNOWN_PENALTY
    max_piece_len = max(map(len, pieces))
    best = [(0, 0)]
    for end in range(1, len(word) + 1):
        starts = (
            start
            for start in range(max(0, end - max_piece_len), end)
            if word[start:end] in pieces
        )
        candidates = [
            (best[start][0] - pieces[word[start:end]], best[start][1] + 1)
            for start in starts
        ]
        best.append(
            min(
                [
                    *candidates,
                    (
                        best[-1][0] - unknown_score,
                        best[-1][1] + len(word[end - 1].encode()),
                    ),
                ]
            )
        )
    return best[-1][1]


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=3), st.integers(-4, -1), min_size=1
    ),
    st.lists(st.text("abé😀", min_size=1, max_size=9), unique=True),
)
def test_counts_match_optimal_segmentation(pieces, words):
    words += [word * 1001 for word in words[:1]]
    counts = UnigramVocabulary(pieces).count(pa.array(words, pa.string()))
    assert list(counts) == [best_count(word, pieces) for word in words]


def test_trie_shares_nodes_for_common_prefixes():
    assert [
        len(level.parents)
        for level in build_trie_levels(pa.array(["abc", "abd", "ab", "x"]))
    ] == [2, 1, 2]


def test_counts_match_huggingface_tokenizer_on_real_vocabulary():
    pieces = read_pieces()
    hf_tokenizer = Unigram([("<unk>", 0.0), *pieces.items()], 0, False)
    words = sorted(
        {
            WORD_BOUNDARY_MARKER + word
            for word in split_words(
                generate_text(0, 3000) + " Internationalisation 1,024"
            )
        }
    )
    assert list(UnigramVocabulary(pieces).count(pa.array(words))) == [
        len(hf_tokenizer.tokenize(word)) for word in words
    ]


def test_document_count_is_sum_of_pre_token_counts(spark):
    pieces = {
        WORD_BOUNDARY_MARKER: -1,
        f"{WORD_BOUNDARY_MARKER}ka": -2,
        "lo": -2,
        "xx": -1,
        "x": -3,
    }
    vocabulary = UnigramVocabulary(pieces)
    counts_df = count_tokens(
        add_conflicting_columns(make_df(spark, EDGE_CASE_ROWS), "n_tokens"), vocabulary
    )
    expected = [
        (
            doc_id,
            sum(
                best_count(WORD_BOUNDARY_MARKER + word, pieces)
                for word in split_words(text)
            ),
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter(
        (row.doc_id, row.n_tokens) for row in counts_df.collect()
    ) == Counter(expected)
    assert preserves_conflicting_columns(counts_df.collect())
    assert aggregate_token_counts(counts_df).first()[:2] == (
        len(EDGE_CASE_ROWS),
        sum(count for _, count in expected),
    )
    assert count_tokens(make_df(spark, []), vocabulary).collect() == []
