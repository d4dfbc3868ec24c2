"""Count unigram tokenizer tokens using Viterbi dynamic programming over a trie.

Each task inserts the distinct pre-tokens from a slice of texts into a trie. The best segmentation score of
a prefix depends only on that prefix, so it is computed once per trie node, regardless of how many pre-tokens
share the node. A pre-token's terminal node stores its token count, and a document's count is the sum over
its pre-tokens. No shuffle is required, and the tokens themselves are never materialized.
"""

import os
from collections.abc import Iterator, Mapping
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from barloom.functions.columns import to_named_columns
from barloom.llm.batches import (
    add_text_metrics,
    sizes_to_offsets,
    get_bytes_and_offsets,
    split_words,
    concat_ranges,
)

# SentencePiece prepends this marker to every word.
WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# An out-of-vocabulary character scores this much below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

_DEFAULT_MODEL = "piece_bpe_32k.model"
_CHARACTER_BITS = 21
_SLICE_BYTES = 8 << 20

# One vectorized trie level costs about as much as processing _OUTLIERS characters individually. Fewer than that
# many pre-tokens therefore bypass the trie, provided they are longer than all others and than any real word.
_OUTLIERS, _LONGEST_WORD = 32, 1000

# Scores are summed as fixed-point integers with this many units per nat, so ties compare exactly.
_FIXED_POINT_SCALE = 1 << 24


class TrieLevel(NamedTuple):
    """The nodes at one trie depth, sorted by parent, and the terminal node of each string indexed by ``ending``."""

    parents: np.ndarray
    characters: np.ndarray
    ending: np.ndarray
    terminals: np.ndarray


def build_trie_levels(strings: pa.Array) -> Iterator[TrieLevel]:
    """Bulk-insert non-empty strings into a trie, yielding one level at a time."""
    code_points = np.frombuffer(
        get_bytes_and_offsets(strings)[0].tobytes().decode().encode("utf-32-le"),
        np.uint32,
    )
    offsets = sizes_to_offsets(pc.utf8_length(strings).to_numpy())
    active_indices = np.arange(len(strings))
    cursors = offsets[:-1]
    nodes = np.zeros(len(strings), np.int64)
    while len(active_indices):
        edges, nodes = np.unique(
            nodes << _CHARACTER_BITS | code_points[cursors], return_inverse=True
        )
        cursors = cursors + 1
        is_end = cursors == offsets[active_indices + 1]
        yield TrieLevel(
            edges >> _CHARACTER_BITS,
            edges & ((1 << _CHARACTER_BITS) - 1),
            active_indices[is_end],
            nodes[is_end],
        )
        active_indices = active_indices[~is_end]
        cursors = cursors[~is_end]
        nodes = nodes[~is_end]


class UnigramVocabulary:
    """Vocabulary pieces and their log probabilities, stored as a trie in which state 0 is the empty string."""

    def __init__(self, pieces: Mapping[str, float]) -> None:
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)},
            key=lambda x: (len(x), x),
        )
        self._states = states = {prefix: state for state, prefix in enumerate(prefixes)}
        # This state ordering keeps the edges sorted, and edge i leads to state i + 1.
        self._edges = np.array(
            [
                states[prefix[:-1]] << _CHARACTER_BITS | ord(prefix[-1])
                for prefix in prefixes[1:]
            ]
        )
        self._is_piece = np.array([prefix in pieces for prefix in prefixes])
        self._scores = np.array(
            [round(pieces.get(prefix, 0) * _FIXED_POINT_SCALE) for prefix in prefixes]
        )
        self._unknown_score = round(
            (min(pieces.values()) - UNKNOWN_PENALTY) * _FIXED_POINT_SCALE
        )

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load the vocabulary from a SentencePiece model using ``read_pieces``."""
        return cls(read_pieces(path))

    def _step(self, states: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """Advance each state by one character, returning 0 where no transition exists."""
        edge_keys = states << _CHARACTER_BITS | characters
        next_states = np.searchsorted(self._edges, edge_keys, "right")
        return np.where(self._edges[next_states - 1] == edge_keys, next_states, 0)

    def count(self, pre_tokens: pa.Array) -> np.ndarray:
        """Count the tokens in each pre-token's most probable segmentation, breaking ties by fewest tokens.

        An out-of-vocabulary character can use byte fallback, which counts as one token per UTF-8 byte.
        """
        lengths = pc.utf8_length(pre_tokens).to_numpy()
        is_outlier = lengths > np.sort(lengths)[:-_OUTLIERS].max(initial=_LONGEST_WORD)
        counts = np.empty(len(pre_tokens), np.int64)
        counts[~is_outlier] = self._count_in_trie(pre_tokens.filter(~is_outlier))
        counts[is_outlier] = list(
            map(self._count_alone, pre_tokens.filter(is_outlier).to_pylist())
        )
        return counts

    def _count_alone(self, pre_token: str) -> int:
        """Run the Viterbi recurrence on one pre-token, tracking the best (cost, token count) per upcoming position."""
        best_by_position = {0: (0, 0)}
        for start, character in enumerate(pre_token):
            cost, n_tokens = best_by_position.pop(start)
            transitions = [
                (
                    start + 1,
                    (cost - self._unknown_score, n_tokens + len(character.encode())),
                )
            ]
            end = start + 1
            while end <= len(pre_token) and (
                state := self._states.get(pre_token[start:end])
            ):
                if self._is_piece.item(state):
                    transitions.append(
                        (end, (cost - self._scores.item(state), n_tokens + 1))
                    )
                end += 1
            for end, candidate in transitions:
                best_by_position[end] = min(
                    candidate, best_by_position.get(end, candidate)
                )
        return best_by_position[len(pre_token)][1]

    def _count_in_trie(self, pre_tokens: pa.Array) -> np.ndarray:
        counts = np.zeros(len(pre_tokens), np.int64)
        # Each entry is a partial piece match: its node, its vocabulary state, and the best score and count at its start.
        nodes = states = scores = n_tokens = np.zeros(1, np.int64)
        for level in build_trie_levels(pre_tokens):
            child_offsets = sizes_to_offsets(
                np.bincount(level.parents, minlength=nodes[-1] + 1)
            )
            fan_out = np.diff(child_offsets)[nodes]
            sources = np.repeat(np.arange(len(nodes)), fan_out)
            nodes = concat_ranges(child_offsets[nodes], fan_out)
            characters = level.characters[nodes]
            is_new_match = states[sources] == 0
            states = self._step(states[sources], characters)
            scores = scores[sources]
            n_tokens = n_tokens[sources]

            candidates = np.flatnonzero(self._is_piece[states] | is_new_match)
            is_piece = self._is_piece[states[candidates]]
            candidate_nodes = nodes[candidates]
            byte_count = np.searchsorted(
                [0, 0x80, 0x800, 0x10000], characters[candidates], "right"
            )
            candidate_scores = scores[candidates] + np.where(
                is_piece, self._scores[states[candidates]], self._unknown_score
            )
            candidate_counts = n_tokens[candidates] + np.where(is_piece, 1, byte_count)
            best_scores = np.full(len(level.parents), np.iinfo(np.int64).min)
            best_counts = np.full(len(level.parents), np.iinfo(np.int64).max)
            np.maximum.at(best_scores, candidate_nodes, candidate_scores)
            is_best = candidate_scores == best_scores[candidate_nodes]
            np.minimum.at(
                best_counts, candidate_nodes[is_best], candidate_counts[is_best]
            )
            counts[level.ending] = best_counts[level.terminals]

            is_active = states > 0
            nodes = np.concatenate([nodes[is_active], np.arange(len(best_scores))])
            states = np.concatenate([states[is_active], np.zeros_like(best_scores)])
            scores = np.concatenate([scores[is_active], best_scores])
            n_tokens = np.concatenate([n_tokens[is_active], best_counts])
        return counts


def read_pieces(path: str | None = None) -> dict[str, float]:
    """Read the non-special pieces and their scores from a SentencePiece model, by default from ``TOKENIZER_DIR``.

    A unigram model stores log probabilities, which are used unchanged. A BPE model stores only integer
    ranks, so probabilities are derived from the ranks using Zipf's law. The resulting token counts
    approximate those produced by the BPE merges, but are not identical.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL)
    )
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in piece_ids])
    if np.all(scores == np.floor(scores)):
        zipf_weights = 1 / np.arange(1, len(piece_ids) + 1)
        scores[np.argsort(-scores, kind="stable")] = np.log(
            zipf_weights / zipf_weights.sum()
        )
    return dict(zip(model.id_to_piece(piece_ids), scores.tolist(), strict=True))


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add ``n_pre_tokens`` and ``n_tokens`` columns computed over each full text.

    Texts are split on ASCII whitespace into pre-tokens, each prefixed with ``WORD_BOUNDARY_MARKER``; the
    whitespace itself adds no tokens. NULL or empty text has no tokens. Rows are counted independently,
    including duplicates. Other columns pass through unless they share an output column's name.
    """

    def count_batch_tokens(texts: pa.Array) -> dict[str, np.ndarray]:
        words = split_words(texts)
        tokens_per_word = vocabulary.count(
            pc.utf8_replace_slice(words.distinct, 0, 0, WORD_BOUNDARY_MARKER)
        )[words.ids]
        return {
            "n_pre_tokens": np.bincount(words.owners, minlength=len(texts)),
            "n_tokens": np.bincount(words.owners, tokens_per_word, len(texts)).astype(
                np.int64
            ),
        }

    return add_text_metrics(
        docs, count_batch_tokens, "n_pre_tokens long, n_tokens long", _SLICE_BYTES
    )


def aggregate_token_counts(doc_counts: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate ``count_tokens`` output into per-group document count, token count and fertility (tokens per pre-token)."""
    fertility_expr = "try_divide(sum(n_tokens), sum(n_pre_tokens))"
    return doc_counts.groupBy(*group_columns).agg(
        *to_named_columns(
            n_docs="count(*)", n_tokens="sum(n_tokens)", fertility=fertility_expr
        )
    )
