"""Katz backoff estimates (Katz, 1987) for the n-grams of one shard.

Small counts get Good-Turing discounts. The probability mass discounted from a context is redistributed to
words not seen in that context, in proportion to their lower-order probability; the backoff weight normalizes
the distribution to sum to one.

A shard's weights for order n are stored in the table ``contexts{n}``. When a pivot is split across shards, each
has only partial counts below the highest order, so it receives the corpus-wide counts as ``shared{n}``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

import numpy as np
import pyarrow as pa

from barloom.llm.ngram_shards import (
    Shard,
    select_rows,
    context_columns,
    ngram_columns,
    is_run_start,
    pack_table,
    find_row_indices,
    take_or_default,
)
from barloom.llm.vocabulary import TokenCounts

# Sums over the words following a context: raw counts, mass removed by discounting, and discounted lower-order counts.
MASS_COLUMNS = ["count", "freed", "kept_below"]
WEIGHT_COLUMNS = ["total", "backoff"]


def good_turing_discounts(
    count_of_counts: Mapping[int, int], max_discounted_count: int
) -> list[float]:
    """Return the Katz discount to subtract from each count from 0 to ``max_discounted_count + 1``.

    The last entry covers all higher counts. A count is not discounted if its ratio is not strictly between 0 and 1.
    """
    n_types = [
        count_of_counts.get(count, 0) for count in range(max_discounted_count + 2)
    ]
    discounts = [0.0] * len(n_types)
    cutoff_correction = (
        (max_discounted_count + 1) * n_types[-1] / n_types[1] if n_types[1] else 1
    )
    for count in range(1, max_discounted_count + 1):
        if n_types[count] and cutoff_correction < 1:
            adjusted_count = (count + 1) * n_types[count + 1] / n_types[count]
            ratio = (adjusted_count / count - cutoff_correction) / (
                1 - cutoff_correction
            )
            discounts[count] = count * (1 - ratio) if 0 < ratio < 1 else 0.0
    return discounts


def compute_context_weights(
    masses: Any, pseudocount: Any, lower_total: Any
) -> dict[str, Any]:
    """Compute ``WEIGHT_COLUMNS`` from ``MASS_COLUMNS``. Inputs must be all NumPy arrays or all Spark columns.

    ``total`` is the denominator for the counts of a context's n-grams. ``pseudocount`` is 1 if none of them is
    discounted or pruned and 0 otherwise, so that unseen words always have nonzero probability.
    """
    total = masses["count"] + pseudocount
    leftover_mass = (masses["freed"] + pseudocount) / total
    return {
        "total": total,
        "backoff": leftover_mass * lower_total / (lower_total - masses["kept_below"]),
    }


@dataclass(frozen=True)
class ModelSummary:
    """Model parameters whose size is independent of the corpus.

    ``discounts`` holds the result of ``good_turing_discounts`` for each order. Unigram counts are divided
    by ``unigram_total``, and the leftover mass is the probability of an unknown word. Higher-order n-grams
    with a count below ``min_count`` are treated as unseen.
    """

    n_tokens: int
    n_types: int
    unigram_total: int
    unknown_probability: float
    discounts: Sequence[Sequence[float]]
    min_count: int

    @classmethod
    def of(
        cls,
        n_tokens: int,
        n_types: int,
        histograms: Sequence[Mapping[int, int]],
        max_discounted_count: int,
        min_count: int,
    ) -> Self:
        """Build a summary from per-order ``histograms`` that map each small count to its number of n-grams."""
        discounts = [
            good_turing_discounts(histogram, max_discounted_count)
            for histogram in histograms
        ]
        freed_mass = sum(
            n_words * discounts[0][count]
            for count, n_words in sorted(histograms[0].items())
        )
        total = n_tokens + (not freed_mass)
        return cls(
            n_tokens, n_types, total, (freed_mass or 1) / total, discounts, min_count
        )

    def discount(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the discount to subtract from each count at the given order."""
        return np.take(self.discounts[order - 1], counts, mode="clip")


@dataclass(frozen=True)
class Estimator:
    """Computes per-shard Katz estimates from the model summary and corpus-wide token counts."""

    summary: ModelSummary
    token_counts: TokenCounts

    def _counts(self, shard: Shard, ngrams: pa.Table, order: int) -> np.ndarray:
        """Look up the corpus count of the last ``order`` words of each n-gram."""
        if order == 1:
            return self.token_counts[ngrams["w0"].to_numpy()]
        count_table = (
            shard[f"shared{order}"]
            if f"shared{order}" in shard
            else shard.ngrams[order]
        )
        return take_or_default(
            count_table,
            "count",
            find_row_indices(count_table, ngrams, ngram_columns(order)),
            default=0,
        )

    def _masses(self, shard: Shard, order: int) -> pa.Table:
        """Compute ``MASS_COLUMNS`` per context. An n-gram split across shards is weighted by its share in each."""
        ngrams = shard.ngrams[order]
        local_counts = ngrams["count"].to_numpy()
        counts = (
            self._counts(shard, ngrams, order)
            if f"shared{order}" in shard
            else local_counts
        )
        has_local_suffixes = order > 2 and f"shared{order - 1}" not in shard
        lower_counts = (
            ngrams["suffix_count"].to_numpy()
            if has_local_suffixes
            else self._counts(shard, ngrams, order - 1)
        )
        meets_min_count = counts >= self.summary.min_count
        context = {name: ngrams[name].to_numpy() for name in context_columns(order)}
        starts = np.flatnonzero(is_run_start(context.values()))

        def weighted_sum(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(local_counts / counts * values, starts)

        masses = {
            "count": np.add.reduceat(local_counts, starts),
            "freed": weighted_sum(
                np.where(meets_min_count, self.summary.discount(order, counts), counts)
            ),
            "kept_below": weighted_sum(
                np.where(
                    meets_min_count,
                    lower_counts - self.summary.discount(order - 1, lower_counts),
                    0,
                )
            ),
        }
        return pa.table({name: ids[starts] for name, ids in context.items()} | masses)

    def partial_masses(self, shard: Shard) -> pa.Table:
        """Return partial ``MASS_COLUMNS`` sums per context and ``order`` for one shard of a split pivot."""
        tables = {order: self._masses(shard, order) for order in shard.layout.orders}
        tagged_tables = [
            table.append_column("order", pa.repeat(order, len(table)))
            for order, table in tables.items()
        ]
        return pa.concat_tables(tagged_tables, promote_options="default")

    def weigh_contexts(self, shard: Shard) -> pa.Table:
        """Return one row with the shard number and ``contexts{n}`` tables for a shard of unsplit pivots."""
        tables: dict[int, pa.Table] = {}
        for order in shard.layout.orders:
            contexts = self._masses(shard, order)
            lower_total = self.summary.unigram_total
            if order - 1 in tables:
                lower_contexts = tables[order - 1]
                lower_total = lower_contexts["total"].to_numpy()[
                    find_row_indices(
                        lower_contexts, contexts, context_columns(order - 1)
                    )
                ]
            masses = {name: contexts[name].to_numpy() for name in MASS_COLUMNS}
            weights = compute_context_weights(masses, masses["freed"] == 0, lower_total)
            tables[order] = pa.table(
                {name: contexts[name] for name in context_columns(order)} | weights
            )
        return shard.labelled(
            pa.table(
                {
                    f"contexts{order}": pack_table(table)
                    for order, table in tables.items()
                }
            )
        )

    def unigram_log_probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return the log10 unigram probabilities of tokens with the given counts."""
        probabilities = (
            counts - self.summary.discount(1, counts)
        ) / self.summary.unigram_total
        return np.log10(
            np.where(counts > 0, probabilities, self.summary.unknown_probability)
        )

    def seen_log_probabilities(self, shard: Shard, weights: Shard) -> np.ndarray:
        """Return the log10 discounted probability of each highest-order n-gram in a shard of unsplit pivots.

        The ``weights`` of such a shard have the same sort order as its n-grams, so no lookup is needed.
        """
        order = shard.layout.order
        ngrams = shard.ngrams[order]
        context_indices = (
            np.cumsum(
                is_run_start(ngrams[name].to_numpy() for name in context_columns(order))
            )
            - 1
        )
        counts = ngrams["count"].to_numpy()
        totals = weights[f"contexts{order}"]["total"].to_numpy()
        return np.log10(
            (counts - self.summary.discount(order, counts)) / totals[context_indices]
        )

    def log_probabilities(
        self, shard: Shard, weights: Shard, ngrams: pa.Table, order: int
    ) -> np.ndarray:
        """Return the log10 probability of each n-gram's last token, backing off recursively for unseen n-grams.

        ``shard`` holds the counts, and ``weights`` holds the same shard's ``contexts{n}`` tables.
        """
        counts = self._counts(shard, ngrams, order)
        if order == 1:
            return self.unigram_log_probabilities(counts)
        is_seen = counts >= self.summary.min_count
        result = np.log10(
            self._factors(weights[f"contexts{order}"], ngrams, counts, order)
        )
        result[~is_seen] += self.log_probabilities(
            shard, weights, select_rows(ngrams, ~is_seen), order - 1
        )
        return result

    def _factors(
        self, contexts: pa.Table, ngrams: pa.Table, counts: np.ndarray, order: int
    ) -> np.ndarray:
        """Return the discounted probability for seen n-grams and the context's backoff weight for unseen ones."""
        indices = find_row_indices(contexts, ngrams, context_columns(order))
        probabilities = (
            counts - self.summary.discount(order, counts)
        ) / take_or_default(contexts, "total", indices, default=1)
        return np.where(
            counts >= self.summary.min_count,
            probabilities,
            take_or_default(contexts, "backoff", indices, default=1),
        )
