"""Build multi-string Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

Suffixes are only sorted within a single shard. The merge (Holt and McMillan, 2014) needs only the BWTs,
and also computes the longest common prefix (LCP) of adjacent suffixes (Egidi and Manzini, 2017).
Every string has a unique terminator, so a common prefix never extends past the end of a string.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from barloom.llm.batches import changes, sizes_to_offsets


class BurrowsWheelerTransform(NamedTuple):
    """The byte preceding each sorted suffix, and the rows of full strings, which have no preceding byte.

    The first rows are the empty suffixes of the strings, in input order.
    """

    symbols: np.ndarray
    whole_rows: np.ndarray


def transform(data: np.ndarray, offsets: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT of the strings in ``data`` delimited by ``offsets``, using prefix doubling."""
    n_strings = len(offsets) - 1
    text = np.insert(
        data.astype(np.int64) + n_strings, offsets[1:], np.arange(n_strings)
    )
    symbol_bits = (n_strings + 255).bit_length()
    prefix_length, keys = 63 // symbol_bits, text
    for step in range(1, prefix_length):
        keys = keys << symbol_bits | np.roll(text, -step)

    suffix_array = np.arange(len(text))
    ranks = np.empty(len(text), np.int64)
    tied_rows = np.arange(len(text))
    while len(tied_rows):
        order = np.argsort(keys)
        suffix_array[tied_rows] = sorted_suffixes = suffix_array[tied_rows[order]]
        is_group_start = changes(keys[order])
        ranks[sorted_suffixes] = np.maximum.accumulate(tied_rows * is_group_start)
        tied_rows = tied_rows[~(is_group_start & np.roll(is_group_start, -1))]
        keys = (
            ranks[suffix_array[tied_rows]] * len(text)
            + ranks[suffix_array[tied_rows] + prefix_length]
        )
        prefix_length *= 2
    preceding_symbols = text[suffix_array - 1] - n_strings
    return BurrowsWheelerTransform(
        np.maximum(preceding_symbols, 0).astype(np.uint8),
        np.flatnonzero(preceding_symbols < 0),
    )


class BwtMerge:
    """A merge of several BWTs, with suffixes sorted by their first ``depth`` bytes.

    Rows are numbered consecutively across all BWTs. ``interleave`` lists them in merged order, and ``lcp``
    holds each one's common prefix length with the previous row, capped at ``depth``. ``interval`` maps each
    row to the first merged position of the rows with the same ``depth``-byte prefix.
    """

    def __init__(
        self, transforms: Sequence[BurrowsWheelerTransform], depth: int
    ) -> None:
        self.symbols = np.concatenate([bwt.symbols for bwt in transforms])
        offsets = sizes_to_offsets([len(bwt.symbols) for bwt in transforms])
        self._empty_rows = np.concatenate(
            [
                offset + np.arange(len(bwt.whole_rows))
                for offset, bwt in zip(offsets, transforms)
            ]
        )
        # Last-to-first (LF) mapping of each BWT: the row of the suffix that is one byte longer, or -1 if none.
        self._longer = np.full(offsets[-1], -1, np.int32)
        for offset, (symbols, whole_rows) in zip(offsets, transforms):
            rows = self._by_symbol(
                offset + np.delete(np.arange(len(symbols)), whole_rows)
            )
            self._longer[rows] = offset + np.arange(len(whole_rows), len(symbols))

        rows = self._by_symbol(np.flatnonzero(self._longer >= 0))
        self.interleave = np.concatenate([self._empty_rows, self._longer[rows]]).astype(
            np.int32
        )
        is_interval_start = np.concatenate(
            [np.ones(len(self._empty_rows), bool), changes(self.symbols[rows])]
        )
        self.lcp = np.where(is_interval_start, 0, depth).astype(np.int32)
        self.interval = np.empty_like(self.interleave)
        self.interval[self.interleave] = np.maximum.accumulate(
            np.arange(len(is_interval_start)) * is_interval_start
        )
        rows = self.interleave
        for prefix_length in range(1, depth):
            rows = self._refine(rows, prefix_length)

    def _by_symbol(self, rows: np.ndarray) -> np.ndarray:
        """Sort rows by their preceding byte with a stable counting sort."""
        return rows.take(np.argsort(self.symbols.take(rows), kind="stable"))

    def _refine(self, rows: np.ndarray, prefix_length: int) -> np.ndarray:
        """Propagate the order of ``rows`` to the suffixes that are one byte longer.

        ``rows`` covers the intervals split in the previous pass; no other rows can change the order. The longer
        suffixes form complete intervals, which are re-interleaved. Return the rows of the intervals that split.
        """
        rows = self._by_symbol(rows[self._longer.take(rows) >= 0])
        lf_rows = self._longer.take(rows)
        indices = np.arange(len(rows), dtype=np.int32)
        interval_starts = self.interval.take(lf_rows)
        is_interval_start = changes(interval_starts)
        is_split_point = changes(self.interval.take(rows)) & ~is_interval_start
        first_indices = np.maximum.accumulate(indices * is_interval_start)
        positions = interval_starts + indices - first_indices
        self.interleave[positions] = lf_rows
        self.lcp[positions[is_split_point]] = prefix_length
        self.interval[lf_rows] = np.maximum.accumulate(
            positions * (is_interval_start | is_split_point)
        )
        was_split = np.zeros(len(rows), bool)
        was_split[first_indices[is_split_point]] = True
        return lf_rows[was_split.take(first_indices)]

    def suffixes(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each suffix length from 0, the ids of the strings with such a suffix, and those suffixes' rows."""
        length = 0
        string_ids = np.arange(len(self._empty_rows))
        rows = self._empty_rows
        while len(rows):
            yield length, string_ids, rows
            rows = self._longer.take(rows)
            length = length + 1
            string_ids = string_ids[rows >= 0]
            rows = rows[rows >= 0]
