"""Build a frequency-ranked vocabulary for a corpus and encode document blocks as token ids."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.batches import sizes_to_offsets, concat_ranges
from barloom.llm.exchange import (
    BLOCK_SCHEMA,
    Block,
    Columns,
    to_single_row_array,
    scatter_by_index,
    count_keys,
    cogroup_blocks,
    lookup_block_keys,
    cell_to_numpy,
    get_word_hashes,
    get_word_indices,
)
from barloom.llm.prefix_sums import with_prefix_sums
from barloom.llm.workspace import PACKED_ROWS, Workspace, store
from barloom.session import create_local_df

# Special token ids. Word ids start at FIRST_WORD in descending frequency order, which keeps most ids small.
UNKNOWN, START, END, FIRST_WORD = range(4)

# Counts for ids below this limit (the most frequent tokens) use an array lookup instead of a binary search.
_MAX_IN_MEMORY_IDS = 1 << 19

PACKED_TYPES = {"int": "<i4", "long": "<i8", "double": "<f8"}


def get_vocabulary_size(vocabulary: DataFrame) -> int:
    """Return the maximum token id plus one, including special tokens."""
    return (vocabulary.agg(F.max("token")).first()[0] or END) + 1


def get_token_id_type(n_ids: int) -> str:
    """Return the narrower of the Spark types ``int`` and ``long`` that can hold ``n_ids`` ids."""
    return "int" if n_ids <= 2**31 else "long"


def store_vocabulary(word_blocks: DataFrame, path: str) -> DataFrame:
    """Build a vocabulary from the output of ``build_word_blocks`` and write it to ``path``.

    Each row has a hashed ``word``, its ``count`` and its ``token`` id. Start and end tokens have a NULL ``word``.
    """

    def count_words(block: Block) -> Columns:
        hashes = get_word_hashes(block)
        counts = np.bincount(get_word_indices(block), minlength=len(hashes))
        return hashes[counts > 0], counts[counts > 0]

    n_docs = word_blocks.selectExpr("sum(size(docs.doc_order))").first()[0]
    special_tokens = [(None, n_docs, token) for token in (START, END) if n_docs]
    with Workspace(word_blocks.sparkSession, "vocabulary") as workspace:
        counts_df = workspace.store(count_keys(word_blocks, count_words, ["word"]))
        ranked_df = with_prefix_sums(
            workspace, counts_df, [F.desc("count"), "word"], {"rank": "1"}
        )
        tokens_df = ranked_df.selectExpr(
            "word", "count", f"rank + {FIRST_WORD} AS token"
        )
        return store(
            tokens_df.union(
                create_local_df(
                    word_blocks.sparkSession, special_tokens, tokens_df.schema
                )
            ),
            path,
        )


def encode_blocks(
    workspace: Workspace, word_blocks: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Encode the stored output of ``build_word_blocks`` as packed ``tokens``, then delete the input table.

    The id type comes from ``get_token_id_type``. Each document is wrapped in start and end tokens.
    """
    id_type = get_token_id_type(get_vocabulary_size(vocabulary))

    def encode_block(block: Block, token_lookup: pa.Table) -> pa.Table:
        lengths = cell_to_numpy(block["lengths"])
        word_indices = get_word_indices(block)
        offsets = sizes_to_offsets(lengths + 2)
        ids = scatter_by_index(
            token_lookup, "token", np.full(len(get_word_hashes(block)), UNKNOWN)
        )
        tokens = np.full(offsets[-1], END, PACKED_TYPES[id_type])
        tokens[offsets[:-1]] = START
        tokens[concat_ranges(offsets[:-1] + 1, lengths)] = ids[word_indices]
        passthrough_columns = {
            name: pa.repeat(block[name], 1) for name in ("block", "docs")
        }
        return pa.table(
            passthrough_columns
            | {
                "lengths": to_single_row_array(lengths + 2),
                "tokens": [tokens.tobytes()],
            }
        )

    words_df = word_blocks.select("block", "words")
    lookup_df = lookup_block_keys(
        words_df,
        lambda block: [get_word_hashes(block)],
        vocabulary.drop("count"),
        ["word"],
    )
    encoded_df = workspace.store(
        cogroup_blocks(
            word_blocks,
            [lookup_df],
            encode_block,
            f"block long, {BLOCK_SCHEMA}, tokens binary",
        ),
        **PACKED_ROWS,
    )
    workspace.discard(word_blocks)
    return encoded_df


@dataclass(frozen=True)
class TokenCounts:
    """Run-length encoded token counts: each id in the run starting at ``first_ids[i]`` occurs ``counts[i]`` times.

    Word ids are ordered by frequency, so there is one run per distinct count. A corpus of N tokens has at most
    ``sqrt(2 * N)`` distinct counts, so this fits in task memory even when the vocabulary does not.
    """

    first_ids: Sequence[int]
    counts: Sequence[int]

    @classmethod
    def of(cls, vocabulary: DataFrame) -> Self:
        """Build the run-length encoded counts of a vocabulary from ``store_vocabulary``."""
        runs = vocabulary.groupBy(F.least("token", F.lit(FIRST_WORD)), "count").agg(
            F.min("token").alias("first")
        )
        return cls(*zip((UNKNOWN, 0), *sorted(runs.select("first", "count").collect())))

    @cached_property
    def _listed(self) -> np.ndarray:
        return np.repeat(
            self.counts,
            np.diff(
                np.minimum([*self.first_ids, _MAX_IN_MEMORY_IDS], _MAX_IN_MEMORY_IDS)
            ),
        )

    def __getitem__(self, ids: np.ndarray) -> np.ndarray:
        counts = self._listed.take(ids, mode="clip")
        rare_indices = np.flatnonzero(ids >= _MAX_IN_MEMORY_IDS)
        counts[rare_indices] = np.take(
            self.counts, np.searchsorted(self.first_ids, ids[rare_indices], "right") - 1
        )
        return counts
