"""Bin-pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

At most two pieces longer than a third of the capacity fit in a sequence, so these are paired first: the longest
piece is matched with the longest one that still fits. The smaller pieces are then placed by best-fit decreasing.
Pieces of equal length are interchangeable, so both steps are planned on a histogram of lengths, which has at
most ``capacity`` entries. Each piece looks up its placement by its global rank, computed with a range sort.
The packing is therefore global and does not depend on how the corpus is partitioned.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from barloom.functions.columns import to_named_columns
from barloom.llm.batches import (
    limit_arrow_batch_size,
    sizes_to_offsets,
    iter_slices,
    concat_ranges,
)
from barloom.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    doc_key_columns,
    flatten_struct,
    unique_column_name,
    text_or_empty,
)
from barloom.llm.prefix_sums import with_prefix_sums
from barloom.llm.token_ids import ID_TYPE, Encoder
from barloom.llm.workspace import Workspace, store
from barloom.schemas import build_schema
from barloom.session import checkpointed, create_local_df

DEFAULT_CAPACITY = 2048

_PIECES_SCHEMA = (
    f"doc_id long, {DOC_KEY_SCHEMA}, piece int, start long, length long, ids binary"
)


def encode_and_chunk(
    docs: DataFrame, encoder: Encoder, capacity: int = DEFAULT_CAPACITY, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the result into pieces of at most ``capacity`` tokens.

    Each output row has ``doc_id``, the ``DOC_KEY`` columns, the ``piece`` index, its ``start`` in the document,
    its ``length`` and its ``ids`` packed as ``ID_TYPE``. Only a document's first piece can be shorter than
    ``capacity``. A NULL or empty text yields only ``end_id``, invalid UTF-8 is replaced with U+FFFD, and
    duplicate rows are chunked separately. Other columns are ignored.
    Texts can be as long as Spark allows; prose needs about 20 times its size in memory outside the JVM.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    limit_arrow_batch_size(docs.sparkSession)
    get_worker_encoder = encoder.on_workers(docs.sparkSession)

    def chunk_texts(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = get_worker_encoder().encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        stops = (
            doc_lengths[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
        )
        lengths = np.minimum(stops, capacity)
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(lengths) * ID_TYPE.itemsize),
            pa.py_buffer(ids),
        ]
        packed_ids = pa.Array.from_buffers(
            pa.large_binary(), len(lengths), buffers
        ).cast(pa.binary())
        key_columns = {
            name: batch[name].take(doc_indices) for name in ("doc_id", *DOC_KEY)
        }
        piece_columns = {
            "piece": piece_indices.astype(np.int32),
            "start": stops - lengths,
            "length": lengths,
            "ids": packed_ids,
        }
        return pa.record_batch(key_columns | piece_columns)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            chunk_texts(batch[row_slice])
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        )

    text = F.make_valid_utf8(text_or_empty()).alias("text")
    return docs.select(
        F.col("doc_id").cast("long"), *doc_key_columns(), text
    ).mapInArrow(chunk_batches, _PIECES_SCHEMA)


class Placement(NamedTuple):
    """Assigns consecutively ranked pieces of one length to consecutive sequences, ``per_sequence`` to each."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity (``gap``)."""

    gap: int
    first: int
    size: int


class _Packer:
    """Bin-packing state: the unplaced piece count per length, and the sequence runs sorted by gap."""

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.waiting = dict(sorted(counts.items()))
        self.last_ranks = dict(zip(self.waiting, accumulate(self.waiting.values())))
        self.runs: list[_SequenceRun] = []
        self.n_sequences = 0
        self.placements: list[Placement] = []

    def _open(self, size: int) -> _SequenceRun:
        self.n_sequences += size
        return _SequenceRun(self.capacity, self.n_sequences - size, size)

    def _put(
        self, length: int, run: _SequenceRun, per_sequence: int = 1
    ) -> _SequenceRun:
        first_rank = self.last_ranks[length] - self.waiting[length]
        n_pieces = per_sequence * run.size
        self.placements.append(
            Placement(
                length,
                first_rank,
                n_pieces,
                run.first,
                per_sequence,
                self.capacity - run.gap,
            )
        )
        self.waiting[length] -= n_pieces
        return run._replace(gap=run.gap - per_sequence * length)

    def match(self, lengths: list[int]) -> None:
        """Place pieces in new sequences, in pairs where possible. ``lengths`` must ascend, and no three may fit."""
        while lengths:
            longest = lengths[-1]
            has_multiple = self.waiting[longest] > 1
            n_fitting = bisect_right(
                lengths, self.capacity - longest, hi=len(lengths) - (not has_multiple)
            )
            pair = [longest, *lengths[max(0, n_fitting - 1) : n_fitting]]
            run = self._open(
                min(self.waiting[length] // pair.count(length) for length in pair)
            )
            for length in pair:
                run = self._put(length, run)
                if not self.waiting[length]:
                    del lengths[bisect_left(lengths, length)]
            insort(self.runs, run)

    def fit(self, length: int) -> None:
        """Place all pieces of ``length`` by best fit. A gap remains the best fit until it becomes too small."""
        while remaining := self.waiting[length]:
            run_index = bisect_left(self.runs, (length,))
            is_found = run_index < len(self.runs)
            run = (
                self.runs.pop(run_index)
                if is_found
                else self._open(-(-remaining // (self.capacity // length)))
            )
            per_sequence = min(run.gap // length, remaining)
            n_filled = min(run.size, remaining // per_sequence)
            insort(
                self.runs, self._put(length, run._replace(size=n_filled), per_sequence)
            )
            if n_filled < run.size:
                insort(
                    self.runs,
                    _SequenceRun(run.gap, run.first + n_filled, run.size - n_filled),
                )


def plan_placements(
    counts: Mapping[int, int], capacity: int = DEFAULT_CAPACITY
) -> list[Placement]:
    """Plan the placements from the piece count per length. Pieces are ranked by ascending length.

    Each length adds only a few runs, and a run's gap at least halves each time it is filled, so the plan
    has O(capacity * log(capacity)) entries regardless of the counts.
    """
    if not all(length and 0 < length <= capacity for length in counts):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    packer = _Packer(counts, capacity)
    packer.match([length for length in packer.waiting if 3 * length > capacity])
    for length in reversed(packer.waiting):
        packer.fit(length)
    return packer.placements


def _assign_placements(
    workspace: Workspace, pieces: DataFrame, capacity: int, seed: int
) -> DataFrame:
    row_id_col, position_col = (
        unique_column_name(pieces, name) for name in ("_row", "_place")
    )
    stored = workspace.store(
        pieces.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    lengths = stored.select(
        F.col(row_id_col).alias("row"),
        "length",
        F.xxhash64(F.lit(seed), *DOC_KEY, "piece").alias("draw"),
    )
    # Valid input has at most ``capacity`` distinct lengths, so collecting one more is enough to fail validation.
    plan = plan_placements(
        dict(lengths.groupBy("length").count().take(capacity + 1)), capacity
    )
    placements = create_local_df(
        pieces.sparkSession,
        plan,
        build_schema(**dict.fromkeys(Placement._fields, LongType())),
    )
    ranked = with_prefix_sums(
        workspace, lengths, ["length", "draw", "row"], {"rank": "1"}
    )
    candidates = ranked.join(F.broadcast(placements), "length").selectExpr(
        "*", "rank - first_rank AS nth"
    )
    sequence_expr = "first_sequence + nth div per_sequence"
    offset_expr = "first_offset + nth % per_sequence * length"
    positions = candidates.where("nth BETWEEN 0 AND n_pieces - 1").selectExpr(
        f"row AS {row_id_col}",
        f"named_struct('sequence_id', {sequence_expr}, 'offset', {offset_expr}) AS {position_col}",
    )
    return flatten_struct(
        stored.join(positions, row_id_col).drop(row_id_col), position_col
    )


def pack_sequences(
    pieces: DataFrame, capacity: int = DEFAULT_CAPACITY, seed: int = 0
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence. Both start at 0 and leave no gaps.

    ``pieces`` is the output of ``encode_and_chunk``; the ``ids`` column is optional. The seed breaks ties between
    pieces of equal length, so the result does not depend on row order or partitioning. Duplicate rows are placed
    separately. Other columns pass through unless they share an output column's name. Empty input gives empty output.
    """
    with Workspace(pieces.sparkSession, "packing") as workspace:
        return checkpointed(_assign_placements(workspace, pieces, capacity, seed))


def write_sequences(
    pieces: DataFrame, path: str, capacity: int = DEFAULT_CAPACITY, seed: int = 0
) -> DataFrame:
    """Pack as in ``pack_sequences``, write the unpadded sequences to the new directory ``path`` and read them back.

    Each row has ``sequence_id``, ``n_tokens``, the token ``ids`` and their source ``parts``, which training
    can use to mask attention across documents. Sequences are numbered roughly in order of their longest
    piece, so shuffle them before training.
    """
    with Workspace(pieces.sparkSession, "packing") as workspace:
        sorted_pieces_expr = "sort_array(collect_list(struct(struct(offset, length, doc_id, piece, start) AS part, ids)))"
        grouped = _assign_placements(workspace, pieces, capacity, seed).groupBy(
            "sequence_id"
        )
        sequences = grouped.agg(
            *to_named_columns(n_tokens="sum(length)", held=sorted_pieces_expr)
        ).selectExpr(
            "sequence_id",
            "n_tokens",
            "aggregate(held.ids, X'', (a, b) -> concat(a, b)) AS ids",
            "held.part AS parts",
        )
        return store(sequences, path)
