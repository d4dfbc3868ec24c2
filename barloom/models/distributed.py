"""Run NumPy aggregation and scoring over samples on the executors.

Each task folds its samples into a summary of bounded size, and the summaries are merged by tree reduction.
Network traffic during a fit therefore depends on the model size, not on the number of samples.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.tensors import FLATTENED_TENSOR
from barloom.operators.ranking import rank_rows
from barloom.session import checkpointed

# A summary consists of plain Python and NumPy values. A fold's initial accumulator is None.
FoldFn = Callable[[Any, np.ndarray], Any]
MergeFn = Callable[[Any, Any], Any]
SplitFn = Callable[[Any], Iterable[Any]]
GroupFn = Callable[[int, Iterator[np.ndarray]], Any]

_FAN_IN = 16
_PIECE_ROWS = 2048
# Folding and scoring copy each chunk several times, so limit a chunk to 2 MB of doubles.
_PIECE_CELLS = 1 << 18
_TASKS_PER_CORE = 2
_SORTED_PER_TASK = 16_384
_SUMMARIES = "key int, summary binary"
PARTS = "key int, part int, summary binary"
_CELLS_AND_LABEL = f"concat({FLATTENED_TENSOR}, array(y)) AS cells"


def _iter_matrices(arrays: pa.ListArray) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield chunks of equal-length arrays as (row slice, float matrix), with NaN for NULL or infinite values."""
    width = len(arrays[0]) if len(arrays) else 0
    chunk_size = max(1, min(_PIECE_ROWS, _PIECE_CELLS // max(width, 1)))
    for start in range(0, len(arrays), chunk_size):
        row_slice = slice(start, start + chunk_size)
        values = (
            arrays[row_slice].flatten().to_numpy(zero_copy_only=False).astype(float)
        )
        values[np.isinf(values)] = np.nan
        yield row_slice, values.reshape(len(arrays[row_slice]), -1)


def _serialize_summary(key: int, summary: Any) -> pa.Table:
    return pa.table(
        {"key": pa.array([key], pa.int32()), "summary": [pickle.dumps(summary)]}
    )


def serialize_part(key: int, part_index: int, summary: Any) -> pa.Table:
    """Serialize one part of a summary as a single-row table with the ``PARTS`` schema."""
    return _serialize_summary(key, summary).add_column(
        1, "part", pa.array([part_index], pa.int32())
    )


def get_max_tasks(samples: DataFrame) -> int:
    """Return the maximum number of tasks for one pass over ``samples``, even before executors are allocated."""
    spark = samples.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        shuffle_partitions, _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )


def _tree_merge(
    summaries: DataFrame, merge: MergeFn, count: int, max_per_key: int
) -> DataFrame:
    """Tree-reduce up to ``count`` summaries per key until at most ``max_per_key`` remain."""

    def merge_group(group_key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        partials = (pickle.loads(summary.as_buffer()) for summary in table["summary"])
        return _serialize_summary(group_key[0].as_py(), reduce(merge, partials))

    while count > max_per_key:
        count = -(-count // _FAN_IN)
        bucketed_df = summaries.selectExpr(
            "*", f"pmod(xxhash64(summary), {count}) AS branch"
        )
        summaries = bucketed_df.groupBy("key", "branch").applyInArrow(
            merge_group, _SUMMARIES
        )
    return summaries


def _collect_summaries(
    summaries: DataFrame, merge: MergeFn, count: int
) -> dict[int, Any]:
    totals: dict[int, Any] = {}
    for key_value, summary in _tree_merge(summaries, merge, count, _FAN_IN).collect():
        summary = pickle.loads(summary)
        totals[key_value] = (
            merge(totals[key_value], summary) if key_value in totals else summary
        )
    return totals


def _iter_keyed_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (key, matrix) pairs, splitting each chunk of rows by key."""
    for batch in batches:
        keys = batch["key"].to_numpy()
        for row_slice, matrix in _iter_matrices(batch["cells"]):
            for key_value in np.unique(keys[row_slice]).tolist():
                yield key_value, matrix[keys[row_slice] == key_value]


def _summarize_per_key(df: DataFrame, run: GroupFn) -> DataFrame:
    """Compute one summary per key and partition, one at a time. Partitions of ``df`` must be sorted by key."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key_value, matrices in groupby(
            _iter_keyed_matrices(batches), itemgetter(0)
        ):
            yield from _serialize_summary(
                key_value, run(key_value, map(itemgetter(1), matrices))
            ).to_batches()

    return df.select("key", "cells").mapInArrow(summarize_partition, _SUMMARIES)


def summarise(
    samples: DataFrame,
    fold: FoldFn,
    merge: MergeFn,
    cut: SplitFn,
    key: str,
    sizes: Mapping[int, int],
) -> DataFrame:
    """Compute a large summary for each value of the integer ``key``, and split it into ``PARTS`` rows with ``cut``.

    Each key is salted across a number of partitions proportional to its entry in ``sizes``, and a task holds
    only one summary in memory at a time.
    """

    def merge_and_split(group_key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        merged = reduce(
            merge, (pickle.loads(summary.as_buffer()) for summary in table["summary"])
        )
        return pa.concat_tables(
            serialize_part(group_key[0].as_py(), *indexed_part)
            for indexed_part in enumerate(cut(merged))
        )

    n_samples = sum(sizes.values())
    n_partitions = max(get_max_tasks(samples), n_samples // _SORTED_PER_TASK)
    salt_counts = {
        key_value: -(-n_partitions * size // n_samples)
        for key_value, size in sizes.items()
    }
    salt = F.expr(
        f"pmod(xxhash64(cells), map({', '.join(f'{k}, {n}' for k, n in salt_counts.items())})[key])"
    )
    salted_df = samples.selectExpr(f"int({key}) AS key", _CELLS_AND_LABEL).repartition(
        n_partitions, "key", salt
    )
    summaries = _summarize_per_key(
        salted_df.sortWithinPartitions("key"),
        lambda _, matrices: reduce(fold, matrices, None),
    )
    return (
        _tree_merge(summaries, merge, max(salt_counts.values()), _FAN_IN)
        .groupBy("key")
        .applyInArrow(merge_and_split, PARTS)
    )


def aggregate_by_key(
    samples: DataFrame, fold: FoldFn, merge: MergeFn, key: str
) -> dict[int, Any]:
    """Return one summary for each value of the integer ``key``, without shuffling the samples.

    ``fold`` receives matrices with one row per sample: its flattened features, then its label. A task holds
    the summaries of all keys in memory, so they must be few or small.
    """

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries: dict[int, Any] = {}
        for key_value, matrix in _iter_keyed_matrices(batches):
            summaries[key_value] = fold(summaries.get(key_value), matrix)
        for key_value, summary in summaries.items():
            yield from _serialize_summary(key_value, summary).to_batches()

    n_partitions = get_max_tasks(samples)
    keyed_df = samples.selectExpr(f"int({key}) AS key", _CELLS_AND_LABEL)
    return _collect_summaries(
        keyed_df.coalesce(n_partitions).mapInArrow(fold_partition, _SUMMARIES),
        merge,
        n_partitions,
    )


class Shards:
    """Samples checkpointed in ``count`` partitions by their integer ``key``, each sorted by ``draw``."""

    def __init__(self, dealt: DataFrame, count: int) -> None:
        self._rows = checkpointed(
            dealt.repartitionById(count, "key").sortWithinPartitions(
                "key", "draw", "cells"
            )
        )
        self.count = count

    def aggregate(self, run: GroupFn, merge: MergeFn) -> Any:
        """Call ``run`` with each shard's index and its matrices in order, and merge the results."""
        return _collect_summaries(
            _summarize_per_key(self._rows, run).withColumn("key", F.lit(0)),
            merge,
            self.count,
        )[0]


def _split_into_shards(
    hashed_df: DataFrame, starts: np.ndarray, stop: int | None
) -> Shards:
    """Range-partition the samples with ``draw`` in ``[starts[0], stop)`` into one shard per start."""

    def get_shard_ids(hashes: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(starts, hashes, "right") - 1, pa.int32())

    in_range_df = hashed_df.where(
        f"draw >= {starts[0]}L" + ("" if stop is None else f" AND draw < {stop}L")
    )
    return Shards(
        in_range_df.withColumn("key", F.arrow_udf(get_shard_ids, "int")("draw")),
        len(starts),
    )


def shard_training_rounds(
    samples: DataFrame, batch_size: int, shards: int, rounds: int, seed: int
) -> list[Shards]:
    """Shuffle non-empty ``samples`` into full batches and distribute them evenly across each round's ``shards``.

    Empty shards and rounds are omitted. Each round is checkpointed separately, so training on it scans no other
    round. Only the seeded hashes (``draw``) are ranked, and one boundary per shard and round is collected to
    the driver. The assignment is deterministic for a given seed.
    """
    hashed_df = samples.selectExpr(
        f"xxhash64(ticker, frame_id, {seed}) AS draw", _CELLS_AND_LABEL
    )
    ranked = rank_rows(hashed_df.select("draw"), ["draw"])
    n_batches = -(-ranked.count // batch_size)
    total_shards = min(n_batches, shards * rounds)
    start_positions = ", ".join(
        str(n_batches * shard // total_shards * batch_size)
        for shard in range(total_shards)
    )
    starts = np.unique(
        [
            row.draw
            for row in ranked.rows.where(f"position IN ({start_positions})").collect()
        ]
    )
    starts_by_round = np.array_split(starts, -(-len(starts) // shards))
    stops = [*(next_starts[0] for next_starts in starts_by_round[1:]), None]
    return [
        _split_into_shards(hashed_df, round_starts, stop)
        for round_starts, stop in zip(starts_by_round, stops)
    ]


def aggregate(samples: DataFrame, fold: FoldFn, merge: MergeFn) -> Any:
    """Return a single summary of all samples, or None if there are none."""
    return aggregate_by_key(samples, fold, merge, "0").get(0)


def score_samples(
    score: Callable[..., np.ndarray],
    features_expr: str = FLATTENED_TENSOR,
    *extra_exprs: str,
) -> Column:
    """Apply ``score`` to feature matrices and any extra columns. NaN scores and NULL feature arrays yield NULL."""

    def score_batch(arrays: pa.Array, *columns: pa.Array) -> pa.Array:
        scores = np.full(len(arrays), np.nan)
        valid_indices = np.flatnonzero(arrays.is_valid())
        extra_columns = [
            column.to_numpy(zero_copy_only=False)[valid_indices] for column in columns
        ]
        for row_slice, matrix in _iter_matrices(arrays.drop_null()):
            scores[valid_indices[row_slice]] = score(
                matrix, *(column[row_slice] for column in extra_columns)
            )
        return pa.array(scores, from_pandas=True)

    return F.arrow_udf(score_batch, "double")(
        F.expr(features_expr), *map(F.expr, extra_exprs)
    )
