"""Block-wise counts and lookups for every word or n-gram in a corpus.

Documents are stored in blocks of hashed words, each built from half an input split of text. A block emits one
row per distinct key, Spark aggregates or joins those rows by key, and the results are regrouped by block.
A key has one row per block regardless of its frequency, so frequent words or passages cannot cause data skew.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barloom.llm.batches import iter_slices, split_words
from barloom.llm.documents import DOC_KEY_SCHEMA, doc_key_columns, text_or_empty
from barloom.llm.workspace import Workspace

Columns = Sequence[np.ndarray]
Block = Mapping[str, pa.Scalar]

DOCS_SCHEMA = f"doc_id long, {DOC_KEY_SCHEMA}"
BLOCK_SCHEMA = f"docs array<struct<{DOCS_SCHEMA}>>, lengths array<long>"

_ROWS_PER_BATCH = 1 << 16
_NUM_TOTALS_PARTS = 2


def to_single_row_array(values: np.ndarray | pa.Array) -> pa.ListArray:
    """Wrap ``values`` in a single-row list array."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def cell_to_numpy(cell: pa.ListScalar) -> np.ndarray:
    """Convert an array field of a block to a NumPy array."""
    return cell.values.to_numpy()


def _target_block_bytes(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() // 2


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches into batches of about ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def build_word_blocks(docs: DataFrame) -> DataFrame:
    """Tokenize documents into numbered blocks, splitting on ASCII whitespace and lowercasing A-Z.

    ``words`` holds a block's distinct word hashes, ``tokens`` each word's index into them and ``lengths``
    each document's word count. The first two are packed as binary because Parquet would process arrays element
    by element. The result must be materialized to keep block boundaries and IDs stable.
    """
    target_bytes = _target_block_bytes(docs.sparkSession)

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"], target_bytes // 8)
        )
        for batch in _coalesce_batches(chunks, target_bytes):
            words = split_words(pc.ascii_lower(batch["text"]))
            vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
            hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
            )
            hashes, hash_indices = np.unique(hashes, return_inverse=True)
            block = {
                "docs": to_single_row_array(
                    batch.drop_columns("text").to_struct_array()
                ),
                "lengths": to_single_row_array(
                    np.bincount(words.owners, minlength=len(batch))
                ),
                "tokens": [hash_indices.astype("<i4")[words.ids].tobytes()],
                "words": [hashes.astype("<u8", copy=False).tobytes()],
            }
            yield pa.record_batch(block)
        # Python workers are reused across tasks, and later steps allocate through NumPy, not Arrow.
        pa.default_memory_pool().release_unused()

    keyed_df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        *doc_key_columns(),
        text_or_empty().alias("text"),
    )
    blocks = keyed_df.mapInArrow(
        encode_blocks, f"{BLOCK_SCHEMA}, tokens binary, words binary"
    )
    return blocks.withColumn("block", F.monotonically_increasing_id())


def get_word_hashes(block: Block) -> np.ndarray:
    """Return the sorted, distinct word hashes of a block from ``build_word_blocks``."""
    return np.frombuffer(block["words"].as_py(), "<u8")


def get_word_indices(block: Block) -> np.ndarray:
    """Return the index into ``get_word_hashes(block)`` of each word in the block's documents."""
    return np.frombuffer(block["tokens"].as_py(), "<i4")


def per_document(block: Block, **columns: Sequence) -> pa.Table:
    """Build a table with one row per document in the block: the ``DOCS_SCHEMA`` fields plus ``columns``."""
    docs = pa.RecordBatch.from_struct_array(block["docs"].values)
    return pa.table(dict(zip(docs.column_names, docs.columns)) | columns)


def _emit_key_rows(
    blocks: DataFrame,
    emit_fn: Callable[[Block], Columns],
    column_names: Sequence[str],
    part_index: int | None = None,
) -> DataFrame:
    """Explode each ``block`` into the integer columns from ``emit_fn``, with the row index in ``place``.

    If ``part_index`` is set, the worker only emits rows whose first column modulo ``_NUM_TOTALS_PARTS`` equals it.
    """
    column_names = ["block", "place", *column_names]

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_struct_array():
                columns = [
                    column.astype(np.int64, copy=False) for column in emit_fn(block)
                ]
                indices = np.arange(len(columns[0]))
                if part_index is not None:
                    indices = indices[columns[0] % _NUM_TOTALS_PARTS == part_index]
                    columns = [column[indices] for column in columns]
                key_rows = pa.table(
                    [pa.repeat(block["block"], len(indices)), indices, *columns],
                    column_names,
                )
                yield from key_rows.to_batches(_ROWS_PER_BATCH)

    return blocks.drop("docs").mapInArrow(
        explode_blocks, ", ".join(f"{name} long" for name in column_names)
    )


def count_keys(
    blocks: DataFrame, count_fn: Callable[[Block], Columns], key_cols: Sequence[str]
) -> DataFrame:
    """Sum ``count`` per key across all blocks. ``count_fn`` returns a block's key columns, then their counts."""
    return (
        _emit_key_rows(blocks, count_fn, [*key_cols, "count"])
        .groupBy(*key_cols)
        .agg(F.sum("count").alias("count"))
    )


def compute_cross_block_totals(
    blocks: DataFrame, count_fn: Callable[[Block], Columns]
) -> list[DataFrame]:
    """Return ``block``, ``place`` and the corpus-wide ``total`` for the hashes and counts from ``count_fn``.

    Hashes that occur in only one block are omitted, since the block's count is already the total. The result is
    split into disjoint parts: materializing them sequentially needs disk space for only one shuffle at a time.
    """
    total = F.sum("count").over(Window.partitionBy("key"))
    part_dfs = (
        _emit_key_rows(blocks, count_fn, ["key", "count"], part_index)
        for part_index in range(_NUM_TOTALS_PARTS)
    )
    return [
        df.withColumn("total", total).where("total > count").drop("key", "count")
        for df in part_dfs
    ]


def lookup_block_keys(
    blocks: DataFrame,
    key_fn: Callable[[Block], Columns],
    table: DataFrame,
    join_keys: Sequence[str],
) -> DataFrame:
    """Inner join the keys from ``key_fn`` with ``table``, returning ``block``, ``place`` and its non-key columns."""
    # Force a sort-merge join: Spark estimates the size from the stored blocks and would broadcast millions of rows.
    return (
        _emit_key_rows(blocks, key_fn, join_keys)
        .hint("merge")
        .join(table, list(join_keys))
        .drop(*join_keys)
    )


def cogroup_blocks(
    blocks: DataFrame,
    result_dfs: Sequence[DataFrame],
    merge_fn: Callable[[Block, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each block with its rows in ``result_dfs`` and apply ``merge_fn``, even if no rows match."""

    def merge_block(block: pa.Table, rows: pa.Table) -> pa.Table:
        return merge_fn(block.to_struct_array()[0], rows)

    results_by_block = reduce(DataFrame.unionByName, result_dfs).groupBy("block")
    return (
        blocks.groupBy("block")
        .cogroup(results_by_block)
        .applyInArrow(merge_block, schema)
    )


def cogroup_blocks_in_parts(
    workspace: Workspace,
    blocks: DataFrame,
    result_dfs: Sequence[DataFrame],
    merge_fn: Callable[[Block, pa.Table], pa.Table],
    schema: str,
    n_parts: int,
) -> DataFrame:
    """Run ``cogroup_blocks`` on materialized inputs, storing one part at a time to limit shuffle disk usage."""
    predicates = (
        F.pmod(F.xxhash64("block"), n_parts) == part_index
        for part_index in range(n_parts)
    )
    part_dfs = (
        cogroup_blocks(
            blocks.where(predicate),
            [df.where(predicate) for df in result_dfs],
            merge_fn,
            schema,
        )
        for predicate in predicates
    )
    return reduce(DataFrame.union, map(workspace.store, part_dfs))


def scatter_by_index(
    rows: pa.Table, column_name: str, defaults: np.ndarray
) -> np.ndarray:
    """Return a copy of ``defaults`` with each row's ``column_name`` value written at its ``place`` index."""
    values = defaults.copy()
    values[rows["place"].to_numpy()] = rows[column_name].to_numpy()
    return values
