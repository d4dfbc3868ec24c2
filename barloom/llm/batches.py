"""Helpers for processing text inside a task as bounded-size Arrow and NumPy arrays."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.llm.documents import flatten_struct, unique_column_name, text_or_empty

SLICE_BYTES = 2 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 << 20

# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
ROW_BYTES = 64

# Multipliers from the SplitMix64 finalizer.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class TextSegments(NamedTuple):
    """Dictionary-encoded words or lines. Segment ``i`` is ``distinct[ids[i]]`` and belongs to text ``owners[i]``."""

    distinct: pa.Array
    ids: np.ndarray
    owners: np.ndarray


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Reduce the size of Arrow batches sent to Python, unless the session already sets a limit.

    Text data fills the default 64 MB batch, and each task holds several off-heap copies of a batch.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes`` bytes. An oversized text gets its own slice."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous run, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from the previous value. The first entry is always true."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-NULL texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_text_segments(lists: pa.ListArray) -> TextSegments:
    """Flatten and dictionary-encode lists of strings, dropping strings that are empty or only ASCII whitespace."""
    encoded = lists.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    is_non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )[ids]
    return TextSegments(
        encoded.dictionary,
        ids[is_non_blank],
        pc.list_parent_indices(lists).to_numpy()[is_non_blank],
    )


def split_words(texts: pa.Array) -> TextSegments:
    """Split texts into words on ASCII whitespace."""
    return to_text_segments(pc.ascii_split_whitespace(texts))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = values * _HASH_MULTIPLIERS[0]
    values ^= values >> np.uint64(31)
    values *= _HASH_MULTIPLIERS[1]
    return values


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash for each row of the given integer columns."""
    hashes = np.full(len(columns[0]), _HASH_MULTIPLIERS[1])
    for column in columns:
        hashes = mix_hash64(hashes + column.astype(np.uint64, copy=False))
    return hashes


def add_text_metrics(
    docs: DataFrame,
    metrics_fn: Callable[[pa.Array], Mapping[str, Any]],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``metrics_fn`` over slices of complete, non-NULL texts.

    Only the text column is sent to Python, and there is no shuffle. Invalid UTF-8 is replaced with U+FFFD.
    """
    limit_arrow_batch_size(docs.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def measure_texts(texts: pa.Array) -> pa.Array:
        batches = (
            pa.record_batch(dict(metrics_fn(texts[chunk])), arrow_schema)
            for chunk in iter_slices(texts, max_bytes)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Mark the UDF nondeterministic so the optimizer does not duplicate it into every filter on its result.
    metrics_udf = F.arrow_udf(measure_texts, spark_schema).asNondeterministic()
    temp_column = unique_column_name(docs, "_measured")
    return flatten_struct(
        docs.withColumn(temp_column, metrics_udf(F.make_valid_utf8(text_or_empty()))),
        temp_column,
    )
