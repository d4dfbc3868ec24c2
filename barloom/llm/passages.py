"""Exact substring deduplication: keep each passage's first occurrence, using merged Burrows-Wheeler transforms.

A window is a fixed-length string of UTF-8 bytes within one text. It is a repeat if the same bytes also
start earlier in the corpus. Suffixes are partitioned so that each merge runs in a single task:

1. A window's anchor (its minimizer) is the fixed-length substring with the smallest hash. Equal windows have
   equal anchors, so a window whose anchor occurs only once is unique and can be skipped.
2. The remaining windows are extracted as pieces with one anchor each, and anchors are hashed into buckets.
3. A BWT is built for each shard of a bucket. A bucket's BWTs are merged by interleave refinement, whose
   common prefixes give the intervals of equal windows. The earliest window in each interval is kept.
4. Every other extracted window is a repeat.

Hashes are only used for partitioning. Window equality is always decided by comparing bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.columns import to_named_columns
from barloom.llm import bwt
from barloom.llm.batches import changes, mix_hash64, get_bytes_and_offsets
from barloom.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_on_doc_key,
    doc_key_columns,
    unique_column_name,
    text_or_empty,
    apply_to_utf8_bytes,
)
from barloom.llm.workspace import Workspace
from barloom.session import checkpointed

_CHUNK_WINDOWS = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
_CONTINUATION_BYTES = b"\x80", b"\xbf"

# A run covers ``windows`` consecutive windows of a document, beginning at byte offset ``start``.
_RUNS_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, windows int"
_ANCHORED_RUNS_SCHEMA = f"{_RUNS_SCHEMA}, anchor long, occurrences int"
_BWT_SCHEMA = f"bucket int, symbols binary, whole_rows array<long>, ends array<struct<{DOC_KEY_SCHEMA}, stop int>>"
_SPAN_TYPE = pa.struct({"start": pa.int32(), "stop": pa.int32()})


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings for finding repeated windows of ``window_bytes``. The other fields only affect performance.

    Shorter anchors produce fewer rows, but more windows share an anchor by chance. A bucket holds about
    ``bucket_bytes`` of pieces, and merging it takes about 60 times as much memory.
    """

    window_bytes: int = 100
    anchor_bytes: int = 32
    bucket_bytes: int = 1 << 19
    shards_per_bucket: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.anchor_bytes <= self.window_bytes <= _CHUNK_WINDOWS:
            raise ValueError(
                f"an anchor must fit in a window, and a window in {_CHUNK_WINDOWS} bytes"
            )


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from ``width`` to ``target_width`` by doubling."""
    while width < target_width:
        yield min(width, target_width - width)
        width *= 2


def _compute_anchors(
    chunk: np.ndarray, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every substring of ``anchor_bytes``, and the position of each window's minimum hash."""
    width = 8 if anchor_bytes >= 8 else 1
    hashes = np.ndarray(len(chunk) - width + 1, f"<u{width}", chunk, strides=1).astype(
        np.uint64
    )
    for step in _doubling_steps(width, anchor_bytes):
        hashes = mix_hash64(hashes[:-step] + np.uint64(step)) + hashes[step:]
    hashes = mix_hash64(hashes)
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, window_bytes - anchor_bytes + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    return hashes.view(np.int64), (minimizers & _POSITION_MASK).view(np.int64)


def _split_into_anchored_runs(
    df: DataFrame, window_bytes: int, anchor_bytes: int, with_pieces: bool = False
) -> DataFrame:
    """Split each ``piece``, located at offset ``start`` in its document, into runs of windows that share an anchor."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = get_bytes_and_offsets(batch["piece"])
            boundaries = np.sort(np.concatenate([offsets, offsets - window_bytes + 1]))
            chunk_runs = []
            for chunk_start in range(0, len(data) - window_bytes + 1, _CHUNK_WINDOWS):
                hashes, anchor_positions = _compute_anchors(
                    data[chunk_start : chunk_start + _CHUNK_WINDOWS + window_bytes - 1],
                    window_bytes,
                    anchor_bytes,
                )
                is_start = changes(anchor_positions)
                is_start[
                    boundaries[
                        slice(
                            *np.searchsorted(
                                boundaries, [chunk_start, chunk_start + len(is_start)]
                            )
                        )
                    ]
                    - chunk_start
                ] = True
                starts = np.flatnonzero(is_start)
                chunk_runs.append(
                    [
                        chunk_start + starts,
                        np.diff(starts, append=len(is_start)),
                        hashes[anchor_positions[starts]],
                    ]
                )
            runs = np.concatenate(chunk_runs or [np.zeros((3, 0), np.int64)], axis=1)
            row_indices = np.searchsorted(offsets, runs[0], "right") - 1
            in_bounds = runs[0] + window_bytes <= offsets[row_indices + 1]
            row_indices, (starts, window_counts, anchors) = (
                row_indices[in_bounds],
                runs[:, in_bounds],
            )
            # In periodic text the same anchor recurs every few bytes. Merge these runs, up to one window length.
            group_starts = np.flatnonzero(
                changes(anchors)
                | changes(row_indices)
                | changes((starts - offsets[row_indices]) // window_bytes)
            )
            window_counts, occurrences = np.add.reduceat(
                window_counts, group_starts
            ), np.diff(group_starts, append=len(row_indices))
            row_indices, starts = row_indices[group_starts], starts[group_starts]
            columns = {name: batch[name].take(row_indices) for name in DOC_KEY} | {
                "start": (
                    starts
                    - offsets[row_indices]
                    + batch["start"].to_numpy()[row_indices]
                ).astype(np.int32),
                "windows": window_counts.astype(np.int32),
                "anchor": anchors[group_starts],
                "occurrences": occurrences.astype(np.int32),
            }
            if with_pieces:
                pieces = [
                    data[start : start + count + window_bytes - 1].tobytes()
                    for start, count in zip(starts, window_counts)
                ]
                columns["piece"] = pa.array(pieces, pa.binary())
            yield pa.record_batch(columns)

    return df.mapInArrow(
        split_batches, _ANCHORED_RUNS_SCHEMA + ", piece binary" * with_pieces
    )


def _find_candidate_runs(
    workspace: Workspace, texts: DataFrame, config: RepeatSearchConfig
) -> DataFrame:
    """Return, per document, the ``runs`` whose anchor occurs more than once in the corpus."""
    runs = _split_into_anchored_runs(texts, config.window_bytes, config.anchor_bytes)
    repeated_anchors = workspace.store(
        runs.groupBy("anchor")
        .agg(*to_named_columns(total="sum(occurrences)"))
        .where("total > 1")
        .drop("total")
    )
    candidates = runs.join(repeated_anchors, "anchor", "left_semi")
    return candidates.groupBy(*DOC_KEY).agg(
        *to_named_columns(
            runs="sort_array(collect_set(struct(start, windows, anchor)))"
        )
    )


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Keep the earliest occurrence of each piece, so that a frequently repeated passage adds no extra load."""
    earliest = pieces.groupBy("anchor", "piece").agg(
        *to_named_columns(origin="min(struct(doc_order, text_hash, start))")
    )
    return earliest.select("anchor", "piece", "origin.*")


def _split_skewed_anchors(
    workspace: Workspace, pieces: DataFrame, config: RepeatSearchConfig
) -> DataFrame:
    """Re-split pieces so that no anchor holds more than ``bucket_bytes``, preserving the set of windows.

    A common phrase that appears in many different contexts skews its anchor. Its pieces are split again using
    longer anchors, and finally using whole windows, which leaves one distinct piece per anchor.
    """
    window_bytes = config.window_bytes
    balanced_dfs = []
    for anchor_bytes in (
        window_bytes - (window_bytes - config.anchor_bytes) // 4,
        window_bytes,
    ):
        anchor_sizes = pieces.groupBy("anchor").agg(
            *to_named_columns(load="sum(length(piece))")
        )
        skewed_anchors = workspace.store(
            anchor_sizes.where(F.col("load") > config.bucket_bytes)
        )
        if skewed_anchors.isEmpty():
            break
        balanced_dfs.append(pieces.join(skewed_anchors, "anchor", "left_anti"))
        split_pieces = _split_into_anchored_runs(
            pieces.join(skewed_anchors, "anchor", "left_semi"),
            window_bytes,
            anchor_bytes,
            with_pieces=True,
        )
        pieces = workspace.store(_deduplicate_pieces(split_pieces))
    for balanced_df in balanced_dfs:
        pieces = pieces.unionByName(balanced_df)
    return pieces


def _build_shard_bwt(pieces: pa.Table) -> pa.Table:
    data, offsets = get_bytes_and_offsets(pieces["piece"].combine_chunks())
    symbols, whole_rows = bwt.transform(data, offsets)
    stops = (pieces["start"].to_numpy() + np.diff(offsets)).astype(np.int32)
    ends = (
        pieces.select(DOC_KEY)
        .append_column("stop", pa.array(stops))
        .to_struct_array()
        .combine_chunks()
    )
    return pa.table(
        {
            "bucket": pieces["bucket"][:1],
            "symbols": [symbols.tobytes()],
            "whole_rows": [whole_rows],
            "ends": pa.ListArray.from_arrays([0, len(ends)], ends),
        }
    )


def _find_first_occurrence_runs(
    pieces: DataFrame, config: RepeatSearchConfig
) -> DataFrame:
    """Return the runs of windows in ``pieces`` that are first occurrences."""
    window_bytes = config.window_bytes

    def merge_bucket(shards: pa.Table) -> pa.Table:
        transforms = [
            bwt.BurrowsWheelerTransform(
                np.frombuffer(symbols.as_buffer(), np.uint8),
                whole_rows.values.to_numpy(),
            )
            for symbols, whole_rows in zip(shards["symbols"], shards["whole_rows"])
        ]
        merged = bwt.BwtMerge(transforms, window_bytes)
        *key_columns, stops = (
            field.to_numpy()
            for field in shards["ends"].combine_chunks().flatten().flatten()
        )
        doc_keys, doc_ranks = np.unique(
            np.stack(key_columns, axis=1), axis=0, return_inverse=True
        )
        end_positions = doc_ranks << 32 | stops
        sentinel = np.iinfo(np.int64).max
        earliest = np.full(len(merged.interval), sentinel)
        for length, piece_indices, bwt_rows in merged.suffixes():
            if length >= window_bytes:
                np.minimum.at(
                    earliest,
                    merged.interval[bwt_rows],
                    end_positions[piece_indices] - length,
                )
        positions = np.sort(earliest[earliest != sentinel])
        run_starts = np.flatnonzero(changes(positions - np.arange(len(positions))))
        starts = positions[run_starts].astype(np.int32)
        window_counts = np.diff(run_starts, append=len(positions)).astype(np.int32)
        return pa.table(
            [*doc_keys[positions[run_starts] >> 32].T, starts, window_counts],
            [*DOC_KEY, "start", "windows"],
        )

    n_buckets = (
        pieces.selectExpr("sum(length(piece))").first()[0] or 0
    ) // config.bucket_bytes + 1
    bucketed = pieces.selectExpr(
        f"int(pmod(anchor, {n_buckets})) AS bucket",
        f"int(pmod(xxhash64(piece), {config.shards_per_bucket})) AS shard",
        "piece",
        *DOC_KEY,
        "start",
    )
    transforms = bucketed.groupBy("bucket", "shard").applyInArrow(
        _build_shard_bwt, _BWT_SCHEMA
    )
    return transforms.groupBy("bucket").applyInArrow(merge_bucket, _RUNS_SCHEMA)


def _compute_duplicate_spans(
    candidates: DataFrame, first_occurrences: DataFrame, window_bytes: int
) -> DataFrame:
    """Return, per document, the maximal byte spans covered by candidate windows that are not first occurrences."""

    def get_sorted_bounds(runs: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
        starts = runs.values.field("start").to_numpy()
        return np.sort(starts), np.sort(
            starts + runs.values.field("windows").to_numpy()
        )

    def compute_doc_spans(
        candidate_runs: pa.ListScalar, first_runs: pa.ListScalar
    ) -> list[tuple[int, int]]:
        edges = [*get_sorted_bounds(candidate_runs), *get_sorted_bounds(first_runs)]
        points = np.unique(np.concatenate(edges))
        edge_counts = [np.searchsorted(edge, points, "right") for edge in edges]
        repeat_indices = np.flatnonzero(
            (edge_counts[0] > edge_counts[1]) & (edge_counts[2] == edge_counts[3])
        )
        starts = points[repeat_indices]
        stops = points[repeat_indices + 1] + window_bytes - 1
        is_span_start = np.concatenate([[True], starts[1:] > stops[:-1]])[: len(starts)]
        return list(
            zip(
                starts[is_span_start].tolist(),
                stops[np.roll(is_span_start, -1)].tolist(),
            )
        )

    def compute_batch_spans(candidate_runs: pa.Array, first_runs: pa.Array) -> pa.Array:
        return pa.array(
            list(map(compute_doc_spans, candidate_runs, first_runs)),
            pa.list_(_SPAN_TYPE),
        )

    first_runs_df = first_occurrences.groupBy(*DOC_KEY).agg(
        *to_named_columns(cleared="collect_list(struct(start, windows))")
    )
    candidate_runs_df = candidates.selectExpr(
        *DOC_KEY, "arrays_zip(runs.start, runs.windows) AS runs"
    )
    spans_udf = F.arrow_udf(compute_batch_spans, "array<struct<start: int, stop: int>>")
    return candidate_runs_df.join(first_runs_df, DOC_KEY, "left").select(
        *DOC_KEY, spans_udf("runs", F.coalesce("cleared", F.array())).alias("spans")
    )


def find_repeated_spans(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return the ``DOC_KEY`` and ``spans`` of each document that contains a repeat. See ``mark_repeats``."""
    texts = docs.select(
        *doc_key_columns(),
        F.lit(0).alias("start"),
        text_or_empty().cast("binary").alias("piece"),
    )
    with Workspace(docs.sparkSession, "passages") as workspace:
        candidates = workspace.store(_find_candidate_runs(workspace, texts, config))
        runs = (
            texts.drop("start")
            .join(candidates, DOC_KEY)
            .select(*DOC_KEY, "piece", F.inline("runs"))
        )
        pieces = runs.withColumn(
            "piece",
            F.expr(f"substring(piece, start + 1, windows + {config.window_bytes - 1})"),
        )
        first_occurrences = workspace.store(
            _find_first_occurrence_runs(
                _split_skewed_anchors(
                    workspace, workspace.store(_deduplicate_pieces(pieces)), config
                ),
                config,
            )
        )
        spans = workspace.store(
            _compute_duplicate_spans(candidates, first_occurrences, config.window_bytes)
        )
        return checkpointed(spans.where("size(spans) > 0"))


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes of ``data`` outside ``spans``, cast to string even if they are not valid UTF-8."""
    starts = F.array_prepend(spans["stop"], 0)
    stops = F.array_append(spans["start"], F.length(data))
    segments = F.zip_with(
        starts,
        stops,
        lambda start, stop: F.substring(data, start + 1, stop - start).cast("string"),
    )
    return F.array_join(segments, "")


def _align_spans_to_utf8(data: Column, spans: Column) -> Column:
    """Shrink each span so that it starts and stops on UTF-8 character boundaries."""

    def find_char_boundary(offset: Column, direction: int) -> Column:
        positions = (offset + direction * step for step in range(4))
        char_starts = (
            F.when(~F.substring(data, pos + 1, 1).between(*_CONTINUATION_BYTES), pos)
            for pos in positions
        )
        return F.coalesce(*char_starts, offset)

    def align_span(span: Column) -> Column:
        start = find_char_boundary(span["start"], 1)
        return F.struct(
            start.alias("start"),
            F.greatest(start, find_char_boundary(span["stop"], -1)).alias("stop"),
        )

    return F.transform(spans, align_span)


def mark_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Add ``spans``, the maximal byte ranges covered by repeats, and ``kept``, the remaining bytes.

    Each span has zero-based ``start`` and ``stop`` byte offsets. Occurrences are ordered by document, then by
    offset. They may overlap, and are detected in the original input rather than in the text left after removal.
    A NULL text is treated as empty, and a text shorter than a window is kept whole. Duplicate rows count as one
    document, so they are not repeats of each other. Other columns pass through unless they share an output
    column's name.
    """
    marked = join_on_doc_key(docs, find_repeated_spans(docs, config)).withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    remaining_text = apply_to_utf8_bytes(
        text_or_empty(), lambda data: _remove_spans(data, F.col("spans"))
    )
    return marked.withColumn("kept", remaining_text.cast("binary"))


def remove_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove the spans found by ``mark_repeats`` from ``text``, and drop rows that become blank as a result.

    Characters only partly covered by a span are kept, so valid UTF-8 remains valid. Rows without spans,
    including those with NULL or empty text, are unchanged.
    """
    spans_col = unique_column_name(docs, "_spans")
    marked = join_on_doc_key(
        docs, find_repeated_spans(docs, config).withColumnRenamed("spans", spans_col)
    )
    spans = F.col(spans_col)
    remaining_text = apply_to_utf8_bytes(
        F.col("text"),
        lambda data: _remove_spans(data, _align_spans_to_utf8(data, spans)),
    )
    deduplicated = marked.withColumn(
        "text", F.when(spans.isNull(), F.col("text")).otherwise(remaining_text)
    )
    return deduplicated.where(spans.isNull() | F.col("text").rlike(r"\S")).drop(
        spans_col
    )
