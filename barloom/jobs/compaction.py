"""Small-file compaction for append-only tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.columns import to_named_columns
from barloom.operators.panel import sort_into_ranges
from barloom.sources.tables import AppendOnlyTable

log = logging.getLogger(__name__)

FILE_BYTES = 256 << 20

# Loads arrive in date order, which enables data skipping. Preserve it by sorting on whichever of these columns exist.
_ORDER = ["date", "ticker"]


@dataclass(frozen=True)
class CompactionResult:
    """File and row counts before and after compaction, and the superseded directories left in storage."""

    files_before: int
    files_after: int
    rows_before: int
    rows_after: int
    superseded: list[str]


def _list_data_files(
    spark: SparkSession, paths: Sequence[str], **options: str
) -> DataFrame:
    """Return one metadata row per data file, including its ``length``, without opening any file."""
    return (
        spark.read.format("binaryFile")
        .options(**options)
        .load(list(paths))
        .drop("content")
    )


def _get_load_sizes(table: AppendOnlyTable) -> dict[str, tuple[int, int]]:
    """Return the file count and total size in bytes of each load."""
    if not (loads := table.loads()):
        return {}
    files_df = _list_data_files(
        table.spark, map(table.path_of, loads), basePath=table.path
    )
    sizes_df = files_df.groupBy("load").agg(
        *to_named_columns(files="count(*)", size="sum(length)")
    )
    return {
        load: (num_files, num_bytes)
        for load, num_files, num_bytes in sizes_df.collect()
    }


def compact_table(
    table: AppendOnlyTable, file_bytes: int = FILE_BYTES
) -> CompactionResult:
    """Compact loads whose files average under half of ``file_bytes`` into one load with files of about ``file_bytes``.

    The rows, high-water mark and records of merged files and committed streaming batches are unchanged. Loads with
    large files and the initial history dataset are skipped, so cost scales with the small files, not the table. The
    new load is committed only once fully written, so an interruption at any point never loses or duplicates rows.

    Replaced loads are deleted if this ``table`` instance wrote them. Loads from other runs are only reported as
    ``superseded``, for the table owner to delete once no reader uses them.
    """
    if table.keys or file_bytes < 1:
        raise ValueError(
            "compaction needs an append-only table and a file size of at least one byte"
        )
    num_history_files = (
        _list_data_files(table.spark, [table.history]).count() if table.history else 0
    )
    sizes_before = sizes_after = _get_load_sizes(table)
    rows_before = rows_after = table.read().count()

    small_loads = [
        load
        for load, (num_files, num_bytes) in sorted(sizes_before.items())
        if 2 * num_bytes < num_files * file_bytes
    ]
    num_output_files = -(
        -sum(sizes_before[load][1] for load in small_loads) // file_bytes
    )
    if num_output_files < sum(sizes_before[load][0] for load in small_loads):
        df = table.read_as_stored(small_loads)
        table.replace_loads(
            small_loads,
            sort_into_ranges(
                df, [c for c in _ORDER if c in df.columns], num_output_files
            ),
        )
        sizes_after, rows_after = _get_load_sizes(table), table.read().count()

    file_counts = (
        num_history_files + sum(num_files for num_files, _ in sizes.values())
        for sizes in (sizes_before, sizes_after)
    )
    result = CompactionResult(*file_counts, rows_before, rows_after, table.superseded())
    log.info(
        "compacted %s from %d files with %d rows to %d files with %d rows",
        table.path,
        result.files_before,
        rows_before,
        result.files_after,
        rows_after,
    )
    return result
