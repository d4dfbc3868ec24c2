"""Distributed footer reads for large numbers of possibly corrupt Parquet files, with no driver-side listing.

Tasks list the directories level by level and read only the footer of each file.
"""

from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, MapType, StringType

from barloom.functions.text import literal
from barloom.operators.panel import union_by_name
from barloom.schemas import build_schema
from barloom.session import create_local_df
from barloom.sources.files import Location, is_hidden

_PATHS = build_schema(pattern=StringType(), path=StringType())
_FOOTERS = build_schema(
    _PATHS, n_rows=LongType(), types=MapType(StringType(), StringType())
)

# A Parquet file ends with a 4-byte little-endian footer length followed by 4 magic bytes.
_TRAILER_BYTES = 8


def _list_level(
    root: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each path into the child entries that match its pattern's segment at ``level``."""
    fs, base_path = FileSystem.from_uri(root)

    def list_matches(pattern: str, path: str) -> list[str]:
        segments = pattern.split("/")
        directory = f"{base_path}{path}"
        if "*" not in segments[level]:
            return [segments[level]]
        if fs.get_file_info(directory).type != FileType.Directory:
            return []
        file_type = FileType.File if level == len(segments) - 1 else FileType.Directory
        names = (
            entry.base_name
            for entry in fs.get_file_info(FileSelector(directory))
            if entry.type == file_type
        )
        return [
            x
            for x in names
            if fnmatchcase(x, segments[level])
            and not (file_type == FileType.File and is_hidden(x))
        ]

    for batch in batches:
        for row in batch.to_pylist():
            children = [
                row | {"path": f"{row['path']}/{name}"} for name in list_matches(**row)
            ]
            yield pa.RecordBatch.from_pylist(children, to_arrow_schema(_PATHS))


def _read_tails(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Iterator[dict]]:
    fs, base_path = FileSystem.from_uri(root)

    def read_tail(path: str) -> bytes:
        with fs.open_input_file(f"{base_path}{path}") as file:
            if (size := file.size()) < _TRAILER_BYTES:
                return b""
            length = (
                int.from_bytes(file.read_at(4, size - _TRAILER_BYTES), "little")
                + _TRAILER_BYTES
            )
            return file.read_at(length, size - length) if length <= size else b""

    return (
        (row | {"tail": read_tail(row["path"])} for row in batch.to_pylist())
        for batch in batches
    )


def _described(files: Iterator[dict]) -> pa.RecordBatch:
    """Parse the footer in each file's ``tail``. The bytes are already in memory, so errors are never transient."""

    def parse_footer(tail: bytes, **file: str) -> dict:
        try:
            footer = pq.read_metadata(pa.BufferReader(tail))
        except (pa.ArrowException, OSError):
            return file
        leaf_columns = map(footer.schema.column, range(footer.num_columns))
        types = {
            column.path.lower(): f"{column.physical_type} {column.logical_type}"
            for column in leaf_columns
        }
        return file | {"n_rows": footer.num_rows, "types": list(types.items())}

    return pa.RecordBatch.from_pylist(
        [parse_footer(**file) for file in files], to_arrow_schema(_FOOTERS)
    )


def _arrow_uri(root: Location) -> str | None:
    """Return the directory's PyArrow URI, or None if it is accessible only through Hadoop connectors."""
    uri = root.uri().replace("s3a://", "s3://", 1)
    try:
        fs, base_path = FileSystem.from_uri(uri)
        return uri if fs.get_file_info(base_path).type == FileType.Directory else None
    except (pa.ArrowException, OSError):
        return None


def _read_footers_by_listing(
    root: Location, uri: str, patterns: Sequence[str], depth: int
) -> DataFrame:
    paths_df = create_local_df(
        root.spark, [(pattern, "") for pattern in patterns], _PATHS
    )
    # Rows are tiny but each costs a file system round trip, so set the partition count explicitly, not by data size.
    num_partitions = root.spark.sparkContext.defaultParallelism
    for level in range(depth):
        paths_df = paths_df.mapInArrow(partial(_list_level, uri, level), _PATHS)
        if any("*" in pattern.split("/")[level] for pattern in patterns):
            paths_df = paths_df.repartition(num_partitions, "path")
    return paths_df.mapInArrow(
        lambda batches: map(_described, _read_tails(uri, batches)), _FOOTERS
    )


def _read_footers_by_scanning(root: Location, pattern: str) -> DataFrame:
    hex_expr = " || ".join(
        f"hex(substring(content, {offset - _TRAILER_BYTES}, 1))"
        for offset in reversed(range(4))
    )
    length_expr = f"coalesce(bigint(conv({hex_expr}, 16, 10)), 0) + {_TRAILER_BYTES}"
    tail_expr = f"if({length_expr} <= length, substring(content, -int({length_expr})), X'') AS tail"
    files_df = root.spark.read.format("binaryFile").load(f"{root.path}/{pattern}")
    tails_df = files_df.selectExpr(f"{literal(pattern)} AS pattern", "path", tail_expr)
    return tails_df.mapInArrow(
        lambda batches: (_described(batch.to_pylist()) for batch in batches), _FOOTERS
    )


def read_footers(root: Location, patterns: Sequence[str]) -> DataFrame:
    """Return one row per file matching ``patterns``, which must have equal depth and use only the ``*`` wildcard.

    The columns are the matched ``pattern``, the ``path`` relative to ``root``, ``n_rows``, and the stored ``types``
    keyed by lowercase column name. The last two are NULL if the footer is unreadable. If PyArrow cannot access
    ``root``, this falls back to Spark's ``binaryFile`` source, which reads whole files and skips empty ones.
    """
    (depth,) = {len(pattern.split("/")) for pattern in patterns}
    if uri := _arrow_uri(root):
        footers_df = _read_footers_by_listing(root, uri, patterns, depth)
    else:
        scans = (
            _read_footers_by_scanning(root, pattern)
            for pattern in patterns
            if (root / pattern).matches()
        )
        footers_df = union_by_name([create_local_df(root.spark, [], _FOOTERS), *scans])
    return footers_df.selectExpr(
        "pattern", f"substring_index(path, '/', -{depth}) AS path", "n_rows", "types"
    )
