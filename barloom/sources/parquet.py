"""Parquet readers and writers, including date-partitioned result snapshots."""

import datetime as dt
import json
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import DateType, StructType

from barloom.functions.columns import to_named_columns
from barloom.functions.dates import as_date
from barloom.functions.text import literal, quoted
from barloom.schemas import DICTIONARY_ENCODED_COLUMNS, build_schema
from barloom.sources.buckets import apply_bucketing, read_folder, save_bucketed
from barloom.sources.files import Location
from barloom.sources.versions import (
    CATALOG_PREFIX,
    FolderVersionStore,
    get_version_store,
)

_DICTIONARY = "parquet.enable.dictionary"

# Snapshots are wide and retained for every date, so trade some write time for better compression.
_SNAPSHOT_OPTIONS = {
    # Compression is per page. This many doubles fill a page, whereas Parquet's default limit is 20,000 rows.
    "parquet.page.row.count.limit": str(2**17),
    "parquet.compression.codec.zstd.level": "9",
    # Histories share long date sequences, which the codec cannot detect in bit-packed dictionary ids.
    **{f"{_DICTIONARY}#{name}": "false" for name in ("date", "lastupdated")},
    # Parquet falls back from dictionary encoding automatically if cardinality turns out to be high.
    **{f"{_DICTIONARY}#{name}": "true" for name in DICTIONARY_ENCODED_COLUMNS},
}


class RowCountError(OSError):
    """Raised when a write produces an unexpected row count. Existing data is left unchanged."""


@dataclass(frozen=True)
class WriteResult:
    """A newly written dataset and the metrics observed during the write."""

    spark: SparkSession
    path: str
    schema: StructType
    figures: Mapping[str, Any]
    buckets: int | None = None

    @property
    def row_count(self) -> int:
        """The number of rows written."""
        return self.figures["row_count"]

    def read(self) -> DataFrame:
        """Read the dataset back, preserving the original column order."""
        if self.path.startswith(CATALOG_PREFIX):
            return self.spark.table(
                get_version_store(self.spark, self.path).current
            ).select(*map(quoted, self.schema.names))
        return (
            read_folder(self.spark, self.path)
            if self.buckets
            else read_parquet(self.spark, self.path, self.schema)
        )


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder with its bucketing, if any, even after an interrupted overwrite."""
    return read_folder(spark, FolderVersionStore(spark, path).readable())


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with an explicit schema, keeping partition columns in their schema positions."""
    df = spark.read.schema(schema).parquet(path)
    return (
        df
        if df.columns == schema.fieldNames()
        else df.select(*map(quoted, schema.fieldNames()))
    )


def _encoding_options(rows: DataFrame) -> dict[str, str]:
    # Floating-point values rarely repeat, and attempting dictionary encoding on them triples the write time.
    dictionary_columns = [
        name
        for name, dtype in rows.dtypes
        if "double" not in dtype and "float" not in dtype
    ]
    # Snappy, Spark's default, barely compresses computed doubles.
    codec = rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return {"compression": codec, _DICTIONARY: "false"} | {
        f"{_DICTIONARY}#{name}": "true" for name in dictionary_columns
    }


def _measured(
    rows: DataFrame, measure: Mapping[str, str] | None
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        rows.observe(
            observation, *to_named_columns(row_count="count(*)", **(measure or {}))
        ),
        observation,
    )


def write_parquet(
    rows: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    buckets: int | None = None,
    dealt: bool = False,
    measure: Mapping[str, str] | None = None,
    expected_rows: int | None = None,
    **options: str,
) -> WriteResult:
    """Overwrite the dataset at ``path``, or the catalog table given as ``table:<name>``.

    Data is written once and swapped in as the last step, so ``rows`` may be read from ``path`` itself. If the
    write fails before the swap, or the row count differs from ``expected_rows``, existing data is unchanged.

    The row count and the aggregates in ``measure`` are computed during the write. Sorting each file by
    ``sort_by`` enables row group skipping on those columns. Alternatively, ``buckets`` hash-buckets the
    data by ticker so that per-ticker operations need no shuffle. Set ``dealt`` to skip the repartition when
    ``rows`` is already partitioned that way but an intermediate step hides the partitioning from Spark.
    """
    spark, path = rows.sparkSession, str(path)
    if buckets and (partition_by or sort_by):
        raise ValueError("buckets have a layout and an order of their own")
    observed_df, observation = _measured(
        rows.repartition(buckets, "ticker") if buckets and not dealt else rows, measure
    )
    if sort_by:
        observed_df = observed_df.sortWithinPartitions(*partition_by, *sort_by)
    writer = (
        observed_df.write.format("parquet")
        .mode("overwrite")
        .options(**(_encoding_options(rows) | options))
    )
    version_store = get_version_store(spark, path)
    with (
        version_store.replacement() if expected_rows is None else version_store.draft()
    ) as destination:
        if path.startswith(CATALOG_PREFIX):
            (apply_bucketing(writer, buckets) if buckets else writer).saveAsTable(
                destination, partitionBy=partition_by or None
            )
        elif buckets:
            save_bucketed(
                writer,
                Location(spark, destination),
                buckets,
                rows.schema.toNullable().toDDL(),
            )
        else:
            writer.save(destination, partitionBy=partition_by or None)
        result = WriteResult(spark, path, rows.schema, observation.get, buckets)
        if expected_rows not in (None, result.row_count):
            raise RowCountError(
                f"got {result.row_count} rows for {path} instead of {expected_rows}"
            )
    return result


def write_in_parts(
    spark: SparkSession, parts: Iterable[DataFrame], path: str
) -> WriteResult:
    """Overwrite a folder with one or more ``parts`` in a single swap. Each is written before the next is fetched."""
    row_count = 0
    with FolderVersionStore(spark, path).draft() as staging_path:
        for part_df in parts:
            observed_df, observation = _measured(part_df, None)
            observed_df.write.options(**_encoding_options(part_df)).parquet(
                staging_path, "append"
            )
            row_count += observation.get["row_count"]
    return WriteResult(spark, path, part_df.schema, {"row_count": row_count})


def replace_partitions(
    rows: DataFrame,
    root: str,
    column: str,
    labels: Collection[str],
    measure: Mapping[str, str] | None = None,
    **options: str,
) -> WriteResult:
    """Overwrite the ``<root>/<column>=<label>`` partitions for a few ``labels``, emptying those with no rows.

    Spark stages the new files and swaps them in when the job commits, so a failed write leaves the
    existing data readable.
    """
    spark = rows.sparkSession
    observed_df, observation = _measured(
        rows, {"labels": f"to_json(collect_set(string({column})))", **(measure or {})}
    )
    writer = observed_df.write.options(
        **(_encoding_options(rows) | options), partitionOverwriteMode="dynamic"
    )
    writer.parquet(str(root), "overwrite", column)
    metrics = observation.get
    # Dynamic partition overwrite skips partitions that receive no rows, so clear them explicitly.
    if empty_labels := set(labels) - set(json.loads(metrics.pop("labels"))):
        for name in Location(spark, root).names():
            if unquote(name.removeprefix(f"{column}=")) in empty_labels:
                rows.drop(column).limit(0).write.parquet(f"{root}/{name}", "overwrite")
    return WriteResult(spark, str(root), rows.schema, metrics)


def replace_partition(
    rows: DataFrame,
    root: str,
    column: str,
    label: str,
    measure: Mapping[str, str] | None = None,
    **options: str,
) -> WriteResult:
    """Overwrite the partition ``<root>/<column>=<label>``, creating it even if ``rows`` is empty.

    ``label`` must be safe to use in a path without escaping.
    """
    path = f"{root}/{column}={label}"
    labelled_df = rows.selectExpr("*", f"{literal(label)} AS {column}")
    result = replace_partitions(labelled_df, root, column, [], measure, **options)
    if not result.row_count:
        rows.limit(0).write.parquet(path, "overwrite")
    return WriteResult(rows.sparkSession, path, rows.schema, result.figures)


def snapshot_path(store: str, as_of: str | dt.date) -> str:
    """Return the path of a snapshot partition. ``as_of`` is validated, but used only as the partition value."""
    return f"{store}/as_of={as_date(as_of)}"


def write_snapshot(
    rows: DataFrame,
    store: str,
    as_of: str | dt.date,
    measure: Mapping[str, str] | None = None,
    buckets: int | None = None,
    dealt: bool = False,
) -> WriteResult:
    """Overwrite the snapshot for ``as_of``, even if ``rows`` is empty. Other dates are unaffected."""
    if buckets:
        path = snapshot_path(store, as_of)
        return write_parquet(
            rows,
            path,
            buckets=buckets,
            dealt=dealt,
            measure=measure,
            **_SNAPSHOT_OPTIONS,
        )
    return replace_partition(
        rows, store, "as_of", str(as_date(as_of)), measure, **_SNAPSHOT_OPTIONS
    )


def read_snapshot(spark: SparkSession, store: str, as_of: str | dt.date) -> DataFrame:
    """Read the snapshot for a single date."""
    return read_dataset(spark, snapshot_path(store, as_of))


def read_snapshots(spark: SparkSession, store: str, schema: StructType) -> DataFrame:
    """Read all snapshots in a store, including the ``as_of`` partition column."""
    return read_parquet(
        spark, store, build_schema(build_schema(as_of=DateType()), schema)
    )
