"""Reload ad hoc tables from uploaded CSV files and re-register them in later sessions.

A store is a directory with one Parquet subdirectory per table. The subdirectory name encodes the table name,
and its files hold the schema and original headers, so a store can be reopened without a metastore.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from barloom.operators.audits import summarize_columns, summarize_by_key
from barloom.operators.csv_lines import (
    profile_uploads,
    sanitize_column_names,
    parse_records,
)
from barloom.schemas import build_schema
from barloom.session import create_local_df
from barloom.sources.catalog import (
    register_temp_view,
    read_by_name,
    register_dataset,
    require_name_available,
)
from barloom.sources.files import Location
from barloom.sources.landing import TextFiles
from barloom.sources.parquet import replace_partition

log = logging.getLogger(__name__)

_MAX_CONCURRENT_TABLES = 8
_PARTITION_COLUMN = "uploaded_table"
_REPORT_SCHEMA = build_schema(
    file_name=StringType(),
    table_name=StringType(),
    status=StringType(),
    row_count=LongType(),
    column_count=IntegerType(),
    cause=StringType(),
)

# Matches a tilde plus the hex digits of one UTF-8 character in a directory name. A lone tilde encodes the empty name.
_ESCAPE_PATTERN = re.compile("~([0-7].|[cd].{3}|e.{5}|f.{7}|)")


def _escape_table_name(table_name: str) -> str:
    return re.sub(
        r"[^a-z0-9_-]|\A\Z", lambda match: f"~{match[0].encode().hex()}", table_name
    )


def get_upload_path(root: str, table_name: str) -> str:
    """Return the storage path of an uploaded table. The name is escaped to prevent traversal outside ``root``."""
    return f"{root}/{_PARTITION_COLUMN}={_escape_table_name(table_name)}"


def list_stored_tables(spark: SparkSession, root: str) -> list[str]:
    """Return the sorted table names in a store, decoded from its partition directory names."""
    partitions = (name.partition("=") for name in Location(spark, root).names())
    escaped_names = (
        value for column, _, value in partitions if column == _PARTITION_COLUMN
    )
    return sorted(
        _ESCAPE_PATTERN.sub(lambda match: bytes.fromhex(match[1]).decode(), name)
        for name in escaped_names
    )


def _derive_table_name(file_name: str) -> str:
    return file_name.lower().removesuffix(".csv")


def _build_storage_schema(profile: Sequence[Row]) -> StructType:
    """Build the schema in file order. Names are sanitized, so each field keeps its original ``header`` as metadata."""
    columns = sorted(profile, key=lambda row: row.ordinal)
    names = sanitize_column_names(
        (column.column_name for column in columns), [_PARTITION_COLUMN]
    )
    types = {
        ddl: StructType.fromDDL(ddl)
        for ddl in {column.inferred_type for column in columns}
    }
    schema = StructType()
    for name, column in zip(names, columns):
        schema.add(
            name, types[column.inferred_type], metadata={"header": column.column_name}
        )
    return schema


def _reload_file(files: TextFiles, root: str, profile: Sequence[Row]) -> tuple:
    file_name = profile[0].file_name
    cause = profile[0].fault
    table_name = _derive_table_name(file_name)
    if cause is None:
        try:
            require_name_available(files.spark, table_name)
            records_df = parse_records(
                files.select([file_name]).lines, _build_storage_schema(profile)
            )
            dataset = replace_partition(
                records_df, root, _PARTITION_COLUMN, _escape_table_name(table_name)
            )
            register_dataset(dataset, table_name)
        except (PySparkException, Py4JJavaError, ValueError) as error:
            cause = str(error).splitlines()[0]
        else:
            log.info("loaded %d rows into %s", dataset.row_count, table_name)
            return (
                file_name,
                table_name,
                "loaded",
                dataset.row_count,
                len(profile),
                None,
            )
    log.warning("could not load %s: %s", file_name, cause)
    return file_name, table_name, "failed", None, None, cause


def reload_tables(files: TextFiles, root: str) -> DataFrame:
    """Overwrite and register one table under ``root`` per CSV file, and return a per-file load report.

    Validation and type inference run over all files in one pass before anything is written, so an invalid
    file leaves its existing table unchanged and does not block the others. Tables are written concurrently;
    files that map to the same table are loaded in file name order.
    """
    profiles_by_table: dict[str, dict[str, list[Row]]] = defaultdict(
        lambda: defaultdict(list)
    )
    for column in profile_uploads(files.lines, files.headers).collect():
        profiles_by_table[_derive_table_name(column.file_name)][
            column.file_name
        ].append(column)

    def reload_table(profiles: dict[str, list[Row]]) -> list[tuple]:
        return [_reload_file(files, root, profiles[name]) for name in sorted(profiles)]

    with ThreadPoolExecutor(_MAX_CONCURRENT_TABLES) as pool:
        report_rows = [
            row
            for rows in pool.map(reload_table, profiles_by_table.values())
            for row in rows
        ]
    return create_local_df(files.spark, report_rows, _REPORT_SCHEMA)


def register_stored_tables(spark: SparkSession, root: str) -> list[str]:
    """Register every table under ``root`` as a temporary view and return the table names.

    No data is loaded or modified: only one Parquet footer per table is read.
    """
    names = list_stored_tables(spark, root)
    with ThreadPoolExecutor(_MAX_CONCURRENT_TABLES) as pool:
        for name, df in zip(
            names,
            pool.map(
                lambda name: spark.read.parquet(get_upload_path(root, name)), names
            ),
        ):
            register_temp_view(df, name)
    log.info("reopened %d tables from %s", len(names), root)
    return names


def summarise_by_ticker(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Summarize each named upload by ticker, using its first column with the header ``ticker`` if that is a string."""

    def find_ticker_column(df: DataFrame) -> str | None:
        field = next(
            (
                field
                for field in df.schema
                if field.metadata.get("header", field.name) == "ticker"
            ),
            None,
        )
        return field.name if field and field.dataType == StringType() else None

    tables = {name: read_by_name(spark, name) for name in names}
    key_columns = {name: find_ticker_column(df) for name, df in tables.items()}
    return summarize_by_key(spark, tables, key_columns).withColumnRenamed(
        "key", "ticker"
    )


def summarise_loaded_tables(report: DataFrame) -> DataFrame:
    """Summarize the columns of every table marked as loaded in a ``reload_tables`` report."""
    spark = report.sparkSession
    names = sorted(
        {row.table_name for row in report.where("status = 'loaded'").collect()}
    )
    return summarize_columns(spark, {name: read_by_name(spark, name) for name in names})
