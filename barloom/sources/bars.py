"""Readers for bars and auxiliary tables from any supported source."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barloom.functions.casts import cast_from_nanoseconds
from barloom.functions.columns import to_select_exprs
from barloom.functions.text import quoted
from barloom.schemas import BAR_SCHEMA, SOURCE_FILE_SCHEMA
from barloom.sources.catalog import read_by_name
from barloom.sources.parquet import read_dataset, write_parquet
from barloom.sources.tables import KeyedTable, AppendOnlyTable
from barloom.sources.versions import CATALOG_PREFIX


def _cast_expr(name: str, source_type: str, target_type: str) -> str:
    if source_type == "bigint" and target_type in ("date", "timestamp_ntz"):
        return cast_from_nanoseconds(name, target_type)
    return f"cast({name} AS {target_type})"


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns declared in ``schema`` to their declared types, leaving other columns unchanged.

    A bigint in a date or timestamp column is interpreted as epoch nanoseconds, which is how Spark
    reads timestamps written by pandas.
    """
    target_types = {field.name: field.dataType.simpleString() for field in schema}
    casts = {
        name: _cast_expr(name, source_type, target_types[name])
        for name, source_type in df.dtypes
        if target_types.get(name, source_type) != source_type
    }
    if not casts:
        return df
    return df.selectExpr(
        *to_select_exprs({name: quoted(name) for name in df.columns} | casts)
    )


def read_source(
    spark: SparkSession, source: str, schema: StructType, *extra_schemas: StructType
) -> DataFrame:
    """Read a catalog table (``table:<name>``), an ``AppendOnlyTable``, a CSV file with a header, or Parquet.

    Columns are matched by name and cast to the types in ``schema``. An ``AppendOnlyTable`` without
    keys also returns the columns in ``extra_schemas``.
    """
    if source.startswith(CATALOG_PREFIX):
        df = read_by_name(spark, source.removeprefix(CATALOG_PREFIX))
    elif source.lower().endswith(".csv"):
        df = spark.read.csv(source, header=True, escape='"')
    elif (table := AppendOnlyTable(spark, source)).exists():
        df = (
            KeyedTable.open(spark, source).read()
            if table.keys
            else table.read(*extra_schemas)
        )
    else:
        df = read_dataset(spark, source)
    return cast_to_schema(df, schema)


def read_bars(spark: SparkSession, source: str, origin: bool = False) -> DataFrame:
    """Read every stored version of the bars in a source; see ``read_source``.

    With ``origin``, merged rows include their source file name, which ``current_bars`` uses as a tiebreaker.
    """
    return read_source(
        spark, source, BAR_SCHEMA, *([SOURCE_FILE_SCHEMA] if origin else [])
    )


def init_table_from_archive(
    table: AppendOnlyTable,
    archive_path: str,
    schema: StructType,
    keys: Sequence[str] = (),
) -> None:
    """Initialize ``table`` with all rows and columns of a Parquet archive, unless the table already exists.

    The archive is referenced in place if its types match ``schema``. Otherwise it is converted once.
    """
    if table.exists():
        return
    archive_df = table.spark.read.parquet(archive_path)
    typed_df = cast_to_schema(archive_df, schema)
    if typed_df is not archive_df:
        archive_path = write_parquet(
            typed_df, f"{table.path}/_history/{uuid.uuid4().hex}"
        ).path
    table.create(typed_df.schema, archive_path, keys)
