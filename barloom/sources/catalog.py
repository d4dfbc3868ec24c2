"""Registration of stored datasets by name, for use from SQL and other jobs.

Each dataset is registered twice: as a temp view under its exact name, which may contain any character, and as a
catalog table under an escaped name, which other sessions can find when Spark has a metastore.
"""

import re
import threading

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.text import quoted
from barloom.sources.files import Location
from barloom.sources.parquet import WriteResult
from barloom.sources.versions import TableVersionStore

# Matches characters the catalog rejects, underscores that could be mistaken for an escape, and the empty name.
_ESCAPE_PATTERN = re.compile(r"[^A-Za-z0-9_]|_(?=[xX][0-9A-Fa-f]*[^A-Za-z0-9])|\A\Z")

# The catalog cannot replace a table atomically.
_REPLACE_LOCK = threading.Lock()


def catalog_name(name: str) -> str:
    """Return a valid catalog name, escaping unsupported characters as ``_x<hex>_``. Distinct names never collide."""
    return _ESCAPE_PATTERN.sub(lambda match: f"_x{match[0].encode().hex()}_", name)


def _qualify_name(spark: SparkSession, name: str) -> str:
    """Qualify the escaped name with the current database so that no temp view can shadow it."""
    return f"{quoted(spark.catalog.currentDatabase())}.{quoted(catalog_name(name))}"


def require_name_available(spark: SparkSession, name: str) -> None:
    """Raise ValueError unless ``name`` is unused or an external table, which can be dropped without data loss."""
    qualified_name = _qualify_name(spark, name)
    with _REPLACE_LOCK:
        if (
            spark.catalog.tableExists(qualified_name)
            and spark.catalog.getTable(qualified_name).tableType != "EXTERNAL"
        ):
            raise ValueError(f"the name {name} belongs to a managed table or a view")


def register_temp_view(df: DataFrame, name: str) -> None:
    """Register ``df`` as the temp view ``name``. Queries must backtick-quote names with special characters."""
    df.createOrReplaceTempView(quoted(name))


def register_dataset(result: WriteResult, name: str) -> None:
    """Register a dataset as a temp view and an external table, replacing existing ones. No files are modified."""
    spark = result.spark
    qualified_name = _qualify_name(result.spark, name)
    require_name_available(spark, name)
    register_temp_view(result.read(), name)
    with _REPLACE_LOCK:
        spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        spark.catalog.createTable(
            qualified_name,
            Location(spark, result.path).absolute(),
            "parquet",
            result.schema,
        )


def read_by_name(spark: SparkSession, name: str) -> DataFrame:
    """Read the dataset registered as ``name``, falling back to any Spark table or view with that name."""
    catalog = spark.catalog
    if catalog.tableExists(quoted(name)) and catalog.getTable(quoted(name)).isTemporary:
        return spark.table(quoted(name))
    if catalog.tableExists(qualified_name := _qualify_name(spark, name)):
        return spark.table(qualified_name)
    return spark.table(
        name if catalog.tableExists(name) else TableVersionStore(spark, name).readable()
    )
