"""Parquet directories bucketed by ticker and sorted by ticker and date.

Spark reads bucketing metadata only from its catalog, which may not outlive the session. Each directory therefore
stores its own bucket spec and is registered only while being written or opened. Other tools see plain Parquet.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from barloom.functions.text import literal
from barloom.schemas import BAR_KEYS
from barloom.sources.files import Location

_BUCKET_SPEC_FILE = "_buckets.json"

# Enable bucketed joins on ticker and date that reuse each file's sort order. Use only in a dedicated session:
# elsewhere, joins that use finer keys to spread a ticker across partitions must still partition on all keys.
BUCKETED_JOIN_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


def apply_bucketing(writer: DataFrameWriter, num_buckets: int) -> DataFrameWriter:
    """Configure ``writer`` to bucket by ticker and sort each file by ticker and date."""
    return writer.bucketBy(num_buckets, "ticker").sortBy(*BAR_KEYS)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its files intact."""
    name = f"barloom_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def save_bucketed(
    writer: DataFrameWriter, directory: Location, num_buckets: int, schema_ddl: str
) -> None:
    """Write bucketed data to an empty directory and record its bucket count and schema."""
    with _temp_table_name(directory.spark) as name:
        apply_bucketing(writer, num_buckets).saveAsTable(
            name, path=directory.absolute()
        )
    (directory / _BUCKET_SPEC_FILE).write_record(
        {"buckets": num_buckets, "columns": schema_ddl}
    )


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory. If it is bucketed, per-ticker operations need no shuffle."""
    location = Location(spark, path)
    if not (location / _BUCKET_SPEC_FILE).exists():
        return spark.read.parquet(location.path)
    bucket_spec = (location / _BUCKET_SPEC_FILE).read_record()
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({bucket_spec['columns']}) USING parquet LOCATION {literal(location.absolute())} "
            f"CLUSTERED BY (ticker) SORTED BY ({', '.join(BAR_KEYS)}) INTO {bucket_spec['buckets']} BUCKETS"
        )
        return spark.table(name)
