"""Materialize intermediate tables in shared storage for multi-step operators."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from barloom.llm.batches import limit_arrow_batch_size
from barloom.session import new_scratch_path
from barloom.sources.files import Location

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows may hold megabytes each, so the writer has to check its buffers after every row.
_LARGE_ROWS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(8 << 20),
}

# Packed numeric data does not benefit from dictionary encoding or column statistics.
PACKED_ROWS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.column.statistics.enabled#shard": "true",
}


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, previous_value)


def store(rows: DataFrame, path: str, *partition_by: str, **options: str) -> DataFrame:
    """Write ``rows`` to a new directory with any extra Parquet ``options``, and read them back.

    The result no longer depends on any executor, so shuffle file cleanup is enabled for the write.
    """
    with _enable_shuffle_cleanup(rows.sparkSession):
        writer = rows.write.options(**_LARGE_ROWS, **options)
        writer.parquet(path, partitionBy=list(partition_by) or None, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Workspace:
    """A new folder under ``spark.checkpoint.dir`` that lasts for one ``with`` block.

    Whatever is to outlive the block must be checkpointed or written elsewhere inside it.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        limit_arrow_batch_size(spark)
        self._folder = Location(spark, new_scratch_path(spark, label))
        self._numbers = count()
        self._tables: list[tuple[DataFrame, Location]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def new_path(self) -> str:
        """Return an unused path in this workspace."""
        return f"{self._folder.path}/{next(self._numbers)}"

    def store(self, rows: DataFrame, **options: str) -> DataFrame:
        """Materialize ``rows`` as a table in this workspace, with any extra Parquet ``options``.

        Materialize an aggregate before joining it back to its source rows. Spark splits a skewed join key across
        tasks only if both sides come directly from a shuffle, which an aggregate on that key does not.
        """
        location = Location(rows.sparkSession, self.new_path())
        table = store(rows, location.path, **options)
        self._tables.append((table, location))
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete the files of tables returned by ``store`` that will not be read again."""
        for table, location in self._tables:
            if any(table is target for target in tables):
                location.remove()
