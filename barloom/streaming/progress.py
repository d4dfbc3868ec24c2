"""Checkpoint and persistent metadata for a streaming query."""

import datetime as dt
import uuid
from collections.abc import Callable
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.dates import parse_optional_date
from barloom.sources.files import Location


class StreamCheckpoint:
    """A folder holding a stream's checkpoint and the metadata persisted on its first run.

    Running a stream again with the same folder resumes it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = Location(spark, folder)

    def step(self, name: str) -> Self:
        """Return the checkpoint of an upstream query, nested inside this folder."""
        return type(self)(self.spark, f"{self.folder.path}/{name}")

    def fixed(self, name: str, compute: Callable[[], Any]) -> Any:
        """Return the value persisted as ``name``, calling ``compute`` to initialize it on first access."""
        metadata_file = self.folder / f"{name}.json"
        if not metadata_file.exists():
            metadata_file.write_record(compute())
        return metadata_file.read_record()

    def mark(self, compute: Callable[[], dt.date | None]) -> dt.date | None:
        """Return the high-water mark as of the first run. Advancing it would make results depend on batching."""
        return parse_optional_date(self.fixed("mark", compute))

    def drain(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, str], Any],
        mode: str = "append",
    ) -> None:
        """Pass all available input to ``write_batch`` in micro-batches, then stop.

        ``write_batch`` also receives an idempotency tag that is unique to the batch and stable across retries.
        """
        stream_id = self.fixed("id", lambda: uuid.uuid4().hex)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            write_batch(batch_df, f"{stream_id}.{batch_id}")

        writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
            availableNow=True
        )
        query = writer.start(
            outputMode=mode, checkpointLocation=f"{self.folder.path}/checkpoint"
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
