"""Build a single stream of bars from daily files whose column types differ.

A file stream has a fixed schema, and a streaming aggregation cannot defer reading files to each batch. So a first
stream of file names casts each batch to the bar schema and stages it, and a second stream reads the staged copies.
"""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from barloom.functions.columns import to_named_columns
from barloom.operators.fitting import CAST_ERRORS_SCHEMA, conform_to_schema, misfits
from barloom.operators.panel import union_by_name
from barloom.schemas import BAR_SCHEMA, SOURCE_FILE_SCHEMA, build_schema
from barloom.session import create_local_df
from barloom.sources.files import Location, glob_escaped
from barloom.sources.landing import DropFolder
from barloom.streaming.progress import StreamCheckpoint

log = logging.getLogger(__name__)

_DELIVERED_BAR_SCHEMA = build_schema(BAR_SCHEMA, SOURCE_FILE_SCHEMA)
_RETYPE_STEP = "retyped"


def group_paths_by_file_name(arrivals_df: DataFrame) -> dict[str, list[str]]:
    """Collect a batch's paths by daily file name. Spark's own log of the batch already holds them on the driver."""
    return dict(
        arrivals_df.groupBy("file_name")
        .agg(*to_named_columns(paths="sort_array(collect_set(path))"))
        .collect()
    )


@dataclass(frozen=True)
class RetypedDrops:
    """Staged copies of a landing folder's rows, cast to the bar schema and stored with the consumer's checkpoint."""

    landing: DropFolder
    progress: StreamCheckpoint

    @property
    def _folder(self) -> Location:
        return self.progress.step(_RETYPE_STEP).folder

    def _in_every_batch(self, subfolder: str) -> str:
        return f"{glob_escaped(self._folder.path)}/batches/*/{subfolder}"

    def catch_up(self, files_per_batch: int | None = None) -> None:
        """Stage every file that has landed since the last call, without deduplicating.

        Rows that fail to cast are excluded and reported, and extra columns are dropped. Each batch is committed
        by a rename once complete, so neither an interruption nor a retry exposes a row twice.
        """
        self.progress.step(_RETYPE_STEP).drain(
            self.landing.arrivals(files_per_batch), self._copy
        )

    def _copy(self, arrivals_df: DataFrame, batch_tag: str) -> None:
        spark = self.landing.spark
        paths_by_file = group_paths_by_file_name(arrivals_df)
        batch_dir = self._folder / f"batches/{batch_tag}"
        if not paths_by_file or batch_dir.exists():
            return
        scans = [
            df.select(*_DELIVERED_BAR_SCHEMA.fieldNames())
            for df in self.landing.scan_parts(paths_by_file)
        ]
        cast_error_dfs = [
            errors_df
            for df in scans
            if (errors_df := misfits(df, _DELIVERED_BAR_SCHEMA)) is not None
        ]
        temp_dir = self._folder / f"drafts/{uuid.uuid4().hex}"
        union_by_name(
            conform_to_schema(df, _DELIVERED_BAR_SCHEMA) for df in scans
        ).write.parquet(f"{temp_dir.path}/rows")
        union_by_name(
            [create_local_df(spark, [], CAST_ERRORS_SCHEMA), *cast_error_dfs]
        ).write.parquet(f"{temp_dir.path}/misfits")
        if cast_error_dfs and (
            error_count := spark.read.parquet(
                f"{glob_escaped(temp_dir.path)}/misfits"
            ).count()
        ):
            log.warning(
                "left out the rows of %d values that do not fit a bar; see %s/misfits",
                error_count,
                batch_dir.path,
            )
        temp_dir.move_to(batch_dir)

    def stream(self) -> DataFrame:
        """Stream the staged bars, each with its ``file_name`` and ``file_date``."""
        reader = self.landing.spark.readStream.schema(_DELIVERED_BAR_SCHEMA).option(
            "maxFileAge", "36500d"
        )
        return reader.parquet(self._in_every_batch("rows"))

    def misfit_values(self) -> DataFrame:
        """Return every value that has failed to cast so far, with its source file and the rejected row."""
        if not (self._folder / "batches").names():
            return create_local_df(self.landing.spark, [], CAST_ERRORS_SCHEMA)
        return self.landing.spark.read.schema(CAST_ERRORS_SCHEMA).parquet(
            self._in_every_batch("misfits")
        )
