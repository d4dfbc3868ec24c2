"""Streaming ingestion that appends landed files to tables with exactly-once semantics.

The streams are stateless, since Spark state would grow with the table. Each micro-batch is written as one
tagged load, so retries are idempotent: a retried batch finds its existing load and skips the write.
"""

import datetime as dt
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barloom.functions.columns import to_named_columns
from barloom.functions.dates import DAILY_CSV, DailyFilePattern
from barloom.functions.text import is_one_of, quoted
from barloom.jobs.merge import (
    append_with_high_water_mark,
    bootstrap_table,
    get_merged_files,
    conform_to_table,
    get_high_water_mark,
)
from barloom.operators import csv_lines
from barloom.operators.drops import deduplicate_per_file, filter_after_watermark
from barloom.schemas import BAR_SCHEMA, HEADER_SCHEMA, LINE_SCHEMA, SOURCE_FILE_SCHEMA
from barloom.session import create_local_df
from barloom.sources.bars import init_table_from_archive
from barloom.sources.landing import CsvFolder, DropFolder, TextFiles, find_daily_files
from barloom.sources.tables import AppendOnlyTable
from barloom.streaming.progress import StreamCheckpoint
from barloom.streaming.retyping import RetypedDrops, group_paths_by_file_name


def stream_landing(
    landing: DropFolder,
    progress: StreamCheckpoint,
    files_per_batch: int | None = None,
    mixed_types: bool = False,
) -> DataFrame | None:
    """Stream a folder's daily files, using the schema of its earliest file as of the first run.

    With ``mixed_types``, column types may vary between files, at the cost of a staging copy; see ``RetypedDrops``.
    This choice is fixed on the stream's first run. Returns None if no file has landed yet.
    """
    if not find_daily_files(landing)[0]:
        return None
    schema_json = progress.fixed(
        "columns",
        lambda: None if mixed_types else landing.earliest_schema().jsonValue(),
    )
    if schema_json and mixed_types:
        raise ValueError(
            f"{progress.folder.path} was started for files of one set of types; use a new checkpoint"
        )
    if schema_json:
        return landing.stream(files_per_batch, StructType.fromJson(schema_json))
    staging = RetypedDrops(landing, progress)
    staging.catch_up(files_per_batch)
    return staging.stream()


def _append_batch(
    table: AppendOnlyTable,
    scans: Sequence[DataFrame],
    file_names: Collection[str],
    initial_watermark: dt.date | None,
    batch_tag: str,
) -> None:
    """Deduplicate the given files' rows after the initial high-water mark and append them as one load."""
    conformed = conform_to_table(scans, table)
    new_df = deduplicate_per_file(
        filter_after_watermark(conformed.rows, initial_watermark)
    )
    # A multi-part daily file can span batches; only then is it necessary to deduplicate against the table.
    if partially_loaded_files := get_merged_files(table).intersection(file_names):
        existing_df = table.read_loads(SOURCE_FILE_SCHEMA).where(
            is_one_of("file_name", partially_loaded_files)
        )
        new_df = new_df.subtract(existing_df.select(*map(quoted, new_df.columns)))
    append_with_high_water_mark(
        table,
        new_df,
        get_high_water_mark(table) if table.loads() else initial_watermark,
        sorted(file_names),
        batch_tag,
        conformed.unfit,
    )


def drain_landing(
    landing: DropFolder,
    table: AppendOnlyTable,
    progress: StreamCheckpoint,
    history: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Append every landed daily file to ``table`` exactly once, cast to the table's schema.

    Only file names are streamed. Each batch reads its files with the schemas in their footers, one scan per
    distinct schema, so types may vary from day to day. Files whose name is dated on or before the high-water mark
    are not opened. Rows that fail to cast are excluded, as in a merge. A missing table is initialized from the
    Parquet dataset ``history`` if given, or else with the earliest file's schema.
    """
    if history:
        init_table_from_archive(table, history, BAR_SCHEMA)
    if not (files := find_daily_files(landing)[0]):
        return
    bootstrap_table(table, [landing], files[0])
    watermark = progress.mark(lambda: get_high_water_mark(table))

    def write_batch(arrivals_df: DataFrame, batch_tag: str) -> None:
        paths_by_file = group_paths_by_file_name(arrivals_df)
        if paths_by_file and not table.load_tagged(batch_tag):
            _append_batch(
                table,
                landing.scan_parts(paths_by_file),
                paths_by_file,
                watermark,
                batch_tag,
            )

    progress.drain(
        filter_after_watermark(landing.arrivals(files_per_batch), watermark),
        write_batch,
    )


def append_daily_files(
    drops: DataFrame, table: AppendOnlyTable, progress: StreamCheckpoint
) -> None:
    """Like ``drain_landing``, but for a stream of data rows that include their source file's name and date.

    A missing table is created with the stream's schema.
    """
    table.create(drops.drop(*SOURCE_FILE_SCHEMA.fieldNames()).schema)
    watermark = progress.mark(lambda: get_high_water_mark(table))

    def write_batch(batch_df: DataFrame, batch_tag: str) -> None:
        if table.load_tagged(batch_tag):
            return
        if file_names := [
            row.file_name for row in batch_df.select("file_name").distinct().collect()
        ]:
            _append_batch(table, [batch_df], file_names, watermark, batch_tag)

    progress.drain(filter_after_watermark(drops, watermark), write_batch)


@dataclass(frozen=True)
class CsvIntake:
    """The output tables of streaming CSV ingestion."""

    accepted: AppendOnlyTable
    rejected: AppendOnlyTable
    batch_counts: AppendOnlyTable

    @classmethod
    def under(cls, spark: SparkSession, folder: str) -> "CsvIntake":
        """Return an instance with all three tables located under ``folder``."""
        return cls(
            *(
                AppendOnlyTable(spark, f"{folder}/{name}")
                for name in ("accepted", "rejected", "counts")
            )
        )

    def file_counts(self) -> DataFrame:
        """Return each file's cumulative accepted, rejected and empty line counts, and its latest accepted date."""
        sum_exprs = {
            f"{status}_lines": f"sum({status}_lines)"
            for status in ("accepted", "rejected", "empty")
        }
        aggregates = to_named_columns(**sum_exprs, newest_date="max(newest_date)")
        return self.batch_counts.read().groupBy("file_name").agg(*aggregates)


def _drain_csv(
    stream_df: DataFrame,
    get_batch_files: Callable[[DataFrame], TextFiles],
    intake: CsvIntake,
    progress: StreamCheckpoint,
    naming: DailyFilePattern,
) -> None:
    outputs = [
        (intake.accepted, csv_lines.accepted_rows),
        (intake.rejected, csv_lines.rejected_lines),
        (intake.batch_counts, csv_lines.line_counts),
    ]

    def validate_files(files: TextFiles) -> DataFrame:
        return csv_lines.validate_daily_lines(
            files.marked_rows, csv_lines.parse_daily_layouts(files.headers, naming)
        )

    def write_batch(batch_df: DataFrame, batch_tag: str) -> None:
        validated_df = validate_files(get_batch_files(batch_df)).persist()
        try:
            for table, transform in outputs:
                table.append_once(
                    transform(csv_lines.drop_header_rows(validated_df)), batch_tag
                )
        finally:
            validated_df.unpersist()

    empty_df = validate_files(
        TextFiles(
            *(
                create_local_df(progress.spark, [], schema)
                for schema in (HEADER_SCHEMA, LINE_SCHEMA)
            )
        )
    )
    for table, transform in outputs:
        table.create(transform(empty_df).schema)
    progress.drain(stream_df, write_batch)


def ingest_csv_folder(
    landing: CsvFolder,
    intake: CsvIntake,
    progress: StreamCheckpoint,
    naming: DailyFilePattern = DAILY_CSV,
    files_per_batch: int | None = None,
) -> None:
    """Parse and validate each landed CSV file, writing the accepted rows, rejected lines and line counts."""

    def get_batch_files(arrivals_df: DataFrame) -> TextFiles:
        return landing.select({row.file_name for row in arrivals_df.collect()})

    _drain_csv(
        landing.arrivals(files_per_batch), get_batch_files, intake, progress, naming
    )


def ingest_csv_lines(
    lines: DataFrame,
    read_headers: Callable[[], DataFrame],
    intake: CsvIntake,
    progress: StreamCheckpoint,
    naming: DailyFilePattern = DAILY_CSV,
) -> None:
    """Like ``ingest_csv_folder``, but for a stream of data lines without their headers.

    ``read_headers`` is called for every batch so that it picks up newly landed files.
    """
    _drain_csv(
        lines,
        lambda batch_df: TextFiles(read_headers(), batch_df),
        intake,
        progress,
        naming,
    )
