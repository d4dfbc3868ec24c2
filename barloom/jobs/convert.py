"""Convert landed daily CSV files to typed Parquet and incrementally refresh the output."""

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructType

from barloom.functions.dates import DAILY_CSV, DailyFilePattern, as_date
from barloom.functions.text import is_one_of
from barloom.operators import csv_lines
from barloom.schemas import BAR_SCHEMA, SOURCE_FILE_SCHEMA, build_schema
from barloom.session import create_local_df
from barloom.sources.files import Location
from barloom.sources.landing import CsvFolder, TextFiles
from barloom.sources.parquet import WriteResult, read_parquet, replace_partitions

log = logging.getLogger(__name__)

_MAX_CONCURRENT_WRITES = 5
_FILE_DATE_SCHEMA = build_schema(file_date=DateType())


@dataclass(frozen=True)
class ConversionResult:
    """Write results for accepted rows (declared columns only) and rejected lines, plus file-level errors."""

    accepted: WriteResult
    rejected: WriteResult
    failed_files: dict[str, str]
    converted_dates: list[str]


def _get_extra_columns(
    header: list[str], schema: StructType
) -> tuple[tuple[str, int], ...]:
    """Return the sanitized name and index of each header column that is not in ``schema``."""
    declared_indices = {header.index(name) for name in schema.fieldNames()}
    sanitized_names = csv_lines.sanitize_column_names(
        header, [*schema.fieldNames(), *SOURCE_FILE_SCHEMA.fieldNames()]
    )
    return tuple(
        (name, index)
        for index, name in enumerate(sanitized_names)
        if index not in declared_indices
    )


def convert_daily_files(
    files: TextFiles,
    output: str,
    quarantine: str,
    pattern: DailyFilePattern = DAILY_CSV,
    schema: StructType = BAR_SCHEMA,
) -> ConversionResult:
    """Write each file's valid rows, with all their columns, to its ``file_date`` partition of ``output``.

    Each file must contain the columns of ``schema`` (normally the merge target's schema), which are cast
    to its types. Extra columns are kept as strings. An invalid line or file does not fail the job:
    rejected lines are written with their error to the file's partition of ``quarantine``. Reconverting a
    file overwrites only its own two partitions; if the file fails, its previously converted rows are kept.
    """
    layouts_df = csv_lines.parse_daily_layouts(
        files.headers.where(csv_lines.IS_CSV), pattern, schema
    )
    file_layouts = layouts_df.drop("places").collect()
    failed_files = {
        file.file_name: file.file_fault for file in file_layouts if file.file_fault
    }
    dates_by_layout = defaultdict(list, {(): []})
    for file in file_layouts:
        if not file.file_fault:
            dates_by_layout[_get_extra_columns(file.names, schema)].append(
                str(file.file_date)
            )
    # Cache before dropping the header rows so that the files are read only once.
    cached_df = csv_lines.validate_daily_lines(
        files.marked_rows, layouts_df, schema
    ).persist()
    validated_df = csv_lines.drop_header_rows(cached_df)

    def write_layout(extra_columns: tuple, dates: list[str]) -> WriteResult:
        accepted_df = csv_lines.accepted_rows(
            validated_df.where(is_one_of("string(file_date)", dates)), extra_columns
        )
        return replace_partitions(
            accepted_df.hint("rebalance", "file_date"), output, "file_date", dates
        )

    try:
        with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
            rejected_df = csv_lines.rejected_lines(validated_df)
            file_names = [file.file_name for file in file_layouts]
            rejected_future = pool.submit(
                replace_partitions, rejected_df, quarantine, "file_name", file_names
            )
            write_results = list(
                pool.map(write_layout, dates_by_layout, dates_by_layout.values())
            )
    finally:
        cached_df.unpersist()

    accepted = replace(
        write_results[0],
        figures={"row_count": sum(result.row_count for result in write_results)},
    )
    converted_dates = sorted(
        date for dates in dates_by_layout.values() for date in dates
    )
    conversion = ConversionResult(
        accepted, rejected_future.result(), failed_files, converted_dates
    )
    for name, error in failed_files.items():
        log.warning("could not convert %s: %s", name, error)
    log.info(
        "converted %d lines and rejected %d",
        accepted.row_count,
        conversion.rejected.row_count,
    )
    return conversion


class ConversionHistory:
    """Run history of ``convert_new_files``, stored in the output directory as one record per run.

    ``fingerprints`` identifies the last processed version of each file, and ``written_by`` maps each date
    to the run that wrote its current rows. Records are cumulative, so only the latest one is ever read.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._output = Location(spark, output)
        self._records = self._output / "_runs"
        latest_name = max(self._records.names(), default=None)
        record = (self._records / latest_name).read_record() if latest_name else {}
        self.last_run = int(latest_name or 0)
        self.fingerprints: dict[str, str] = record.get("fingerprints", {})
        self.written_by: dict[str, int] = record.get("written_by", {})

    def record(self, fingerprints: Mapping[str, str], dates: Iterable[str]) -> None:
        """Record a new run with the fingerprints of the files it processed and the dates it wrote."""
        self.last_run += 1
        self.fingerprints |= fingerprints
        self.written_by |= dict.fromkeys(dates, self.last_run)
        record = {"fingerprints": self.fingerprints, "written_by": self.written_by}
        (self._records / f"{self.last_run:09d}").write_record(record)

    def read(self, schema: StructType = BAR_SCHEMA) -> DataFrame:
        """Read the converted rows with their ``file_date`` and the ``run_number`` that wrote them."""
        spark = self._output.spark
        runs = [(as_date(date), run) for date, run in self.written_by.items()]
        # Small enough to broadcast: one narrow row per calendar day.
        runs_df = F.broadcast(
            create_local_df(
                spark, runs, build_schema(_FILE_DATE_SCHEMA, run_number=IntegerType())
            )
        )
        return read_parquet(
            spark, self._output.path, build_schema(_FILE_DATE_SCHEMA, schema)
        ).join(runs_df, "file_date", "left")


def convert_new_files(
    source: CsvFolder | TextFiles,
    output: str,
    quarantine: str,
    pattern: DailyFilePattern = DAILY_CSV,
    schema: StructType = BAR_SCHEMA,
    again: bool = False,
) -> ConversionResult | None:
    """Run ``convert_daily_files`` on new or redelivered files, or on all files if ``again`` is set.

    Unchanged files are not opened, including those that failed earlier. The run is recorded last, so an
    interrupted run is retried by the next one. After the first run, a run with no pending files writes
    nothing and returns None.
    """
    history = ConversionHistory(source.spark, output)
    # Take fingerprints before reading any file, so that one overwritten mid-run is converted again.
    pending = {
        name: fp
        for name, fp in source.fingerprints().items()
        if again or history.fingerprints.get(name) != fp
    }
    if history.last_run and not pending:
        log.info("no new or changed daily files for %s", output)
        return None
    conversion = convert_daily_files(
        source.select(pending), output, quarantine, pattern, schema
    )
    if overwritten_dates := [
        date for date in conversion.converted_dates if date in history.written_by
    ]:
        log.warning(
            "converted %s anew; a table that has merged them takes corrections only by an upsert",
            overwritten_dates,
        )
    history.record(pending, conversion.converted_dates)
    return conversion
