"""Landing zone sources: delivered files in a directory, or their rows captured in a table.

Jobs accept either form. They never move or delete a landed file; processed files are tracked with
the target table.
"""

import datetime as dt
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StringType, StructType

from barloom.functions.dates import DAILY_CSV, DAILY_PARQUET, DailyFilePattern
from barloom.functions.text import is_one_of, literal
from barloom.operators.csv_lines import IS_CSV, drop_header_rows, mark_headers
from barloom.operators.drops import filter_dated_files, with_file_date
from barloom.operators.panel import union_by_name
from barloom.schemas import BAR_SCHEMA, LINE_SCHEMA, build_schema
from barloom.session import (
    allow_nanosecond_timestamps,
    new_scratch_path,
    create_local_df,
)
from barloom.sources.bars import cast_to_schema
from barloom.sources.files import Location, glob_escaped, is_hidden, uri_decode_expr

_MAX_CONCURRENT_FOOTER_READS = 8

# The fixed schema of Spark's ``binaryFile`` source, which opens files only if ``content`` is selected.
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def _build_scans_by_schema(
    spark: SparkSession, path_groups: Collection[Sequence[str]], **options: str
) -> list[DataFrame]:
    """Build one scan per distinct schema. The paths within each group must share a schema."""
    allow_nanosecond_timestamps(spark)
    paths_by_schema = defaultdict(list)
    with ThreadPoolExecutor(_MAX_CONCURRENT_FOOTER_READS) as pool:
        schemas = pool.map(
            lambda paths: spark.read.parquet(paths[0]).schema.toDDL(), path_groups
        )
        for paths, schema in zip(path_groups, schemas):
            paths_by_schema[schema].extend(paths)
    return [
        spark.read.schema(schema).options(**options).parquet(*group)
        for schema, group in paths_by_schema.items()
    ]


@dataclass(frozen=True, order=True)
class DailyFile:
    """A daily file whose name matches the naming pattern."""

    date: dt.date
    name: str


class DropSource(ABC):
    """A source of typed daily files pending merge."""

    naming: DailyFilePattern

    @abstractmethod
    def names(self) -> list[str]:
        """Return all file names, including those that do not match the naming pattern."""

    @abstractmethod
    def scans(self, names: Sequence[str]) -> list[DataFrame]:
        """Read validly named files as stored, adding ``file_name`` and ``file_date``. Returns one scan per schema."""

    def read(self, names: Sequence[str]) -> DataFrame:
        """Read one or more validly named files, cast to the bar schema. Columns missing from a file are NULL."""
        return union_by_name(
            (cast_to_schema(df, BAR_SCHEMA) for df in self.scans(names)),
            fill_missing=True,
        )


def find_daily_files(source: DropSource) -> tuple[list[DailyFile], list[str]]:
    """Return the daily files, oldest first, and the file names without a valid date."""
    dates_by_name = {name: source.naming.date_in(name) for name in source.names()}
    files = sorted(
        DailyFile(date, name) for name, date in dates_by_name.items() if date
    )
    return files, sorted(name for name, date in dates_by_name.items() if not date)


@dataclass(frozen=True)
class DropFolder(DropSource):
    """A directory of daily Parquet files. A large daily file may itself be a directory of part files."""

    spark: SparkSession
    path: str
    naming: DailyFilePattern = DAILY_PARQUET

    def names(self) -> list[str]:
        """List the directory's entries, excluding CSV files, which the converter handles."""
        entries = Location(self.spark, self.path).names()
        return [name for name in entries if not name.lower().endswith(".csv")]

    def scans(self, names: Sequence[str]) -> list[DataFrame]:
        """Read only the named files, preserving columns outside the bar schema.

        Types may differ between files; for example, older files may store volume as an integer.
        """
        return self.scan_parts({name: [f"{self.path}/{name}"] for name in names})

    def scan_parts(self, paths_by_name: Mapping[str, Sequence[str]]) -> list[DataFrame]:
        """Like ``scans``, but read only the given paths of each daily file."""
        scans = _build_scans_by_schema(
            self.spark,
            [list(map(glob_escaped, paths)) for paths in paths_by_name.values()],
        )
        return [with_file_date(self._with_name(df), self.naming) for df in scans]

    def earliest_schema(self) -> StructType | None:
        """Return the stored schema of the earliest daily file, or None if there are no daily files."""
        files, _ = find_daily_files(self)
        return (
            _build_scans_by_schema(self.spark, [[f"{self.path}/{files[0].name}"]])[
                0
            ].schema
            if files
            else None
        )

    @property
    def _pattern(self) -> str:
        return f"{self.path}/{self.naming.of('????-??-??')}"

    def arrivals(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the ``path``, ``file_name`` and ``file_date`` of validly named files or their part files.

        No files are opened, so unlike ``stream`` this does not require a common schema. A micro-batch may
        contain duplicate paths.
        """
        files_df = self._with_name(
            _arrivals(self.spark, self._pattern, files_per_batch)
        )
        return filter_dated_files(files_df.select("path", "file_name"), self.naming)

    def stream(
        self,
        files_per_batch: int | None = None,
        stored_as: StructType | str = BAR_SCHEMA,
    ) -> DataFrame:
        """Stream bars from validly named files as they arrive, regardless of modification time.

        ``stored_as`` is the schema of the files, if it differs from the bar schema.
        """
        allow_nanosecond_timestamps(self.spark)
        reader = self.spark.readStream.schema(stored_as).options(
            **_stream_options(files_per_batch)
        )
        return filter_dated_files(
            cast_to_schema(self._with_name(reader.parquet(self._pattern)), BAR_SCHEMA),
            self.naming,
        )

    def _with_name(self, df: DataFrame) -> DataFrame:
        name_regex = literal(f"/({self.naming.pattern})(?:/[^/]*)?$")
        return df.selectExpr(
            "*",
            f"regexp_extract({uri_decode_expr('_metadata.file_path')}, {name_regex}) AS file_name",
        )


@dataclass(frozen=True)
class DropTable(DropSource):
    """Daily files stored in one table and identified by ``file_name``, limited to ``listed`` if it is non-empty."""

    rows: DataFrame
    naming: DailyFilePattern = DAILY_PARQUET
    listed: Sequence[str] = ()

    def names(self) -> list[str]:
        """Return the ``listed`` names if set, otherwise the table's distinct file names."""
        return list(self.listed) or [
            row.file_name for row in self.rows.select("file_name").distinct().collect()
        ]

    def scans(self, names: Sequence[str]) -> list[DataFrame]:
        """Return the rows of the named files as a single scan."""
        return [
            with_file_date(self.rows.where(is_one_of("file_name", names)), self.naming)
        ]


@dataclass(frozen=True)
class ConvertedDrops(DropSource):
    """The converter's output: one ``file_date`` partition for each daily CSV file."""

    spark: SparkSession
    path: str
    naming: DailyFilePattern = DAILY_CSV

    def names(self) -> list[str]:
        """Return the names of the converted CSV files."""
        partitions = Location(self.spark, self.path).names()
        return [self.naming.of(name.removeprefix("file_date=")) for name in partitions]

    def scans(self, names: Sequence[str]) -> list[DataFrame]:
        """Read only the partitions of the named files."""
        paths = [
            [f"{self.path}/file_date={self.naming.date_in(name)}"] for name in names
        ]
        name_expr = f"{self.naming.of_sql('file_date')} AS file_name"
        return [
            df.selectExpr("*", name_expr)
            for df in _build_scans_by_schema(self.spark, paths, basePath=self.path)
        ]


@dataclass(frozen=True)
class TextFiles:
    """Text files as two DataFrames: ``headers`` holds each file's ``header`` and ``rows`` holds its lines."""

    headers: DataFrame
    rows: DataFrame

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of both DataFrames."""
        return self.rows.sparkSession

    @property
    def marked_rows(self) -> DataFrame:
        """The ``rows`` with headers marked, for jobs that apply ``drop_header_rows`` later."""
        return mark_headers(self.rows, self.headers)

    @property
    def lines(self) -> DataFrame:
        """The ``file_name`` and ``line`` of every non-header line."""
        return drop_header_rows(self.marked_rows)

    def fingerprints(self) -> dict[str, str]:
        """Map each CSV file to its ``fingerprint`` in ``headers``, for detecting redeliveries."""
        return dict(
            self.headers.where(IS_CSV).select("file_name", "fingerprint").collect()
        )

    def where(self, condition: str) -> "TextFiles":
        """Filter the files by a SQL condition on ``file_name``. Other files are not opened."""
        return TextFiles(self.headers.where(condition), self.rows.where(condition))

    def select(self, names: Collection[str]) -> "TextFiles":
        """Return only the named files."""
        return self.where(is_one_of("file_name", names))


def _with_file_name(text_df: DataFrame, skip: int = 0) -> DataFrame:
    """Add the source file name, without its first ``skip`` characters, to each scanned line."""
    name_expr = (
        f"substring({uri_decode_expr('_metadata.file_name')}, {skip + 1}) AS file_name"
    )
    return text_df.selectExpr(
        name_expr, "value AS line", "_metadata.file_block_start = 0 AS starts_file"
    )


def _stream_options(files_per_batch: int | None) -> dict[str, str]:
    rate_limit = {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    return {"maxFileAge": "36500d", **rate_limit}


def _arrivals(
    spark: SparkSession, pattern: str, files_per_batch: int | None
) -> DataFrame:
    """Stream newly arrived files. Spark duplicates a micro-batch's other files for each glob-like file name."""
    return spark.readStream.load(
        pattern, "binaryFile", _BINARY_FILE_SCHEMA, **_stream_options(files_per_batch)
    )


@dataclass(frozen=True)
class CsvFolder:
    """The files in a directory with a ``.csv`` extension (case-insensitive). Each record is a single line."""

    spark: SparkSession
    path: str

    def fingerprints(self) -> dict[str, str]:
        """Map each CSV file to its size and modification time, for detecting redeliveries."""
        fingerprints = Location(self.spark, self.path).fingerprints()
        return {
            name: fingerprints[name]
            for name in sorted(fingerprints)
            if name.lower().endswith(".csv")
        }

    def _headers(self, names: Collection[str]) -> DataFrame:
        """Return the fingerprint and byte-exact first line of each named file."""
        directory = Location(self.spark, self.path)
        fingerprints = self.fingerprints()
        rows = [
            (name, fingerprints[name], (directory / name).first_line())
            for name in names
        ]
        raw_schema = build_schema(
            file_name=StringType(), fingerprint=StringType(), header=BinaryType()
        )
        return create_local_df(self.spark, rows, raw_schema).selectExpr(
            "* EXCEPT (header)", "string(header) AS header"
        )

    def select(self, names: Collection[str]) -> TextFiles:
        """Read only the named files. Large files are split across tasks.

        Spark's readers ignore names that start with ``_`` or ``.``, so those files are read from copies
        in the scratch directory.
        """
        directory = Location(self.spark, self.path)
        scans = [
            create_local_df(self.spark, [], LINE_SCHEMA).selectExpr(
                "*", "false AS starts_file"
            )
        ]
        if paths := [
            glob_escaped(f"{directory.path}/{name}")
            for name in names
            if not is_hidden(name)
        ]:
            scans.append(_with_file_name(self.spark.read.text(paths)))
        if hidden_names := list(filter(is_hidden, names)):
            staging_dir = Location(
                self.spark, new_scratch_path(self.spark, "hidden-files")
            )
            for name in hidden_names:
                (directory / name).copy_to(staging_dir / f"x{name}")
            scans.append(
                _with_file_name(self.spark.read.text(staging_dir.path), skip=1)
            )
        return TextFiles(self._headers(names), union_by_name(scans))

    def arrivals(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the ``file_name`` of each new non-empty file. A micro-batch may contain duplicates."""
        files_df = _arrivals(self.spark, f"{self.path}/*.[cC][sS][vV]", files_per_batch)
        return files_df.selectExpr("substring_index(path, '/', -1) AS file_name")


def read_csv_folder(spark: SparkSession, path: str) -> TextFiles:
    """Read all CSV files in a directory."""
    folder = CsvFolder(spark, path)
    return folder.select(folder.fingerprints())
