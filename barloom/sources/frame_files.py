"""Reader for a directory of frame files, some of which may be corrupt.

Spark's Parquet reader fills missing columns with NULL and keeps the leading rows of a partially corrupt file.
Footers, read on the executors, reveal missing columns and give the expected row count. A load that matches this
count needs only one scan. If it returns fewer rows, ``check_rows`` identifies the incomplete files.
"""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.functions.columns import first_matching_label, to_named_columns
from barloom.functions.text import literal
from barloom.operators.fitting import conform_to_schema
from barloom.operators.panel import union_by_name
from barloom.schemas import FRAME_CHANNELS, FRAME_ROW_SCHEMA
from barloom.session import allow_nanosecond_timestamps, checkpointed
from barloom.sources.files import Location, glob_escaped, uri_decode_expr
from barloom.sources.footers import read_footers

_MAX_BROADCAST_FILES = 100_000

# Both layouts are three levels deep.
_RELATIVE_PATH_EXPR = uri_decode_expr("substring_index(_metadata.file_path, '/', -3)")


class FrameFiles:
    """The files under ``root`` that contain full frames of a given size.

    Two layouts are supported: this library's frame store, and a per-ticker layout of
    ``<ticker>/frames_<size>/frame_*.parquet`` files, where the ticker comes from the directory name.
    """

    def __init__(self, spark: SparkSession, root: str, size: int) -> None:
        allow_nanosecond_timestamps(spark)
        self._root = Location(spark, root)
        self._by_ticker = f"*/frames_{size}/frame_*.parquet"
        footers_df = read_footers(
            self._root,
            [f"window_size={size}/is_remainder=false/*.parquet", self._by_ticker],
        )
        type_exprs = {
            name: f"try_element_at(types, '{name}')"
            for name in FRAME_ROW_SCHEMA.fieldNames()
        }
        type_exprs["ticker"] = (
            f"if(pattern = '{self._by_ticker}', 'folder', {type_exprs['ticker']})"
        )
        missing_columns = ", ".join(
            f"if({expr} IS NULL, '{name}', NULL)" for name, expr in type_exprs.items()
        )
        unreadable_expr = first_matching_label(
            {"has no readable rows": "n_rows IS NULL"}
        )
        problem_expr = f"coalesce({unreadable_expr}, 'lacks ' || nullif(concat_ws(', ', {missing_columns}), '')) AS problem"
        signature_expr = f"concat_ws(';', {', '.join(type_exprs.values())}) AS kind"
        self._report = checkpointed(
            footers_df.selectExpr(
                "pattern", "path", "n_rows", signature_expr, problem_expr
            )
        )
        if self._report.isEmpty():
            raise FileNotFoundError(f"no frame files of size {size} under {root}")

    def skipped(self) -> DataFrame:
        """Return the ``path`` and ``problem`` of each file known to be invalid."""
        path_expr = f"{literal(self._root.path)} || '/' || path AS path"
        return self._report.where("problem IS NOT NULL").selectExpr(
            path_expr, "problem"
        )

    def sound_row_count(self) -> int:
        """Return the expected row count of ``sound_rows``, according to the footers."""
        return (
            self._report.where("problem IS NULL").agg(F.sum("n_rows")).first()[0] or 0
        )

    def _scan(self, group: Row) -> DataFrame:
        """Read the frame rows, with their ``path``, from a group of valid files with the same layout and types."""
        spark, (dir_glob, _, file_glob) = self._root.spark, group.pattern.rpartition(
            "/"
        )
        file_schema = spark.read.parquet(
            f"{self._root.path}/{glob_escaped(group.example)}"
        ).schema
        is_by_ticker = group.pattern == self._by_ticker
        required_columns = [
            name
            for name in FRAME_ROW_SCHEMA.names
            if name != "ticker" or not is_by_ticker
        ]
        schema = StructType(
            [field for field in file_schema if field.name.lower() in required_columns]
        )
        # Pass directories rather than files so that Spark distributes the listing.
        reader = spark.read.schema(schema).options(
            ignoreCorruptFiles=True, pathGlobFilter=file_glob
        )
        df = reader.parquet(f"{self._root.path}/{dir_glob}").selectExpr(
            "*", f"{_RELATIVE_PATH_EXPR} AS path"
        )
        if is_by_ticker:
            df = df.withColumn("ticker", F.substring_index("path", "/", 1))
        excluded_df = self._report.where(
            F.col("problem").isNotNull() | (F.col("kind") != group.kind)
        ).select("path")
        if n_excluded := excluded_df.count():
            df = df.join(
                (
                    F.broadcast(excluded_df)
                    if n_excluded <= _MAX_BROADCAST_FILES
                    else excluded_df
                ),
                "path",
                "left_anti",
            )
        return conform_to_schema(
            df.toDF(*map(str.lower, df.columns)), FRAME_ROW_SCHEMA, "path"
        )

    def _rows(self) -> DataFrame:
        # Other tools may write different types, such as timestamps for dates, so each schema needs its own scan.
        groups_df = (
            self._report.where("problem IS NULL")
            .groupBy("pattern", "kind")
            .agg(*to_named_columns(example="min(path)"))
        )
        return union_by_name(map(self._scan, groups_df.collect()))

    def sound_rows(self) -> DataFrame:
        """Read the files not known to be invalid, replacing NaN with NULL. A read error skips the rest of a file."""
        return (
            self._rows()
            .drop("path")
            .withColumns({name: F.nanvl(name, F.lit(None)) for name in FRAME_CHANNELS})
        )

    def check_rows(self) -> None:
        """Decode every valid file and mark it as corrupt if its row count differs from its footer's."""
        # Count every column so that Spark cannot answer from footer metadata alone.
        count_expr = f"greatest({', '.join(f'count({name})' for name in ['*', *FRAME_ROW_SCHEMA.names])})"
        counts_df = self._report.join(
            self._rows().groupBy("path").agg(*to_named_columns(count=count_expr)),
            "path",
            "left",
        )
        mismatch_label = F.expr(
            first_matching_label({"cannot be decoded": "n_rows != coalesce(count, 0)"})
        )
        self._report = checkpointed(
            counts_df.withColumn("problem", F.coalesce("problem", mismatch_label)).drop(
                "count"
            )
        )
