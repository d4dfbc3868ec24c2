"""Write and read frames, sliding windows and training sets."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.columns import to_named_columns
from barloom.operators.audits import compute_table_counts
from barloom.operators.channels import FORWARD_CHANNELS
from barloom.operators.frames import build_frames
from barloom.operators.history import Indicator
from barloom.operators.panel import restrict_to_universe
from barloom.operators.sliding import slice_runs_into_windows, build_contiguous_runs
from barloom.schemas import BAR_KEYS, SAMPLE_SCHEMA, TRADING_DAYS_PER_YEAR
from barloom.sources.bars import cast_to_schema
from barloom.sources.frame_files import FrameFiles
from barloom.sources.parquet import (
    RowCountError,
    WriteResult,
    read_dataset,
    write_parquet,
)
from barloom.sources.universe import read_universe

log = logging.getLogger(__name__)

# A corrupt frame file is skipped entirely, so cap the file size at about 100 MB.
_ROWS_PER_FRAME_FILE = 4_000_000


def write_frames(
    bars: DataFrame,
    root: str,
    size: int = TRADING_DAYS_PER_YEAR,
    channels: Sequence[Indicator] = FORWARD_CHANNELS,
) -> WriteResult:
    """Overwrite the frames of ``size`` under ``root``, leaving other sizes untouched.

    Frames and remainders go to separate partitions, and every file is sorted by ticker and date.
    """
    result = write_parquet(
        build_frames(bars, size, channels),
        f"{root}/window_size={size}",
        partition_by=["is_remainder"],
        sort_by=BAR_KEYS,
        maxRecordsPerFile=str(max(_ROWS_PER_FRAME_FILE // size, 1) * size),
    )
    log.info("wrote %d frame rows to %s", result.row_count, result.path)
    return result


def read_frames(
    spark: SparkSession, root: str, size: int = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Read the frames and remainders that ``write_frames`` wrote for ``size``."""
    return read_dataset(spark, f"{root}/window_size={size}")


@dataclass(frozen=True)
class LoadedFrames:
    """The frames table, its distinct ticker count, and each skipped file's ``path`` and ``problem``."""

    table: WriteResult
    tickers: int
    skipped: DataFrame


def load_frames(
    spark: SparkSession, root: str, table: str, size: int = TRADING_DAYS_PER_YEAR
) -> LoadedFrames:
    """Overwrite ``table`` with the rows of all full frames of ``size`` under ``root``.

    Files that are unreadable or missing a column are skipped entirely. If no file can be loaded, the job
    fails and leaves the table unchanged.
    """
    files = FrameFiles(spark, root, size)

    def load_valid_files() -> WriteResult:
        if not (expected_rows := files.sound_row_count()):
            raise ValueError(f"none of the frame files under {root} could be loaded")
        return write_parquet(files.sound_rows(), table, expected_rows=expected_rows)

    try:
        result = load_valid_files()
    except RowCountError:
        log.warning(
            "some frame files hold fewer rows than their footers say; loading again without them"
        )
        files.check_rows()
        result = load_valid_files()
    skipped_df = files.skipped()
    for reason, count, example_path in (
        skipped_df.groupBy("problem")
        .agg(*to_named_columns(count="count(*)", path="min(path)"))
        .collect()
    ):
        log.warning("skipped %d files, such as %s: %s", count, example_path, reason)
    ticker_count = compute_table_counts(result.read()).collect()[0].ticker_count
    log.info("stored %d frame rows of %d tickers", result.row_count, ticker_count)
    return LoadedFrames(result, ticker_count, skipped_df)


def write_windows(
    bars: DataFrame,
    universe_file: str,
    output: str,
    size: int = TRADING_DAYS_PER_YEAR,
    include_last: bool = False,
    remainders: bool = True,
) -> WriteResult:
    """Overwrite ``output`` with the sliding windows of a universe's current bars.

    The output is partitioned by ``is_remainder`` and ``year``, and each file is sorted by ticker.
    """
    partition_cols = ["is_remainder", "year"]
    universe_bars = restrict_to_universe(
        bars, read_universe(bars.sparkSession, universe_file)
    )
    runs_df = build_contiguous_runs(universe_bars, size, include_last, remainders)
    # Rebalance to avoid small files and split skewed years, before slicing multiplies the data volume.
    rebalanced_df = runs_df.hint("rebalance", *partition_cols).sortWithinPartitions(
        *partition_cols, "ticker"
    )
    result = write_parquet(
        slice_runs_into_windows(rebalanced_df, size),
        output,
        partition_by=partition_cols,
    )
    log.info("wrote %d windows and remainders to %s", result.row_count, output)
    return result


def write_training_set(samples: DataFrame, output: str) -> WriteResult:
    """Overwrite ``output`` with one row per sample, containing its tensor, label and dates."""
    result = write_parquet(samples.select(*SAMPLE_SCHEMA.fieldNames()), output)
    log.info("wrote %d samples to %s", result.row_count, output)
    return result


def read_training_set(spark: SparkSession, path: str) -> DataFrame:
    """Read stored samples, casting tensors and labels to 32-bit floats regardless of their stored type."""
    return cast_to_schema(read_dataset(spark, path), SAMPLE_SCHEMA)
