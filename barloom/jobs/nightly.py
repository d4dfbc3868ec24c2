"""Run the nightly refresh, from landed files to the feature matrix."""

import datetime as dt

from pyspark.sql import DataFrame

from barloom.functions.dates import DailyFilePattern, as_date
from barloom.jobs.convert import convert_new_files
from barloom.jobs.features import write_matrix
from barloom.jobs.merge import append_metrics, merge_daily_files
from barloom.jobs.universe import publish_universe
from barloom.operators.screen import DEFAULT_SCREEN, ScreenCriteria
from barloom.schemas import BAR_SCHEMA, SOURCE_FILE_SCHEMA
from barloom.sources.landing import ConvertedDrops, CsvFolder, DropSource, TextFiles
from barloom.sources.parquet import WriteResult
from barloom.sources.tables import AppendOnlyTable


def run_nightly_refresh(
    *,
    csv_files: CsvFolder | TextFiles,
    drops: DropSource,
    metrics_feed: DataFrame,
    master: DataFrame,
    bars: AppendOnlyTable,
    metrics: AppendOnlyTable,
    output: str,
    as_of: str | dt.date,
    screen: ScreenCriteria = DEFAULT_SCREEN,
) -> WriteResult:
    """Convert, merge, append metrics, screen, and build the matrix; return the matrix snapshot.

    Each version of a CSV file is converted once, regardless of its date; rejected lines go to ``<output>/rejected``.
    Each stage reads the stored output of earlier stages and either overwrites its own output or appends
    only new rows. The job is therefore idempotent and safe to rerun after a failure at any point.
    """
    as_of = as_date(as_of)
    pattern = DailyFilePattern("csv", drops.naming.prefix)
    converted_source = ConvertedDrops(bars.spark, f"{output}/converted", pattern)
    schema = bars.schema if bars.exists() else BAR_SCHEMA
    convert_new_files(
        csv_files, converted_source.path, f"{output}/rejected", pattern, schema
    )

    merge_daily_files(bars, drops, converted_source)
    append_metrics(metrics, metrics_feed)
    merged_df = bars.read(SOURCE_FILE_SCHEMA)
    universe = publish_universe(
        merged_df, master, metrics.read(), f"{output}/universe", as_of, screen
    )
    all_versions = True
    return write_matrix(merged_df, universe.path, output, as_of, all_versions)
