"""Path-based entry points for every job, used by the CLI and by schedulers.

An input may be a Parquet file or directory, a table managed by these jobs, a CSV file with a header, or
``table:<name>`` in the catalog. Bars may contain several versions per ticker and date. With ``published``
they are assumed to be the output of ``publish``, which avoids the deduplication shuffle.
"""

import datetime as dt
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.dates import DailyFilePattern, is_after
from barloom.jobs import features, sequences, training
from barloom.jobs import merge as merging
from barloom.jobs.compaction import FILE_BYTES, compact_table
from barloom.jobs.convert import convert_new_files
from barloom.jobs.nightly import run_nightly_refresh
from barloom.jobs.publish import publish_bars, quarantine_bars
from barloom.jobs.universe import DEFAULT_BUCKET, run_screen
from barloom.jobs.uploads import reload_tables, register_stored_tables
from barloom.models.network_training import TrainingConfig
from barloom.models.networks import NETWORK_KINDS
from barloom.operators import frames as framing
from barloom.operators.blocks import BLOCKS
from barloom.operators.channels import ALIGNMENTS
from barloom.operators.panel import HISTORY_START, current_bars, high_water_mark
from barloom.operators.screen import MIN_VOLUME, ScreenCriteria
from barloom.plans.catalog import all_queries
from barloom.schemas import (
    BAR_SCHEMA,
    BAR_KEYS,
    TICKER_MASTER_SCHEMA,
    METRICS_SCHEMA,
    TRADING_DAYS_PER_YEAR,
)
from barloom.sources import landing as landed
from barloom.sources.bars import init_table_from_archive, read_bars, read_source
from barloom.sources.catalog import read_by_name
from barloom.sources.parquet import write_parquet
from barloom.sources.tables import KeyedTable, AppendOnlyTable
from barloom.sources.universe import read_universe
from barloom.sources.versions import get_version_store
from barloom.streaming import aggregates, signals
from barloom.streaming.continuation import continue_history
from barloom.streaming.ingest import (
    CsvIntake,
    drain_landing,
    ingest_csv_folder,
    stream_landing,
)
from barloom.streaming.progress import StreamCheckpoint

SIGNAL_PROCESSORS = {
    "macd": signals.Macd,
    "alerts": signals.ReversionAlerts,
    "targets": signals.MaturedTargets,
    "frames": signals.CompletedFrames,
}

DEFAULT_PREFIX = DailyFilePattern.prefix


def _bars(spark: SparkSession, source: str, published: bool) -> DataFrame:
    return (
        read_bars(spark, source)
        if published
        else current_bars(read_bars(spark, source, origin=True))
    )


def _get_or_create_matrix_table(
    spark: SparkSession, table: str, history: str
) -> KeyedTable:
    return KeyedTable(spark, table, BAR_KEYS).create(
        spark.read.parquet(history).schema, history
    )


def _parquet_landing_source(
    spark: SparkSession, landing: str, prefix: str
) -> landed.DropFolder:
    return landed.DropFolder(spark, landing, DailyFilePattern("parquet", prefix))


def _build_landing_sources(
    spark: SparkSession, landing: str, converted: str | None, prefix: str
) -> list[landed.DropSource]:
    csv_sources = (
        [landed.ConvertedDrops(spark, converted, DailyFilePattern("csv", prefix))]
        if converted
        else []
    )
    return [_parquet_landing_source(spark, landing, prefix), *csv_sources]


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        write_parquet(df, output)
    else:
        df.show()


def convert(
    spark: SparkSession,
    *,
    landing: str,
    output: str,
    quarantine: str,
    like: str | None = None,
    prefix: str = DEFAULT_PREFIX,
    again: bool = False,
) -> None:
    """Convert new and redelivered daily CSV files to Parquet, partitioned by file date.

    Files must have the columns of the bars dataset LIKE, or the nine standard bar columns by default.
    Other files are quarantined as text. With --again, unchanged files are reprocessed too.
    """
    schema = read_bars(spark, like).schema if like else BAR_SCHEMA
    convert_new_files(
        landed.CsvFolder(spark, landing),
        output,
        quarantine,
        DailyFilePattern("csv", prefix),
        schema,
        again,
    )


def merge(
    spark: SparkSession,
    *,
    table: str,
    landing: str,
    converted: str | None = None,
    history: str | None = None,
    prefix: str = DEFAULT_PREFIX,
    max_files: int | None = None,
) -> None:
    """Append new daily files to the base table, creating it if it does not exist.

    Reads the Parquet files in LANDING and the output of the convert command in CONVERTED. A new
    table is initialized from the Parquet dataset HISTORY, if given.
    """
    target = AppendOnlyTable(spark, table)
    if history:
        init_table_from_archive(target, history, BAR_SCHEMA)
    merging.merge_daily_files(
        target,
        *_build_landing_sources(spark, landing, converted, prefix),
        max_files=max_files,
    )


def upsert(
    spark: SparkSession,
    *,
    table: str,
    landing: str,
    converted: str | None = None,
    history: str | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> None:
    """Upsert all daily files, including corrections, into a table keyed by ticker and date.

    Reads the same files as the merge command. A new table is initialized with all rows and columns of
    the published bars HISTORY, if given; otherwise it takes its columns from the earliest file.
    """
    target = KeyedTable(spark, table, BAR_KEYS)
    if history:
        init_table_from_archive(target.log, history, BAR_SCHEMA, BAR_KEYS)
    merging.upsert_daily_files(
        target, *_build_landing_sources(spark, landing, converted, prefix)
    )


def misfits(spark: SparkSession, *, table: str, output: str | None = None) -> None:
    """Show values that could not be cast to a table's column types, with their source file and row."""
    _write_or_show(merging.misfit_values(AppendOnlyTable(spark, table)), output)


def compact(
    spark: SparkSession, *, table: str, file_mb: float = FILE_BYTES >> 20
) -> None:
    """Compact a table's small files into files of about FILE_MB and print the superseded directories.

    A keyed table is instead rewritten in full, with one row per key.
    """
    target = AppendOnlyTable(spark, table)
    if target.keys:
        superseded_paths = KeyedTable.open(spark, table).compact()
    else:
        superseded_paths = compact_table(target, int(file_mb * 2**20)).superseded
    print(*superseded_paths, sep="\n")


def versions(spark: SparkSession, *, path: str) -> None:
    """Print the paths of an output's previous versions, oldest first, for manual retention or cleanup."""
    print(*get_version_store(spark, path).earlier(), sep="\n")


def restore(spark: SparkSession, *, path: str) -> None:
    """Roll an output back to the version before its last overwrite."""
    get_version_store(spark, path).restore()


def append_metrics(
    spark: SparkSession, *, table: str, feed: str, history: str | None = None
) -> None:
    """Append a feed's newer rows to the metrics table, initialized from the Parquet dataset HISTORY."""
    target = AppendOnlyTable(spark, table)
    if history:
        init_table_from_archive(target, history, METRICS_SCHEMA)
    merging.append_metrics(target, read_source(spark, feed, METRICS_SCHEMA))


def reload(spark: SparkSession, *, uploads: str, output: str) -> int:
    """Overwrite one table in the store OUTPUT per CSV file in UPLOADS; exit with status 1 if any file fails."""
    report_df = reload_tables(landed.read_csv_folder(spark, uploads), output)
    return int(not report_df.where("status = 'failed'").isEmpty())


def reopen(
    spark: SparkSession,
    *,
    store: str,
    sql: str | None = None,
    output: str | None = None,
) -> None:
    """List a store's uploaded tables and their schemas, or run a SQL query against them."""
    table_names = register_stored_tables(spark, store)
    if sql:
        _write_or_show(spark.sql(sql), output)
    else:
        for name in table_names:
            print(
                f"{name}: {', '.join(map(' '.join, read_by_name(spark, name).dtypes))}"
            )


def validate(spark: SparkSession, *, bars: str, output: str, quarantine: str) -> None:
    """Write the valid rows of a bar table to OUTPUT and the invalid rows to QUARANTINE."""
    quarantine_bars(read_bars(spark, bars), output, quarantine)


def publish(
    spark: SparkSession, *, bars: str, output: str, buckets: int | None = None
) -> None:
    """Publish the latest version of every bar to a directory or catalog table, optionally bucketed."""
    publish_bars(read_bars(spark, bars, origin=True), output, buckets)


def screen(
    spark: SparkSession,
    *,
    bars: str,
    master: str,
    metrics: str,
    output: str,
    date: dt.date,
    min_volume: float = MIN_VOLUME,
    min_days: int = TRADING_DAYS_PER_YEAR,
    start_date: dt.date = HISTORY_START,
    bucket: str = DEFAULT_BUCKET,
) -> None:
    """Publish the universe of liquid, listed common stocks and its price history."""
    reference_dfs = read_source(spark, master, TICKER_MASTER_SCHEMA), read_source(
        spark, metrics, METRICS_SCHEMA
    )
    criteria = ScreenCriteria(min_volume, min_days, start_date)
    run_screen(read_bars(spark, bars), *reference_dfs, output, date, criteria, bucket)


def block(
    spark: SparkSession,
    *,
    name: Literal["all", *BLOCKS],
    bars: str,
    store: str,
    date: dt.date,
    buckets: int | None = None,
    published: bool = False,
) -> None:
    """Write one feature block, the targets, or all six as dated snapshots.

    Blocks written with the same number of BUCKETS can later be joined without a shuffle.
    """
    if name == "all":
        features.write_blocks(_bars(spark, bars, published), store, date, buckets)
    else:
        features.write_block(
            _bars(spark, bars, published), BLOCKS[name], store, date, buckets
        )


def matrix(
    spark: SparkSession,
    *,
    universe: str,
    store: str,
    date: dt.date,
    bars: str | None = None,
    published: bool = False,
) -> None:
    """Write a universe's feature matrix from BARS if given, otherwise from the blocks stored for DATE."""
    if bars:
        features.write_matrix(_bars(spark, bars, published), universe, store, date)
    else:
        features.merge_stored_blocks(spark, universe, store, date)


def extend_matrix(
    spark: SparkSession,
    *,
    table: str,
    history: str,
    bars: str,
    universe: str,
    published: bool = False,
) -> None:
    """Add newly merged dates to a keyed matrix table, initialized from the matrix snapshot HISTORY."""
    target = _get_or_create_matrix_table(spark, table, history)
    bars_df = _bars(spark, bars, published)
    is_new = is_after("date", high_water_mark(target.read()))
    existing_df = bars_df.where(f"NOT {is_new}")
    new_df = bars_df.where(is_new)
    features.extend_matrix(target, existing_df, new_df, read_universe(spark, universe))


def reconcile_matrix(
    spark: SparkSession,
    *,
    table: str,
    history: str,
    bars: str,
    universe: str,
    published: bool = False,
) -> None:
    """Reconcile a keyed matrix table, initialized from the snapshot HISTORY, with corrected bars."""
    target = _get_or_create_matrix_table(spark, table, history)
    features.reconcile_matrix(
        target, _bars(spark, bars, published), read_universe(spark, universe)
    )


def frames(
    spark: SparkSession,
    *,
    bars: str,
    output: str,
    size: int = TRADING_DAYS_PER_YEAR,
    align: Literal[*ALIGNMENTS] = "forward",
    published: bool = False,
) -> None:
    """Split each ticker's history into consecutive, non-overlapping frames."""
    sequences.write_frames(
        _bars(spark, bars, published), output, size, ALIGNMENTS[align]
    )


def load_frames(
    spark: SparkSession, *, store: str, table: str, size: int = TRADING_DAYS_PER_YEAR
) -> None:
    """Rebuild the frames table from a directory of frame files, skipping corrupt files."""
    sequences.load_frames(spark, store, table, size)


def windows(
    spark: SparkSession,
    *,
    bars: str,
    universe: str,
    output: str,
    size: int = TRADING_DAYS_PER_YEAR,
    include_last: bool = False,
    remainders: bool = True,
    published: bool = False,
) -> None:
    """Build sliding windows over each year of bars for the tickers in a universe."""
    sequences.write_windows(
        _bars(spark, bars, published), universe, output, size, include_last, remainders
    )


def training_set(
    spark: SparkSession,
    *,
    bars: str,
    output: str,
    size: int = TRADING_DAYS_PER_YEAR,
    align: Literal[*ALIGNMENTS] = "forward",
    store: str | None = None,
    published: bool = False,
) -> None:
    """Write one labelled tensor per frame, using the frames in STORE or building them from BARS.

    Forward-aligned tensors leak their own label. Use causal alignment to evaluate a model.
    """
    bars_df = _bars(spark, bars, published)
    if store:
        samples_df = framing.label_frames(
            sequences.read_frames(spark, store, size), bars_df, size
        )
    else:
        samples_df = framing.training_set(bars_df, size, ALIGNMENTS[align])
    sequences.write_training_set(samples_df, output)


def train(
    spark: SparkSession,
    *,
    samples: str,
    model: Literal[*training.FITTERS],
    output: str,
    size: int = TRADING_DAYS_PER_YEAR,
    alpha: float | None = None,
    trees: int | None = None,
    depth: int | None = None,
    learning_rate: float | None = None,
    epochs: int | None = None,
    batch_size: int | None = None,
    shards: int | None = None,
    rounds: int | None = None,
) -> None:
    """Fit, save and evaluate a model on a stored training set.

    Ridge takes ALPHA. Tree models take TREES, DEPTH and LEARNING_RATE. Networks take EPOCHS, BATCH_SIZE,
    LEARNING_RATE, SHARDS (trained in parallel) and ROUNDS (model averaging rounds per epoch).
    """
    options = {
        "alpha": alpha,
        "trees": trees,
        "depth": depth,
        "learning_rate": learning_rate,
    }
    options |= {
        "epochs": epochs,
        "batch_size": batch_size,
        "shards": shards,
        "rounds": rounds,
    }
    hyperparams = {name: value for name, value in options.items() if value is not None}
    if model in NETWORK_KINDS:
        hyperparams = {"schedule": TrainingConfig(**hyperparams)}
    training.train_and_evaluate(spark, samples, model, output, size, **hyperparams)


def predict(spark: SparkSession, *, samples: str, model: str, output: str) -> None:
    """Score stored samples with the model saved at MODEL."""
    predictions_df = training.predict_with_saved_model(
        sequences.read_training_set(spark, samples), model
    )
    write_parquet(predictions_df.drop("x"), output)


def nightly(
    spark: SparkSession,
    *,
    landing: str,
    metrics_feed: str,
    master: str,
    bars: str,
    metrics: str,
    output: str,
    date: dt.date,
    prefix: str = DEFAULT_PREFIX,
) -> None:
    """Run the nightly refresh: convert, merge into BARS, append to METRICS, screen and build the matrix."""
    run_nightly_refresh(
        csv_files=landed.CsvFolder(spark, landing),
        drops=_parquet_landing_source(spark, landing, prefix),
        metrics_feed=read_source(spark, metrics_feed, METRICS_SCHEMA),
        master=read_source(spark, master, TICKER_MASTER_SCHEMA),
        bars=AppendOnlyTable(spark, bars),
        metrics=AppendOnlyTable(spark, metrics),
        output=output,
        as_of=date,
    )


def stream_drops(
    spark: SparkSession,
    *,
    landing: str,
    table: str,
    checkpoint: str,
    keep: Literal["rows", "latest", "counts"] = "rows",
    history: str | None = None,
    prefix: str = DEFAULT_PREFIX,
    files_per_batch: int | None = None,
    mixed_types: bool = False,
) -> None:
    """Stream the available daily files into a table of new rows, latest versions or daily counts.

    With --keep rows, column types may differ between files, and a new table is initialized from the Parquet
    dataset HISTORY, if given. Otherwise, all files must match the earliest file's types unless MIXED_TYPES is set.
    """
    source = _parquet_landing_source(spark, landing, prefix)
    stream_checkpoint = StreamCheckpoint(spark, checkpoint)
    if keep == "rows":
        drain_landing(
            source,
            AppendOnlyTable(spark, table),
            stream_checkpoint,
            history,
            files_per_batch,
        )
    elif (
        stream_df := stream_landing(
            source, stream_checkpoint, files_per_batch, mixed_types
        )
    ) is not None:
        (
            aggregates.keep_latest_bars
            if keep == "latest"
            else aggregates.count_daily_loads
        )(stream_df, table, stream_checkpoint)


def stream_csv(
    spark: SparkSession,
    *,
    landing: str,
    output: str,
    checkpoint: str,
    prefix: str = DEFAULT_PREFIX,
    files_per_batch: int | None = None,
) -> None:
    """Stream the available daily CSV files into tables of typed rows, rejected lines and counts."""
    source = landed.CsvFolder(spark, landing)
    sink = CsvIntake.under(spark, output)
    ingest_csv_folder(
        source,
        sink,
        StreamCheckpoint(spark, checkpoint),
        DailyFilePattern("csv", prefix),
        files_per_batch,
    )


def stream_candidates(
    spark: SparkSession,
    *,
    feed: str,
    metrics: str,
    master: str,
    table: str,
    checkpoint: str,
    min_volume: float = MIN_VOLUME,
) -> None:
    """Stream the available Parquet metrics files into a table of each ticker's candidate status."""
    stream_df = spark.readStream.schema(METRICS_SCHEMA).parquet(feed)
    reference_dfs = read_source(spark, metrics, METRICS_SCHEMA), read_source(
        spark, master, TICKER_MASTER_SCHEMA
    )
    aggregates.keep_candidates(
        stream_df,
        *reference_dfs,
        table,
        StreamCheckpoint(spark, checkpoint),
        min_volume,
    )


def stream_signal(
    spark: SparkSession,
    *,
    name: Literal[*SIGNAL_PROCESSORS],
    landing: str,
    bars: str,
    table: str,
    checkpoint: str,
    universe: str | None = None,
    prefix: str = DEFAULT_PREFIX,
    files_per_batch: int | None = None,
    mixed_types: bool = False,
) -> None:
    """Incrementally compute MACD, alerts, targets or training samples from daily files, resuming from BARS.

    All files must match the earliest file's column types unless MIXED_TYPES is set.
    """
    source = _parquet_landing_source(spark, landing, prefix)
    stream_checkpoint = StreamCheckpoint(spark, checkpoint)
    if (
        stream_df := stream_landing(
            source, stream_checkpoint, files_per_batch, mixed_types
        )
    ) is not None:
        universe_df = read_universe(spark, universe) if universe else None
        continue_history(
            SIGNAL_PROCESSORS[name](),
            stream_df,
            read_bars(spark, bars, origin=True),
            table,
            stream_checkpoint,
            universe_df,
        )


def query(
    spark: SparkSession,
    *,
    name: str | None = None,
    folder: str = ".",
    output: str | None = None,
) -> None:
    """Run a predefined query over a directory of market tables, or list the available queries."""
    queries = all_queries()
    if name is None:
        for query_name, query_fn in queries.items():
            print(f"{query_name:30}{query_fn.__doc__}")
    elif name not in queries:
        raise SystemExit(f"there is no query {name!r}; leave out --name to list them")
    else:
        _write_or_show(queries[name](spark, folder), output)


COMMANDS = [
    convert,
    merge,
    upsert,
    misfits,
    compact,
    versions,
    restore,
    append_metrics,
    reload,
    reopen,
    validate,
    publish,
    screen,
    block,
    matrix,
    extend_matrix,
    reconcile_matrix,
    frames,
    load_frames,
    windows,
    training_set,
    train,
    predict,
    nightly,
    stream_drops,
    stream_csv,
    stream_candidates,
    stream_signal,
    query,
]
