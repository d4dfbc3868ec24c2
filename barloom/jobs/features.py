"""Write feature blocks and the feature matrix as dated snapshots, and update a stored matrix."""

import datetime as dt
import logging
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.dates import is_after, parse_optional_date
from barloom.operators import blocks
from barloom.operators.panel import (
    get_current_histories,
    get_distinct_tickers,
    high_water_mark,
    drop_null_keys,
    restrict_to_universe,
    union_by_name,
)
from barloom.operators.profiles import MISSING_TARGETS_EXPR
from barloom.session import new_scratch_path, create_isolated_session
from barloom.sources.buckets import BUCKETED_JOIN_CONF
from barloom.sources.files import Location
from barloom.sources.parquet import (
    WriteResult,
    read_snapshot,
    snapshot_path,
    write_in_parts,
    write_parquet,
    write_snapshot,
)
from barloom.sources.tables import IS_NEW, LOAD, KeyedTable
from barloom.sources.universe import read_universe

log = logging.getLogger(__name__)

# Each part rescans the bars, so small inputs use a single part and the number of parts is capped.
BARS_PER_PART = 1_000_000
_MAX_PARTS = 6


@contextmanager
def _temporary_dir(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield the path of a new temporary directory and delete it on exit."""
    temp_dir = Location(spark, new_scratch_path(spark, label))
    try:
        yield temp_dir.path
    finally:
        temp_dir.remove()


def write_block(
    bars: DataFrame,
    block: blocks.Block,
    base_path: str,
    as_of: str | dt.date,
    num_buckets: int | None = None,
) -> WriteResult:
    """Compute a block from the current ``bars`` and overwrite its snapshot in ``<base_path>/<block name>``.

    Blocks with the same ``num_buckets`` can be joined without a shuffle. Bucketing adds no shuffle
    either, because it reuses the block's own shuffle by ticker.
    """
    metric_exprs = (
        {"rows_without_target": MISSING_TARGETS_EXPR} if block is blocks.TARGETS else {}
    )
    prepartitioned = bool(num_buckets)
    block_df = block(
        bars.repartition(num_buckets, "ticker") if prepartitioned else bars
    )
    result = write_snapshot(
        block_df,
        f"{base_path}/{block.name}",
        as_of,
        metric_exprs,
        num_buckets,
        prepartitioned,
    )
    log.info("wrote %s: %s", result.path, dict(result.figures))
    return result


def write_blocks(
    bars: DataFrame,
    base_path: str,
    as_of: str | dt.date,
    num_buckets: int | None = None,
) -> list[WriteResult]:
    """Write all six blocks concurrently. Each one reads ``bars``, so publish the bars first."""
    with ThreadPoolExecutor(len(blocks.BLOCKS)) as pool:
        return list(
            pool.map(
                lambda block: write_block(bars, block, base_path, as_of, num_buckets),
                blocks.BLOCKS.values(),
            )
        )


def _write_matrix_snapshot(
    matrix_df: DataFrame, base_path: str, as_of: str | dt.date
) -> tuple[WriteResult, dt.date | None]:
    result = write_snapshot(
        matrix_df, f"{base_path}/matrix", as_of, {"newest": "string(max(date))"}
    )
    log.info(
        "wrote %s: %d rows by %d columns",
        result.path,
        result.row_count,
        len(result.schema),
    )
    return result, parse_optional_date(result.figures["newest"])


def _warn_if_block_is_newer(
    first_block: DataFrame, matrix_max_date: dt.date | None
) -> None:
    _warn_if_latest_date_dropped(
        high_water_mark(first_block.where(is_after("date", matrix_max_date))),
        matrix_max_date,
    )


def _warn_if_latest_date_dropped(
    block_max_date: dt.date | None, matrix_max_date: dt.date | None
) -> None:
    if block_max_date and (matrix_max_date is None or block_max_date > matrix_max_date):
        log.warning(
            "the matrix lost the newest date: it ends on %s instead of %s",
            matrix_max_date,
            block_max_date,
        )


def write_matrix(
    bars: DataFrame,
    universe_file: str,
    base_path: str,
    as_of: str | dt.date,
    all_versions: bool = False,
) -> WriteResult:
    """Build the feature matrix from a universe's current bars and overwrite its snapshot in ``<base_path>/matrix``.

    Logs a warning, without failing, if tickers outside the universe have features for a later date.
    Set ``all_versions`` if ``bars`` includes superseded versions; they are dropped after the universe filter.
    """

    def get_ticker_histories(tickers: DataFrame) -> DataFrame:
        ticker_bars = restrict_to_universe(bars, tickers)
        return get_current_histories(ticker_bars) if all_versions else ticker_bars

    universe = read_universe(bars.sparkSession, universe_file)
    matrix_df = blocks.feature_matrix(get_ticker_histories(universe))
    result, max_date = _write_matrix_snapshot(matrix_df, base_path, as_of)
    # There are normally no later bars, which Parquet statistics confirm without reading any rows.
    later_bars = (drop_null_keys(bars) if all_versions else bars).where(
        is_after("date", max_date)
    )
    if high_water_mark(later_bars):
        # Materialize the tickers so that their size is known and a small set can be filtered at the scan.
        with _temporary_dir(bars.sparkSession, "ahead") as temp_dir:
            later_tickers = write_parquet(get_distinct_tickers(later_bars), temp_dir)
            _warn_if_block_is_newer(
                blocks.PRICE_ACTION(get_ticker_histories(later_tickers.read())),
                max_date,
            )
    return result


def read_blocks(
    spark: SparkSession, base_path: str, as_of: str | dt.date
) -> list[DataFrame]:
    """Read the six block snapshots for a date in an isolated session configured for bucketed joins."""
    session = create_isolated_session(spark, BUCKETED_JOIN_CONF)
    return [
        read_snapshot(session, f"{base_path}/{name}", as_of) for name in blocks.BLOCKS
    ]


def _merge_universe_blocks(block_dfs: list[DataFrame], universe_file: str) -> DataFrame:
    universe = read_universe(block_dfs[0].sparkSession, universe_file)
    return blocks.merge_blocks(
        [restrict_to_universe(block_df, universe) for block_df in block_dfs]
    )


def merge_stored_blocks(
    spark: SparkSession, universe_file: str, base_path: str, as_of: str | dt.date
) -> WriteResult:
    """Write the same matrix as ``write_matrix`` from the six blocks that ``write_block`` stored for that date.

    With matching bucket counts, each task streams six sorted files into one. Mismatched blocks are shuffled.
    """
    block_dfs = read_blocks(spark, base_path, as_of)
    result, max_date = _write_matrix_snapshot(
        _merge_universe_blocks(block_dfs, universe_file), base_path, as_of
    )
    _warn_if_block_is_newer(block_dfs[0], max_date)
    return replace(result, spark=spark)


def write_and_merge_blocks(
    published_bars: WriteResult,
    universe_file: str,
    base_path: str,
    as_of: str | dt.date,
) -> WriteResult:
    """Write and merge the blocks as ``write_blocks`` and ``merge_stored_blocks`` do, keeping only the matrix.

    The six blocks take many times the storage of their bars. To limit disk usage, ``published_bars`` is
    hash-partitioned by ticker, and each part's blocks are written, merged and deleted before the next part.
    """
    spark = published_bars.spark
    bars = published_bars.read()
    block_max_dates = []
    num_parts = min(_MAX_PARTS, published_bars.row_count // BARS_PER_PART + 1)

    def iter_merged_parts() -> Iterator[DataFrame]:
        for part in range(num_parts):
            with _temporary_dir(spark, "blocks") as temp_dir:
                write_blocks(
                    bars.where(f"pmod(xxhash64(ticker), {num_parts}) = {part}"),
                    temp_dir,
                    as_of,
                    published_bars.buckets,
                )
                block_dfs = read_blocks(spark, temp_dir, as_of)
                block_max_dates.append(high_water_mark(block_dfs[0]))
                yield _merge_universe_blocks(block_dfs, universe_file)

    with closing(iter_merged_parts()) as merged_parts:
        result = write_in_parts(
            spark, merged_parts, snapshot_path(f"{base_path}/matrix", as_of)
        )
    log.info(
        "wrote %s: %d rows by %d columns",
        result.path,
        result.row_count,
        len(result.schema),
    )
    _warn_if_latest_date_dropped(
        max(filter(None, block_max_dates), default=None), high_water_mark(result.read())
    )
    return result


def extend_matrix(
    matrix: KeyedTable, old_bars: DataFrame, new_bars: DataFrame, universe: DataFrame
) -> DataFrame:
    """Upsert the rows for ``new_bars`` into a matrix built from ``old_bars``, and fill in recent targets.

    Both inputs must be current bars, with each ticker's new bars dated after its old ones. Tickers added
    to the universe are backfilled in full, and tickers removed from it are deleted. Returns the inserted
    and updated rows, distinguished by ``is_new``.
    """
    existing_df = matrix.read()
    existing_tickers = get_distinct_tickers(existing_df).selectExpr(
        "ticker", "false AS is_new"
    )
    old_df = (
        restrict_to_universe(old_bars, universe)
        .join(existing_tickers, "ticker", "left")
        .fillna({"is_new": True})
    )
    new_df = restrict_to_universe(new_bars, universe).selectExpr("*", "true AS is_new")
    removed_df = existing_df.join(universe.select("ticker"), "ticker", "left_anti")
    load_id = matrix.upsert(
        blocks.get_changed_matrix_rows(union_by_name([old_df, new_df])),
        delete=removed_df,
    )
    return matrix.read(IS_NEW, LOAD).where(f"load = '{load_id}'").drop("load")


def _build_bucketed_matrix(
    bars: DataFrame, universe: DataFrame, num_buckets: int | None
) -> DataFrame:
    """Build a universe's matrix. If bucketed, repartition the bars before feature columns widen the rows."""
    bars = restrict_to_universe(bars, universe)
    return blocks.feature_matrix(
        bars.repartition(num_buckets, "ticker") if num_buckets else bars
    )


def rebuild_matrix(
    matrix: KeyedTable, bars: DataFrame, universe: DataFrame
) -> KeyedTable:
    """Replace the stored matrix with a full snapshot built from the current ``bars`` and ``universe``."""
    return matrix.replace(
        _build_bucketed_matrix(bars, universe, matrix.buckets), dealt=True
    )


def reconcile_matrix(
    matrix: KeyedTable, bars: DataFrame, universe: DataFrame
) -> DataFrame:
    """Sync a stored matrix with the current ``bars`` and ``universe`` after any change to either.

    A corrected bar affects every later average, so features are recomputed over full histories, but only
    rows that differ are inserted, updated or deleted. Returns the full matrix, with ``is_new`` set on the
    inserted rows.

    A bucketed full snapshot is compared with the new rows file by file, without shuffling either side,
    so ``compact`` a bucketed matrix between runs.
    """
    spark = matrix.log.spark
    recomputed_df = _build_bucketed_matrix(bars, universe, matrix.buckets)
    if matrix.buckets:
        with _temporary_dir(spark, "wanted") as temp_dir:
            staged = write_parquet(
                recomputed_df, f"{temp_dir}/rows", buckets=matrix.buckets, dealt=True
            )
            load_id = matrix.reconcile(
                matrix.read(), replace(staged, spark=spark).read()
            )
    else:
        load_id = matrix.reconcile(matrix.read(), recomputed_df)
    log.info("%d rows of the matrix changed", matrix.log.receipt(load_id)["row_count"])
    is_new_expr = f"(load = '{load_id}' AND is_new) IS TRUE AS is_new"
    return matrix.read(IS_NEW, LOAD).selectExpr("* EXCEPT (is_new, load)", is_new_expr)
