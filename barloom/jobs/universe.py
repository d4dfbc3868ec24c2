"""Publish the screened universe and its price history."""

import datetime as dt
import logging
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation

from barloom.functions.columns import to_named_columns
from barloom.operators.panel import sort_panel
from barloom.operators.screen import (
    DEFAULT_SCREEN,
    ScreenCriteria,
    screen_candidates,
    get_universe_bars,
    with_trading_days,
)
from barloom.sources.parquet import WriteResult, snapshot_path, write_snapshot
from barloom.sources.universe import read_universe, write_universe

log = logging.getLogger(__name__)

# Only a label for the outputs: the screen filters on liquidity, not market capitalisation.
DEFAULT_BUCKET = "midcap_and_up"


@dataclass(frozen=True)
class ScreenedUniverse:
    """The universe's output path and the ticker count at each stage of the screen."""

    path: str
    candidates: int
    passed: int


def publish_universe(
    bars: DataFrame,
    master: DataFrame,
    metrics: DataFrame,
    base_path: str,
    as_of: str | dt.date,
    screen: ScreenCriteria = DEFAULT_SCREEN,
) -> ScreenedUniverse:
    """Write the tickers that pass the screen as CSV, overwriting the ``as_of`` snapshot in ``base_path``."""
    path = snapshot_path(base_path, as_of)
    candidates_df = screen_candidates(master, metrics, screen.min_volume)
    has_min_history = f"trading_days >= {screen.min_days}"
    observation = Observation()
    observed_df = with_trading_days(candidates_df, bars, screen.start).observe(
        observation,
        *to_named_columns(candidates="count(*)", passed=f"count_if({has_min_history})"),
    )
    universe = ScreenedUniverse(
        write_universe(observed_df.where(has_min_history), path), **observation.get
    )
    log.info(
        "%d of %d candidates have enough history", universe.passed, universe.candidates
    )
    return universe


def run_screen(
    bars: DataFrame,
    master: DataFrame,
    metrics: DataFrame,
    output: str,
    as_of: str | dt.date,
    screen: ScreenCriteria = DEFAULT_SCREEN,
    bucket: str = DEFAULT_BUCKET,
) -> tuple[ScreenedUniverse, WriteResult]:
    """Publish the universe and its bars since the screen's start date, sorted by ticker and date.

    They are written as dated snapshots under ``<output>/<bucket>/universe`` and ``<output>/<bucket>/bars``.
    """
    if not re.fullmatch(r"[^\W_][\w-]*", bucket):
        raise ValueError(
            f"a bucket is named with letters, digits, '-' and '_', got {bucket!r}"
        )
    universe = publish_universe(
        bars, master, metrics, f"{output}/{bucket}/universe", as_of, screen
    )
    history_df = get_universe_bars(
        bars,
        read_universe(bars.sparkSession, universe.path),
        universe.passed,
        screen.start,
    )
    extract = write_snapshot(sort_panel(history_df), f"{output}/{bucket}/bars", as_of)
    log.info("wrote %d bars to %s", extract.row_count, extract.path)
    return universe, extract
