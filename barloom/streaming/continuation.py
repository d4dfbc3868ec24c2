"""Streaming jobs that incrementally extend a per-ticker computation from the stored history.

The history is read once, on the first run, and reduced to a state snapshot: the few rows per ticker that later
bars depend on. Streamed bars are logged, and the state is rolled forward over them about once per week of bar
dates. Each batch starts from the latest snapshot before its earliest bar, recomputes only its own tickers, and
writes only the result rows that changed. Late or corrected bars are therefore fully applied, and the cost of a
batch depends on how late its data is, not on the age of the stream or the length of the history.
"""

import datetime as dt
from collections.abc import Sequence
from itertools import takewhile
from typing import Protocol

from pyspark.sql import DataFrame

from barloom.functions.dates import date_literal, is_after, parse_optional_date
from barloom.operators.drops import filter_after_watermark
from barloom.operators.panel import (
    current_bars,
    get_distinct_tickers,
    high_water_mark,
    get_latest_versions,
    restrict_to_universe,
)
from barloom.schemas import BAR_KEYS
from barloom.sources.tables import KeyedTable, AppendOnlyTable, parse_load_tag
from barloom.streaming.progress import StreamCheckpoint

_ROLL_FORWARD_AFTER = dt.timedelta(days=7)


class IncrementalComputation(Protocol):
    """A computation that can resume from state captured at the end of a history.

    ``settled_on`` names the result column with the date of the last bar that a row depends on.
    """

    inputs: Sequence[str]
    keys: Sequence[str]
    settled_on: str

    def carry(self, bars: DataFrame) -> DataFrame:
        """Reduce the current ``bars`` to a bounded number of state rows per ticker."""

    def resume(self, df: DataFrame) -> DataFrame:
        """Compute the results for new bars, given state rows and the bars flagged ``is_new``."""

    def advance(self, df: DataFrame) -> DataFrame:
        """Return the state after the last bar in ``df``, which has the same form as the input to ``resume``."""


class _StateLogs:
    """A stream's input log and its dated state snapshots. Both are tagged by batch."""

    def __init__(
        self,
        computation: IncrementalComputation,
        carried: AppendOnlyTable,
        input_log: AppendOnlyTable,
    ) -> None:
        self._computation = computation
        self._carried = carried
        self._arrivals = input_log

    def record(self, bars: DataFrame, tag: str) -> dict:
        """Log a batch idempotently. Its receipt holds its ``earliest`` date and the running max date, ``reach``."""
        if load := self._arrivals.load_tagged(tag):
            return self._arrivals.receipt(load)
        previous_max_date = date_literal(
            next(self._arrivals.newest_receipts(), {}).get("reach")
        )
        date_metrics = {
            "earliest": "string(min(date))",
            "reach": f"string(greatest(max(date), {previous_max_date}))",
        }
        return self._arrivals.append(bars, tag, measure=date_metrics)

    def last_sound_start(self) -> dict:
        """Return the receipt of the latest state snapshot that has not been invalidated by late data."""
        state_load_by_tag = {
            parse_load_tag(load): load for load in self._carried.loads()
        }
        earliest_date = str(dt.date.max)
        for batch_receipt in self._arrivals.newest_receipts():
            earliest_date = min(
                earliest_date, batch_receipt["earliest"] or earliest_date
            )
            load = state_load_by_tag.get(parse_load_tag(batch_receipt["load"]))
            if load and self._carried.receipt(load)["through"] < earliest_date:
                return self._carried.receipt(load)
        return self._carried.receipt(self._carried.loads()[0])

    def batches_after(self, state_receipt: dict) -> list[str]:
        """Return the input loads, newest first, back to the first one with a bar dated after the state snapshot."""
        state_date = state_receipt["through"] or ""
        return [
            x["load"]
            for x in takewhile(
                lambda x: (x["reach"] or "") > state_date,
                self._arrivals.newest_receipts(),
            )
        ]

    def rows_from(self, state_receipt: dict) -> DataFrame:
        """Union a state snapshot with the current version of every later bar, flagging those bars ``is_new``."""
        input_df = self._arrivals.read_only(self.batches_after(state_receipt)).drop(
            "load"
        )
        new_bars_df = current_bars(
            input_df.where(
                is_after("date", parse_optional_date(state_receipt["through"]))
            )
        )
        new_bars_df = new_bars_df.selectExpr(
            *BAR_KEYS, *self._computation.inputs, "true AS is_new"
        )
        state_df = self._carried.read_load(state_receipt["load"]).selectExpr(
            "*", "false AS is_new"
        )
        return state_df.unionByName(new_bars_df, allowMissingColumns=True)

    def start_before(self, date: dt.date, tag: str) -> dict:
        """Return the receipt of a state snapshot ending shortly before ``date``, rolling state forward if needed."""
        state_receipt = self.last_sound_start()
        if (
            date - (parse_optional_date(state_receipt["through"]) or dt.date.min)
            <= _ROLL_FORWARD_AFTER
        ):
            return state_receipt
        state_df = self._computation.advance(
            self.rows_from(state_receipt).where(f"date < {date_literal(date)}")
        )
        return self._carried.append(
            state_df, tag, notes={"through": str(date - dt.timedelta(days=1))}
        )


def continue_history(
    computation: IncrementalComputation,
    drops: DataFrame,
    history: DataFrame,
    path: str,
    progress: StreamCheckpoint,
    universe: DataFrame | None = None,
) -> KeyedTable:
    """Incrementally update the table at ``path`` from the streamed ``drops`` dated after ``history``."""
    spark = progress.spark
    cutoff_date = progress.mark(lambda: high_water_mark(history))

    def apply_universe_filter(df: DataFrame) -> DataFrame:
        return df if universe is None else restrict_to_universe(df, universe)

    state_log = AppendOnlyTable(spark, f"{progress.folder.path}/carried")
    if not state_log.loads():
        history_bars_df = current_bars(
            history.where(f"NOT {is_after('date', cutoff_date)}")
        )
        state_df = computation.carry(
            apply_universe_filter(history_bars_df).selectExpr(
                *BAR_KEYS, *computation.inputs
            )
        )
        state_log.create(state_df.schema).append(
            state_df, notes={"through": cutoff_date}
        )

    stream_df = filter_after_watermark(drops, cutoff_date).selectExpr(
        *BAR_KEYS, *computation.inputs, "lastupdated", "file_date"
    )
    input_log = AppendOnlyTable(spark, f"{progress.folder.path}/arrivals").create(
        stream_df.schema
    )
    logs = _StateLogs(computation, state_log, input_log)
    result_table = KeyedTable(spark, path, computation.keys)
    if not result_table.log.exists():
        result_table.create(
            computation.resume(logs.rows_from(logs.last_sound_start())).schema
        )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        batch_receipt = logs.record(
            apply_universe_filter(get_latest_versions(batch_df)), tag
        )
        if not batch_receipt["earliest"]:
            return
        state_receipt = logs.start_before(
            parse_optional_date(batch_receipt["earliest"]), tag
        )
        affected_tickers_df = get_distinct_tickers(
            input_log.read_load(batch_receipt["load"])
        )
        recomputed_df = computation.resume(
            restrict_to_universe(logs.rows_from(state_receipt), affected_tickers_df)
        )
        recent_df = result_table.read_updated(
            {parse_load_tag(load) for load in logs.batches_after(state_receipt)}
        )
        provisional_df = recent_df.where(
            is_after(
                computation.settled_on, parse_optional_date(state_receipt["through"])
            )
        )
        result_table.reconcile(
            restrict_to_universe(provisional_df, affected_tickers_df),
            recomputed_df,
            tag,
        )

    progress.drain(stream_df, process_batch)
    return result_table
