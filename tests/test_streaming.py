"""Tests that streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import shutil
from functools import partial

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barloom.operators.drops import filter_dated_files
from barloom.plans import streams_sql
from barloom.plans.ingest_sql import CONVERT_DAILY_CSV
from barloom.schemas import BAR_COLUMNS, BAR_SCHEMA, SOURCE_FILE_SCHEMA
from barloom.session import create_local_df
from barloom.sources.landing import DropFolder
from barloom.sources.market import TABLES, Market
from barloom.sources.tables import AppendOnlyTable
from barloom.streaming import aggregates, signals
from barloom.streaming.continuation import continue_history
from barloom.streaming.ingest import CsvIntake, append_daily_files, ingest_csv_lines
from barloom.streaming.progress import StreamCheckpoint
from tests.compare import assert_same_rows, run_sql
from tests.markets import (
    bar,
    make_date,
    file_name,
    make_timestamp,
    generate_bars,
    write_rows,
)


class FailingProgress(StreamCheckpoint):
    """Checkpoint that fails after the first micro-batch is written, but before Spark commits it."""

    def drain(self, stream, write_batch, mode="append"):
        def write_then_fail(batch_df, tag):
            write_batch(batch_df, tag)
            raise InterruptedError("made-up stop")

        super().drain(stream, write_then_fail, mode)


@pytest.fixture
def market(spark, odd_market):
    return Market(spark, odd_market)


@pytest.fixture
def in_pieces(market, tmp_path):
    """Run a streaming job over a table shuffled into three files, with a failure and restart after the first."""

    def run(table_name, job):
        arrow_table = pq.read_table(market.path(table_name))
        index_splits = np.array_split(
            np.random.default_rng(1).permutation(len(arrow_table)), 3
        )
        (tmp_path / "feed").mkdir()
        reader = market.spark.readStream.schema(TABLES[table_name]).option(
            "maxFilesPerTrigger", 1
        )
        stream = reader.parquet(f"{tmp_path}/feed")
        stream = filter_dated_files(stream) if table_name == "bar_drops" else stream
        for i, row_indices in enumerate(index_splits):
            pq.write_table(
                arrow_table.take(row_indices), tmp_path / f"feed/{i}.parquet"
            )
            if i == 0:
                with pytest.raises(StreamingQueryException, match="made-up stop"):
                    job(
                        stream,
                        progress=FailingProgress(market.spark, tmp_path / "progress"),
                    )
        return job(
            stream, progress=StreamCheckpoint(market.spark, tmp_path / "progress")
        )

    return run


def test_daily_files_are_appended_exactly_once(market, in_pieces):
    table = market.writable("daily_bars")
    in_pieces("bar_drops", partial(append_daily_files, table=table))
    appended_df = table.read_loads(SOURCE_FILE_SCHEMA).select("file_name", *BAR_COLUMNS)
    assert_same_rows(
        appended_df, run_sql(streams_sql.STREAM_DAILY_DROPS, market.folder)
    )


def test_csv_lines_are_ingested_exactly_once(market, in_pieces, tmp_path):
    intake = CsvIntake.under(market.spark, tmp_path / "intake")
    in_pieces(
        "drop_lines",
        partial(
            ingest_csv_lines,
            read_headers=lambda: market.listing("daily"),
            intake=intake,
        ),
    )
    expected_counts = run_sql(streams_sql.STREAM_CSV_INGEST, market.folder)
    assert_same_rows(intake.file_counts(), expected_counts)
    assert_same_rows(intake.accepted.read(), run_sql(CONVERT_DAILY_CSV, market.folder))
    assert intake.rejected.read().count() == sum(
        expected_counts["rejected_lines"].to_pylist()
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            aggregates.keep_latest_bars, streams_sql.STREAM_BAR_UPSERTS, id="latest"
        ),
        pytest.param(
            aggregates.count_daily_loads,
            streams_sql.STREAM_DAILY_LOAD_COUNTS,
            id="counts",
        ),
    ],
)
def test_streaming_bar_aggregates_match_batch(
    market, in_pieces, tmp_path, job, statement
):
    table = in_pieces("bar_drops", partial(job, path=tmp_path / "table"))
    assert_same_rows(table.read(), run_sql(statement, market.folder))


def test_candidates_from_metrics_feed_match_batch(market, in_pieces, tmp_path):
    _, master, history = market.screen_inputs()
    job = partial(
        aggregates.keep_candidates,
        history=history,
        master=master,
        path=tmp_path / "table",
    )
    assert_same_rows(
        in_pieces("metrics_feed", job).read(),
        run_sql(streams_sql.STREAM_METRICS_SCREEN, market.folder),
    )


@pytest.mark.parametrize(
    ("computation", "statement"),
    [
        pytest.param(signals.Macd(), streams_sql.STREAM_MACD, id="macd"),
        pytest.param(
            signals.ReversionAlerts(), streams_sql.STREAM_REVERSION_ALERTS, id="alerts"
        ),
        pytest.param(
            signals.MaturedTargets(), streams_sql.STREAM_MATURED_TARGETS, id="targets"
        ),
        pytest.param(
            signals.CompletedFrames(), streams_sql.STREAM_COMPLETED_FRAMES, id="frames"
        ),
    ],
)
def test_signals_match_batch_with_late_and_corrected_bars(
    market, in_pieces, tmp_path, computation, statement
):
    job = partial(
        continue_history,
        computation,
        history=market.table("daily_bars"),
        path=tmp_path / "table",
        universe=(
            market.table("watchlist")
            if isinstance(computation, signals.ReversionAlerts)
            else None
        ),
    )
    expected = run_sql(statement, market.folder)
    assert len(expected) > 0
    assert_same_rows(in_pieces("bar_drops", job).read(), expected)


def test_correction_retracts_alert_without_rereading_history(spark, tmp_path):
    rows = generate_bars("A", range(30), 0)
    history = spark.read.parquet(write_rows(tmp_path / "history/bars.parquet", rows))

    def ingest_and_get_alert_dates(day, new_bar):
        write_rows(tmp_path / "landing" / file_name(day), [new_bar])
        stream = DropFolder(spark, tmp_path / "landing").stream()
        checkpoint = StreamCheckpoint(spark, tmp_path / "progress")
        table = continue_history(
            signals.ReversionAlerts(), stream, history, tmp_path / "alerts", checkpoint
        )
        return [row.date for row in table.read().collect()]

    assert ingest_and_get_alert_dates(30, bar("A", 30, 1.0)) == [make_date(30)]
    shutil.rmtree(tmp_path / "history")
    assert (
        ingest_and_get_alert_dates(
            31, bar("A", 30, 50.0, lastupdated=make_timestamp(31))
        )
        == []
    )


@pytest.mark.parametrize(
    "computation",
    [
        signals.Macd(),
        signals.ReversionAlerts(5, -0.5),
        signals.MaturedTargets(),
        signals.CompletedFrames(7),
    ],
    ids=["macd", "alerts", "targets", "frames"],
)
def test_incremental_state_updates_match_single_run_without_rereading_old_loads(
    spark, tmp_path, computation
):
    rows = [
        *generate_bars("A", range(66), 0),
        *generate_bars("LATER", range(33, 66), 1),
        *generate_bars("GONE", range(35), 2),
    ]
    history = create_local_df(
        spark, [row for row in rows if row[1] < make_date(30)], BAR_SCHEMA
    )

    def run_stream(run_name):
        stream = DropFolder(spark, tmp_path / "landing").stream()
        checkpoint = StreamCheckpoint(spark, tmp_path / run_name)
        return continue_history(
            computation, stream, history, tmp_path / run_name / "result", checkpoint
        )

    for start_day, corrections in [
        (30, []),
        (42, []),
        (54, [bar("A", 50, 20.0, lastupdated=make_timestamp(70)), bar("GONE", 60)]),
    ]:
        new_rows = [
            row
            for row in rows
            if make_date(start_day) <= row[1] < make_date(start_day + 12)
        ]
        write_rows(tmp_path / "landing" / file_name(start_day), new_rows + corrections)
        for part_file in (
            (tmp_path / "stepwise/arrivals").glob("load=000000001-*/*.parquet")
            if corrections
            else ()
        ):
            part_file.write_text("never opened")
        incremental_table = run_stream("stepwise")
    assert_same_rows(incremental_table.read(), run_stream("at_once").read())


def test_late_files_newer_than_initial_high_water_mark_are_appended(spark, tmp_path):
    table = AppendOnlyTable(spark, tmp_path / "table").create(BAR_SCHEMA)
    table.append(create_local_df(spark, [bar("A", 2)], BAR_SCHEMA))
    for day in (5, 3, 1, 5):
        write_rows(tmp_path / "landing" / file_name(day), [bar("A", day)] * 2)
        stream = DropFolder(spark, tmp_path / "landing").stream()
        append_daily_files(
            stream, table, StreamCheckpoint(spark, tmp_path / "progress")
        )
    assert sorted(table.read().collect()) == [bar("A", day) for day in (2, 3, 5)]


def test_pandas_files_stream_with_explicit_source_schema(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    path = str(tmp_path / "landing" / file_name(0))
    pd.DataFrame([bar("A", 0)], columns=BAR_COLUMNS).astype(
        {"date": "datetime64[ns]"}
    ).to_parquet(path)
    stream = DropFolder(spark, tmp_path / "landing").stream(
        stored_as=spark.read.parquet(path).schema
    )
    table = AppendOnlyTable(spark, tmp_path / "table")
    append_daily_files(stream, table, StreamCheckpoint(spark, tmp_path / "progress"))
    assert table.read().collect() == [bar("A", 0)]


def test_streams_start_on_empty_landing_directory(spark, market, tmp_path):
    (tmp_path / "landing").mkdir()
    stream = DropFolder(spark, tmp_path / "landing").stream()
    history = market.table("daily_bars")
    macd_table = continue_history(
        signals.Macd(),
        stream,
        history,
        tmp_path / "macd",
        StreamCheckpoint(spark, tmp_path / "one"),
    )
    latest_table = aggregates.keep_latest_bars(
        stream, tmp_path / "latest", StreamCheckpoint(spark, tmp_path / "two")
    )
    assert macd_table.read().select("macd_hist").isEmpty()
    assert latest_table.read().select("deliveries").isEmpty()
