"""Tests that compacting an append-only table changes only its file layout. All data is synthetic."""

from math import inf, nan
from pathlib import Path

import pytest

from barloom.jobs import compaction, merge
from barloom.jobs.compaction import compact_table
from barloom.schemas import BAR_SCHEMA, BAR_KEYS, METRICS_SCHEMA, SOURCE_FILE_SCHEMA
from barloom.sources.files import Location
from barloom.sources.landing import DropFolder
from barloom.sources.parquet import RowCountError
from barloom.sources.tables import KeyedTable, AppendOnlyTable
from tests.compare import assert_same_rows
from tests.markets import bar, make_date, file_name, write_rows
from tests.test_tables import metrics, volumes


def list_data_files(table):
    return sorted(Path(table.path).glob("load=*/*.parquet"))


@pytest.fixture
def three_loads(spark, tmp_path):
    table = AppendOnlyTable(spark, tmp_path / "table").create(METRICS_SCHEMA)
    for ticker in "ABC":
        table.append_once(
            metrics(spark, **{ticker: 1.0}).coalesce(1), f"batch.{ticker}"
        )
    return table


def test_compaction_preserves_rows_lineage_watermark_and_merged_files(spark, tmp_path):
    history = write_rows(tmp_path / "old.parquet", [bar("A", 2)] * 2)
    landing = DropFolder(spark, tmp_path / "landing")
    table = AppendOnlyTable(spark, tmp_path / "table").create(BAR_SCHEMA, history)
    # The last file is dated later than its rows, so only its recorded file name prevents it from being merged again.
    for file_day, row_day in [(3, 3), (4, 4), (9, 5)]:
        write_rows(
            landing.path / file_name(file_day),
            [bar(None, row_day, nan), bar("A", row_day, inf, lastupdated=None)],
        )
        merge.merge_daily_files(table, landing)
    rows_before = table.read(SOURCE_FILE_SCHEMA).toArrow()

    assert compact_table(table) == compaction.CompactionResult(
        4, 2, 8, 8, superseded=[]
    )
    (compacted_file,) = list_data_files(table)
    reopened_table = AppendOnlyTable(spark, table.path)
    assert_same_rows(reopened_table.read(SOURCE_FILE_SCHEMA), rows_before)
    assert compact_table(reopened_table) == compaction.CompactionResult(
        2, 2, 8, 8, superseded=[]
    )
    assert list_data_files(table) == [compacted_file]

    write_rows(landing.path / file_name(6), [bar("A", 5), bar("A", 6)])
    report = merge.merge_daily_files(reopened_table, landing)
    assert (
        report.mark,
        [file.name for file in report.files],
        report.appended_rows,
    ) == (make_date(5), [file_name(6)], 1)


def test_compaction_targets_file_size_and_skips_large_files(spark, tmp_path):
    table = AppendOnlyTable(spark, tmp_path).create(METRICS_SCHEMA)
    skewed_df = spark.range(0, 20_000, numPartitions=8).selectExpr(
        "'HOT' ticker", "current_date() date", "rand(1) v"
    )
    for _ in range(2):
        table.append(skewed_df.toDF(*METRICS_SCHEMA.names))
    first_run = compact_table(table, file_bytes=100_000)
    large_files = list_data_files(table)
    assert (first_run.files_before, first_run.files_after, first_run.rows_after) == (
        16,
        4,
        40_000,
    )
    assert all(50_000 < file.stat().st_size < 110_000 for file in large_files)

    for ticker in "AB":
        table.append(metrics(spark, **{ticker: 1.0}))
    second_run = compact_table(table, file_bytes=100_000)
    assert (second_run.files_after, second_run.rows_after) == (5, 40_002)
    assert set(large_files) < set(list_data_files(table))


def test_superseded_loads_from_other_runs_are_reported_but_not_deleted(
    spark, three_loads
):
    load_paths = sorted(map(three_loads.path_of, three_loads.loads()))
    assert (
        compact_table(AppendOnlyTable(spark, three_loads.path)).superseded == load_paths
    )
    for file in list_data_files(three_loads)[:3]:
        file.write_text("never opened")
    assert volumes(three_loads.read()) == [("A", 1), ("B", 1), ("C", 1)]


def test_batch_retry_is_idempotent_after_compaction(spark, three_loads):
    compact_table(three_loads)
    three_loads.append_once(metrics(spark, C=1.0), "batch.C")
    assert three_loads.read().count() == 3


@pytest.mark.parametrize("step", ["write_record", "remove"])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, three_loads, monkeypatch, step
):
    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, step, raise_interrupted)
        compact_table(three_loads)
    assert volumes(AppendOnlyTable(spark, three_loads.path).read()) == [
        ("A", 1),
        ("B", 1),
        ("C", 1),
    ]
    retry_result = compact_table(three_loads)
    assert (retry_result.files_after, retry_result.rows_after) == (1, 3)


def test_compaction_is_not_committed_on_row_count_mismatch(three_loads, monkeypatch):
    monkeypatch.setattr(compaction, "sort_into_ranges", lambda df, *args: df.limit(2))
    with pytest.raises(RowCountError):
        compact_table(three_loads)
    assert three_loads.read().count() == 3


def test_compaction_handles_empty_table_and_rejects_keyed_table(spark, tmp_path):
    table = AppendOnlyTable(spark, tmp_path / "empty").create(METRICS_SCHEMA)
    assert compact_table(table) == compaction.CompactionResult(
        0, 0, 0, 0, superseded=[]
    )
    for _ in range(2):
        table.append(metrics(spark))
    assert compact_table(table) == compaction.CompactionResult(
        2, 1, 0, 0, superseded=[]
    )
    with pytest.raises(ValueError, match="append-only"):
        compact_table(
            KeyedTable(spark, tmp_path / "keyed", BAR_KEYS).create(METRICS_SCHEMA).log
        )
