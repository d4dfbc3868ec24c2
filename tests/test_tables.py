"""Tests for atomic table commits and consistent reads across source formats."""

from functools import partial
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from barloom.models.linear import LinearModel
from barloom.models.store import load_model, save_model
from barloom.schemas import BAR_COLUMNS, BAR_SCHEMA, BAR_KEYS, METRICS_SCHEMA
from barloom.session import new_scratch_path, create_local_df
from barloom.sources import tables
from barloom.sources.bars import init_table_from_archive, read_bars, read_source
from barloom.sources.files import Location
from barloom.sources.parquet import write_parquet
from barloom.sources.tables import KeyedTable, AppendOnlyTable
from tests.markets import bar, make_date, make_timestamp, write_rows


def metrics(spark, **volume_by_ticker):
    return create_local_df(
        spark,
        [(ticker, make_date(0), volume) for ticker, volume in volume_by_ticker.items()],
        METRICS_SCHEMA,
    )


def volumes(df):
    return sorted((row.ticker, row.volumeavg1m) for row in df.collect())


def make_failing_df(spark):
    volume_expr = "if(id < 7, 1D, raise_error('made-up failure')) AS volumeavg1m"
    return spark.range(0, 8, numPartitions=8).selectExpr(
        "string(id) AS ticker", "current_date() AS date", volume_expr
    )


def test_table_reads_history_in_place(spark, tmp_path):
    history_path = write_rows(
        tmp_path / "history.parquet", [("A", make_date(0), 1.0)], METRICS_SCHEMA
    )
    table = AppendOnlyTable(spark, tmp_path / "table").create(
        METRICS_SCHEMA, history_path
    )
    snapshot_df = table.read()
    table.append(metrics(spark, B=2.0).select("volumeavg1m", "date", "ticker"))
    assert (
        volumes(snapshot_df) == volumes(spark.read.parquet(history_path)) == [("A", 1)]
    )
    assert volumes(
        AppendOnlyTable(spark, tmp_path / "table").create(METRICS_SCHEMA).read()
    ) == [("A", 1), ("B", 2)]


def test_append_once_is_idempotent_per_tag(spark, tmp_path):
    table = AppendOnlyTable(spark, tmp_path).create(METRICS_SCHEMA)
    loads = [
        table.append_once(metrics(spark, A=1.0), tag) for tag in ("s.1", "s.1", "s.11")
    ]
    assert loads[0] == loads[1] != loads[2]
    assert table.read().count() == 2


def test_invalid_table_operations_raise(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        AppendOnlyTable(spark, tmp_path / "table").read()
    table = AppendOnlyTable(spark, tmp_path / "table").create(METRICS_SCHEMA)
    with pytest.raises(ValueError, match="volumeavg1m"):
        table.append(metrics(spark, A=1.0).selectExpr(*BAR_KEYS, "1 AS volumeavg1m"))
    with pytest.raises(ValueError, match="no keys"):
        KeyedTable.open(spark, table.path)
    with pytest.raises(ValueError, match="holds other data"):
        AppendOnlyTable(spark, tmp_path).create(METRICS_SCHEMA)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, BAR_KEYS).replace(metrics(spark, A=1.0))
    for write in (table.upsert, table.replace):
        with pytest.raises(Exception, match="made-up failure"):
            write(make_failing_df(spark))
    table.upsert(metrics(spark, B=2.0))
    assert volumes(table.read()) == [("A", 1), ("B", 2)]


@pytest.mark.parametrize("target", ["folder", "partitions", "table:rewritten"])
def test_failed_overwrite_preserves_previous_dataset(spark, tmp_path, target):
    path = target if ":" in target else str(tmp_path / target)
    write = partial(
        write_parquet, path=path, partition_by=["ticker"] * (target == "partitions")
    )
    write(metrics(spark, A=1.0))
    with pytest.raises(Exception, match="made-up failure"):
        write(make_failing_df(spark))
    assert volumes(read_source(spark, path, METRICS_SCHEMA)) == [("A", 1)]
    assert volumes(write(metrics(spark, B=2.0)).read()) == [("B", 2)]


def test_failed_save_preserves_previous_model(spark, tmp_path, monkeypatch):
    def failing_write(df, path):
        write_parquet(make_failing_df(spark), path)

    save_model(spark, LinearModel(np.ones(3), 1.0, np.zeros(3)), str(tmp_path))
    monkeypatch.setattr("barloom.models.store.write_parquet", failing_write)
    with pytest.raises(Exception, match="made-up failure"):
        save_model(spark, LinearModel(np.ones(3), 2.0, np.zeros(3)), str(tmp_path))
    assert load_model(spark, str(tmp_path)).intercept == 1


def test_uncommitted_rows_are_not_visible(spark, tmp_path, monkeypatch):
    def raise_interrupted(*args):
        raise InterruptedError

    table = AppendOnlyTable(spark, tmp_path).create(METRICS_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "write_record", raise_interrupted)
        table.append_once(metrics(spark, A=1.0), "batch")
    assert table.read().isEmpty()
    table.append_once(metrics(spark, A=1.0), "batch")
    assert volumes(table.read()) == [("A", 1)]


def test_append_is_rejected_on_concurrent_commit(spark, tmp_path, monkeypatch):
    def write_with_concurrent_append(*args, **kwargs):
        monkeypatch.undo()
        AppendOnlyTable(spark, tmp_path).append(metrics(spark, B=2.0))
        return tables.write_parquet(*args, **kwargs)

    table = AppendOnlyTable(spark, tmp_path).create(METRICS_SCHEMA)
    monkeypatch.setattr(tables, "write_parquet", write_with_concurrent_append)
    with pytest.raises(RuntimeError, match="another job"):
        table.append(metrics(spark, A=1.0))
    assert volumes(table.read()) == [("B", 2)]


def test_upserts_deletions_and_compaction(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, BAR_KEYS).replace(
        metrics(spark, A=1.0, B=1.0, C=1.0, D=1.0)
    )
    table.upsert(metrics(spark, A=2.0, E=2.0))
    load = table.reconcile(
        table.read().where("ticker != 'D'"), metrics(spark, A=None, B=1.0, F=3.0)
    )
    assert table.log.receipt(load)["row_count"] == 4
    expected = [("A", None), ("B", 1), ("D", 1), ("F", 3)]
    assert volumes(table.read()) == expected
    assert len(table.compact()) == 3
    assert volumes(read_source(spark, str(tmp_path), METRICS_SCHEMA)) == expected


def test_read_bars_is_consistent_across_pandas_parquet_csv_and_catalog(spark, tmp_path):
    expected = [
        bar("007", -20000, lastupdated=make_timestamp(-20000, 0.25)),
        bar("A", 1, lastupdated=make_timestamp(1, 1e-6)),
    ]
    pdf = pd.DataFrame(expected, columns=BAR_COLUMNS).astype(
        {"date": "datetime64[ns]", "volume": "int64"}
    )
    pdf.to_parquet(tmp_path / "bars.parquet")
    pdf.to_csv(tmp_path / "bars.csv", index=False)
    read_bars(spark, str(tmp_path / "bars.csv")).createOrReplaceTempView("listed_bars")
    init_table_from_archive(
        AppendOnlyTable(spark, tmp_path / "adopted"),
        str(tmp_path / "bars.parquet"),
        BAR_SCHEMA,
    )
    for source in (
        tmp_path / "bars.parquet",
        tmp_path / "bars.csv",
        "table:listed_bars",
        tmp_path / "adopted",
    ):
        assert sorted(read_bars(spark, str(source)).collect()) == expected


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "x")
    second = new_scratch_path(spark, "x")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "x")
