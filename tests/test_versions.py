"""Tests that outputs are staged in a single write and then swapped in, and that previous versions can be restored."""

import pytest
from pyspark.sql import functions as F

from barloom.schemas import METRICS_SCHEMA
from barloom.sources.bars import read_source
from barloom.sources.parquet import RowCountError, write_parquet
from barloom.sources.universe import read_universe, write_universe
from barloom.sources.versions import get_version_store
from tests.test_tables import make_failing_df, metrics, volumes


@pytest.fixture(params=["folder", "table"])
def target(request, tmp_path):
    return (
        str(tmp_path / "out") if request.param == "folder" else f"table:{tmp_path.name}"
    )


def stored(spark, path):
    return volumes(read_source(spark, path, METRICS_SCHEMA))


def test_dataset_can_be_overwritten_in_place_and_restored(spark, target):
    write_parquet(metrics(spark, A=1.0), target)
    with pytest.raises(FileNotFoundError):
        get_version_store(spark, target).restore()
    write_parquet(
        read_source(spark, target, METRICS_SCHEMA).withColumn(
            "volumeavg1m", F.lit(2.0)
        ),
        target,
        buckets=2,
    )
    assert stored(spark, target) == [("A", 2)]
    for expected_volume in (1, 2):
        get_version_store(spark, target).restore()
        assert stored(spark, target) == [("A", expected_volume)]
    assert len(get_version_store(spark, target).earlier()) == 1


@pytest.mark.parametrize(
    "moves_that_fail", [{1}, {2}, {2, 3}], ids=["first", "second", "and-the-way-back"]
)
def test_previous_version_stays_readable_when_swap_fails(
    spark, target, monkeypatch, moves_that_fail
):
    store_cls = type(get_version_store(spark, target))
    move_counter = iter(range(1, 9))

    def flaky_move(store, *args, original_move=store_cls._move):
        if next(move_counter) in moves_that_fail:
            raise InterruptedError
        original_move(store, *args)

    write_parquet(metrics(spark, A=1.0), target)
    monkeypatch.setattr(store_cls, "_move", flaky_move)
    with pytest.raises(InterruptedError):
        write_parquet(metrics(spark, B=2.0), target)
    assert stored(spark, target) == [("A", 1)]
    write_parquet(metrics(spark, C=3.0), target)
    assert stored(spark, target) == [("C", 3)]


def test_row_count_mismatch_aborts_overwrite(spark, target):
    write_parquet(metrics(spark, A=1.0), target, expected_rows=1)
    with pytest.raises(RowCountError):
        write_parquet(metrics(spark, B=2.0), target, expected_rows=2)
    assert stored(spark, target) == [("A", 1)]
    assert get_version_store(spark, target)._labels() == []


def test_overwrite_runs_one_spark_job_and_writes_plain_parquet(spark, tmp_path):
    path = f"{tmp_path}/store/window_size=3"
    write_parquet(metrics(spark, A=1.0), path, partition_by=["ticker"])
    with pytest.raises(Exception, match="made-up failure"):
        write_parquet(make_failing_df(spark), path, partition_by=["ticker"])
    assert volumes(spark.read.parquet(path)) == [("A", 1)]
    spark.sparkContext.setJobGroup("rewrite", "")
    write_parquet(metrics(spark, B=2.0), path, partition_by=["ticker"])
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert volumes(spark.read.parquet(f"{tmp_path}/store")) == [("B", 2)]
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("rewrite")) == 1


def test_universe_can_be_filtered_in_place(spark, tmp_path):
    path = write_universe(metrics(spark, A=1.0, B=1.0), f"{tmp_path}/universe")
    write_universe(read_universe(spark, path).where("ticker = 'B'"), path)
    assert read_universe(spark, path).collect() == [("B",)]
