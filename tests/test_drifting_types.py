"""Tests for type drift: daily files are cast to the table schema and cast failures are reported. All data is synthetic."""

import datetime as dt
import json
from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import LongType

from barloom.functions.casts import checked_cast
from barloom.jobs import merge
from barloom.jobs.compaction import compact_table
from barloom.jobs.convert import convert_daily_files
from barloom.schemas import BAR_COLUMNS, BAR_SCHEMA, BAR_KEYS, build_schema
from barloom.session import create_local_df
from barloom.sources.landing import ConvertedDrops, DropFolder, read_csv_folder
from barloom.sources.tables import KeyedTable, AppendOnlyTable
from barloom.streaming.aggregates import keep_latest_bars
from barloom.streaming.ingest import drain_landing, stream_landing
from barloom.streaming.progress import StreamCheckpoint
from barloom.streaming.retyping import RetypedDrops
from tests.compare import assert_same_rows
from tests.markets import HEADER, bar, file_name, make_timestamp, write_rows
from tests.test_streaming import FailingProgress

LOSSY_CAST = object()

# This local time does not exist in New York because it falls in the daylight saving time gap.
DST_GAP_TIMESTAMP = dt.datetime(2024, 3, 10, 2, 30, 0, 5)

CAST_CASES = [
    ("9007199254740992L", "double", 2.0**53),
    ("9007199254740993L", "double", LOSSY_CAST),
    ("0.1F", "double", float(np.float32(0.1))),
    ("float('-inf')", "double", -inf),
    ("0.1D", "float", LOSSY_CAST),
    ("7D", "bigint", 7),
    ("7.5D", "bigint", LOSSY_CAST),
    ("double('NaN')", "bigint", LOSSY_CAST),
    ("1.25BD", "double", 1.25),
    ("bigint(NULL)", "double", None),
    ("NULL", "date", None),
    ("' 1e3 '", "double", 1000.0),
    ("'N/A'", "bigint", None),
    ("string(NULL)", "bigint", None),
    ("'many'", "double", LOSSY_CAST),
    ("7", "string", "7"),
    ("'2024-03-10T02:30:00.000005'", "timestamp_ntz", DST_GAP_TIMESTAMP),
    ("'2024-03-10 04:30:00.000005+02:00'", "timestamp_ntz", DST_GAP_TIMESTAMP),
    ("TIMESTAMP '2024-03-10 02:30:00.000005Z'", "timestamp_ntz", DST_GAP_TIMESTAMP),
    ("1710037800000005000L", "timestamp_ntz", DST_GAP_TIMESTAMP),
    ("TIMESTAMP '2024-03-10 00:00:00Z'", "date", DST_GAP_TIMESTAMP.date()),
    ("'2024-03-10'", "date", DST_GAP_TIMESTAMP.date()),
    ("'2024-02-30'", "date", LOSSY_CAST),
    ("'2024'", "date", LOSSY_CAST),
    ("1D", "date", LOSSY_CAST),
    ("array(1)", "double", LOSSY_CAST),
    ("array(1)", "array<bigint>", [1]),
]


def write_file_with_types(path, rows, **columns):
    """Write a daily Parquet file, overriding or adding ``columns`` with their own values and types."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(dict(zip(BAR_COLUMNS, map(list, zip(*rows)))) | columns), path
    )


def test_checked_cast_is_lossless_or_flagged_regardless_of_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    source_df = spark.range(1).selectExpr(
        *(f"{value} AS v{i}" for i, (value, _, _) in enumerate(CAST_CASES))
    )
    casts = [
        checked_cast(*column, target_type)
        for column, (_, target_type, _) in zip(source_df.dtypes, CAST_CASES)
    ]
    actual = source_df.selectExpr(
        *(f"struct({cast.value}, {cast.is_unfit or 'false'})" for cast in casts)
    ).first()
    assert [
        {True: LOSSY_CAST, False: value}[is_lossy] for value, is_lossy in actual
    ] == [case[2] for case in CAST_CASES]


@pytest.mark.parametrize("files_per_batch", [None, 2])
def test_stream_ingests_mixed_type_files_exactly_once(spark, tmp_path, files_per_batch):
    landing_dir = tmp_path / "landing"
    write_file_with_types(
        landing_dir / file_name(3),
        [bar("A", 3), bar("A", 3), bar("A", 2)],
        volume=[7, 7, 7],
    )
    write_file_with_types(
        landing_dir / file_name(4),
        [bar("A", 4), bar("B", 4, nan)],
        close=pa.array([0.1, nan], pa.float32()),
    )
    write_file_with_types(
        landing_dir / file_name(5),
        [bar("A", 5), bar("B", 5)],
        lastupdated=[make_timestamp(5, 0.25).isoformat(), "soon"],
    )
    for part in ("one", "two [2]", "three"):
        write_file_with_types(
            landing_dir / file_name(6) / f"{part}.parquet", [bar("A", 6)], volume=[None]
        )
    (landing_dir / file_name(1)).write_text("never opened")

    landing = DropFolder(spark, landing_dir)
    history = write_rows(tmp_path / "old.parquet", [bar("A", 2)])
    table = AppendOnlyTable(spark, tmp_path / "table")
    with pytest.raises(StreamingQueryException, match="made-up stop"):
        drain_landing(
            landing,
            table,
            FailingProgress(spark, tmp_path / "progress"),
            history,
            files_per_batch,
        )
    for _ in range(2):
        drain_landing(
            landing,
            table,
            StreamCheckpoint(spark, tmp_path / "progress"),
            history,
            files_per_batch,
        )
    compact_table(table)

    float32_bar = (*bar("A", 4)[:5], float(np.float32(0.1)), *bar("A", 4)[6:])
    expected = [bar("A", 2), bar("A", 3, volume=7.0), float32_bar, bar("B", 4, nan)]
    expected += [
        bar("A", 5, lastupdated=make_timestamp(5, 0.25)),
        bar("A", 6, volume=None),
    ]
    assert_same_rows(table.read(), create_local_df(spark, expected, BAR_SCHEMA))
    (cast_failure,) = merge.misfit_values(table).collect()
    assert cast_failure[:4] == (file_name(5), "lastupdated", "soon", "timestamp_ntz")
    assert json.loads(cast_failure.row)["ticker"] == "B"


def test_invalid_value_in_extra_column_rejects_only_its_row(spark, tmp_path, caplog):
    table = AppendOnlyTable(spark, tmp_path / "table").create(
        build_schema(BAR_SCHEMA, lots=LongType())
    )
    bar_csv = ",".join(map(str, bar("A", 3)))
    (tmp_path / file_name(3, "csv")).write_text(
        f"{HEADER},lots\n{bar_csv},7\n{bar_csv},seven\n"
    )
    converted = ConvertedDrops(spark, f"{tmp_path}/converted")
    convert_daily_files(
        read_csv_folder(spark, str(tmp_path)), converted.path, f"{tmp_path}/bad"
    )
    assert merge.merge_daily_files(table, converted).misfit_values == 1
    assert table.read().collect() == [(*bar("A", 3), 7)]
    assert merge.misfit_values(table).first()[:3] == (
        file_name(3, "csv"),
        "lots",
        "seven",
    )
    assert f"1 rows of {file_name(3, 'csv')} whose lots" in caplog.text


def test_upsert_preserves_extra_columns(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    write_file_with_types(
        landing_dir / file_name(3), [bar("A", 3)], volume=[7], **{"the venue": ["X"]}
    )
    corrected_bar = bar("A", 3, lastupdated=make_timestamp(4))
    write_file_with_types(
        landing_dir / file_name(4),
        [corrected_bar, bar("B", 4)],
        volume=["1003", "?"],
        **{"the venue": ["Y", "Z"]},
    )
    table = KeyedTable(spark, tmp_path / "table", BAR_KEYS)
    assert merge.upsert_daily_files(table, DropFolder(spark, landing_dir)) == 1
    assert table.read().collect() == [(*corrected_bar, "Y")]
    assert merge.misfit_values(table.log).first().value == "?"


def test_streaming_aggregation_processes_mixed_types_exactly_once_after_restart(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    checkpoint = StreamCheckpoint(spark, tmp_path / "progress")
    landing = DropFolder(spark, landing_dir)
    write_file_with_types(
        landing_dir / file_name(3),
        [bar("A", 3), bar("A", 3), bar("B", 3)],
        volume=[7, 7, 7],
    )
    assert RetypedDrops(landing, checkpoint).misfit_values().isEmpty()
    with pytest.raises(StreamingQueryException, match="made-up stop"):
        RetypedDrops(landing, FailingProgress(spark, tmp_path / "progress")).catch_up()
    keep_latest_bars(
        stream_landing(landing, checkpoint, mixed_types=True),
        f"{tmp_path}/latest",
        checkpoint,
    )

    write_file_with_types(
        landing_dir / file_name(4),
        [bar("A", 3, volume=7.5), bar("B", 3)],
        lastupdated=[str(make_timestamp(9)), "soon"],
    )
    latest_df = keep_latest_bars(
        stream_landing(landing, checkpoint), f"{tmp_path}/latest", checkpoint
    ).read()
    actual = latest_df.select("ticker", "volume", "file_name", "deliveries").collect()
    assert sorted(actual) == [("A", 7.5, file_name(4), 3), ("B", 7.0, file_name(3), 1)]
    (cast_failure,) = RetypedDrops(landing, checkpoint).misfit_values().collect()
    assert cast_failure[:3] == (file_name(4), "lastupdated", "soon")


def test_enabling_mixed_types_requires_new_checkpoint(spark, tmp_path):
    write_file_with_types(tmp_path / "landing" / file_name(3), [bar("A", 3)])
    landing = DropFolder(spark, tmp_path / "landing")
    checkpoint = StreamCheckpoint(spark, tmp_path / "progress")
    stream_landing(landing, checkpoint)
    with pytest.raises(ValueError, match="new checkpoint"):
        stream_landing(landing, checkpoint, mixed_types=True)
