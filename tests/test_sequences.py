"""Tests for edge cases in frames, sliding windows and training samples, and for their storage."""

from collections import Counter
from math import log

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from barloom.jobs import sequences
from barloom.operators import frames
from barloom.operators.channels import BACKWARD_CHANNELS, CAUSAL_CHANNELS
from barloom.operators.sliding import sliding_windows
from barloom.schemas import BAR_SCHEMA, FRAME_ROW_SCHEMA
from barloom.session import create_local_df
from barloom.sources import footers
from barloom.sources.market import Market
from tests.compare import assert_same_rows
from tests.markets import make_date, make_series_df, generate_bars, write_rows


@pytest.fixture
def three_tickers(spark):
    return create_local_df(
        spark,
        generate_bars("A", range(7), 0)
        + generate_bars("B", range(6), 1)
        + generate_bars("C", range(2), 2),
        BAR_SCHEMA,
    )


def test_frames_remainders_and_labels(three_tickers):
    rows = (
        frames.build_frames(three_tickers, 3)
        .select("ticker", "frame_id", "is_remainder")
        .collect()
    )
    full_frame_counts = {
        (ticker, frame_id, False): 3 for ticker in "AB" for frame_id in (0, 1)
    }
    assert Counter(rows) == full_frame_counts | {("A", 2, True): 1}
    labelled_frames = (
        frames.training_set(three_tickers, 3).select("ticker", "frame_id").collect()
    )
    assert sorted(labelled_frames) == [("A", 0), ("A", 1), ("B", 0)]


def test_only_forward_alignment_leaks_label(spark):
    bars = make_series_df(spark, closeadj=[1, 2, 6, 24])
    (forward,), (backward,) = (
        frames.training_set(bars, 3).collect(),
        frames.training_set(bars, 3, BACKWARD_CHANNELS).collect(),
    )
    assert forward.y == backward.y == pytest.approx(log(4))
    assert [step[0] for step in forward.x] == pytest.approx([log(2), log(3), log(4)])
    assert [step[0] for step in backward.x] == pytest.approx([None, log(2), log(3)])


def test_causal_samples_have_no_lookahead(spark, odd_market):
    bars = Market(spark, odd_market).bars()
    assert_same_rows(
        frames.training_set(
            bars.where(f"date < '{make_date(600)}'"), 20, CAUSAL_CHANNELS
        ),
        frames.training_set(bars, 20, CAUSAL_CHANNELS).where(
            f"target_date < '{make_date(600)}'"
        ),
    )


def test_stored_frames_match_training_set_except_incomplete_frames(
    spark, odd_market, tmp_path
):
    bars = Market(spark, odd_market).bars()
    sequences.write_frames(bars, tmp_path, 20)
    stored_df = sequences.read_frames(spark, tmp_path, 20).where(
        "frame_id != 1 OR pos != 7"
    )
    assert_same_rows(
        frames.label_frames(stored_df, bars, 20),
        frames.training_set(bars, 20).where("frame_id != 1"),
    )
    assert frames.filter_complete_frames(stored_df, 20).where("frame_id = 1").isEmpty()


@pytest.mark.parametrize(
    ("include_last", "windows"), [(False, {2024: 2}), (True, {2024: 3, 2025: 1})]
)
def test_windows_do_not_cross_year_boundaries(spark, include_last, windows):
    warmup_days = range(20)
    later_days = [*range(400, 405), *range(800, 803), *range(1200, 1202)]
    bars = create_local_df(
        spark, generate_bars("A", [*warmup_days, *later_days], 0), BAR_SCHEMA
    )
    rows = sliding_windows(bars, 3, include_last).collect()
    assert Counter(row.year for row in rows if not row.is_remainder) == windows
    assert [(row.year, len(row.x)) for row in rows if row.is_remainder] == [(2026, 2)]


def test_rerun_overwrites_only_matching_window_size_partition(
    spark, three_tickers, tmp_path
):
    for bars, window_size in [
        (three_tickers, 2),
        (three_tickers, 3),
        (three_tickers.where("ticker = 'B'"), 3),
    ]:
        sequences.write_frames(bars, tmp_path, window_size)
    assert [
        sequences.read_frames(spark, tmp_path, window_size).count()
        for window_size in (2, 3)
    ] == [15, 6]


def test_corrupt_frame_files_are_skipped_and_reported(spark, three_tickers, tmp_path):
    sequences.write_frames(three_tickers, tmp_path, 3)
    partition_dir = tmp_path / "window_size=3/is_remainder=false"
    null_value_file = write_rows(
        partition_dir / "blank.parquet",
        [("BLANK", make_date(0), 0.0, 0.0, None)],
        FRAME_ROW_SCHEMA,
    )
    write_rows(
        partition_dir / "narrow.parquet",
        [("NARROW", make_date(0), 0.0, 0.0)],
        FRAME_ROW_SCHEMA[:4],
    )
    # Simulate corruption with a truncated file and an empty file.
    (partition_dir / "cut.parquet").write_bytes(
        (partition_dir / null_value_file).read_bytes()[:-20]
    )
    (partition_dir / "no bytes.parquet").touch()
    result = sequences.load_frames(spark, tmp_path, "table:frames", 3)
    assert (spark.table("frames").count(), result.table.row_count, result.tickers) == (
        13,
        13,
        3,
    )
    skip_reasons = {
        path.rpartition("/")[2]: reason for path, reason in result.skipped.collect()
    }
    assert skip_reasons.keys() == {"cut.parquet", "narrow.parquet", "no bytes.parquet"}
    assert skip_reasons["narrow.parquet"] == "lacks price_norm"


def test_partially_corrupt_frame_file_loads_no_rows(spark, tmp_path):
    partition_dir = tmp_path / "store/window_size=3/is_remainder=false"
    rows = [("A", make_date(day), 0.0, 0.0, day) for day in range(6)]
    arrow_table = pq.read_table(
        write_rows(tmp_path / "rows.parquet", rows, FRAME_ROW_SCHEMA)
    )
    write_rows(
        partition_dir / "sound.parquet",
        [("B", make_date(0), 0.0, 0.0, 1.0)],
        FRAME_ROW_SCHEMA,
    )
    pq.write_table(
        arrow_table,
        partition_dir / "broken.parquet",
        row_group_size=3,
        use_dictionary=False,
    )
    with open(partition_dir / "broken.parquet", "r+b") as file:
        file.seek(
            pq.read_metadata(partition_dir / "broken.parquet")
            .row_group(1)
            .column(4)
            .data_page_offset
        )
        # Simulate a corrupt data page in the second row group.
        file.write(b"\xff" * 20)
    result = sequences.load_frames(
        spark, tmp_path / "store", str(tmp_path / "table"), 3
    )
    assert [row.ticker for row in result.table.read().collect()] == ["B"]
    assert [row.problem for row in result.skipped.collect()] == ["cannot be decoded"]


def test_ticker_is_inferred_from_directory_name(spark, tmp_path):
    pdf = pd.DataFrame(
        {
            "date": pd.to_datetime([make_date(0)]),
            "log_return": 1.0,
            "volume_z": 0,
            "price_norm": np.nan,
        }
    )
    for subdir in [
        "BRK B/frames_1",
        "BRK B/remainders",
        "007/frames_1",
        "007/frames_2",
    ]:
        (tmp_path / "store" / subdir).mkdir(parents=True)
        pdf.to_parquet(tmp_path / "store" / subdir / "frame_000.parquet")
    result = sequences.load_frames(
        spark, tmp_path / "store", str(tmp_path / "table"), 1
    )
    assert sorted(result.table.read().collect()) == [
        (t, make_date(0), 1, 0, None) for t in ("007", "BRK B")
    ]


@pytest.mark.parametrize("has_arrow_access", [True, False])
def test_spark_job_count_does_not_scale_with_corrupt_files(
    spark, tmp_path, monkeypatch, has_arrow_access
):
    if not has_arrow_access:
        monkeypatch.setattr(footers, "_arrow_uri", lambda root: None)
    pdf = pd.DataFrame(
        {
            "date": [make_date(0), make_date(1)],
            "log_return": ["0", "1"],
            "volume_z": 0.0,
            "price_norm": None,
        }
    )

    def count_load_jobs(n_tickers):
        root = tmp_path / f"store {n_tickers}"
        for i in range(n_tickers):
            (frames_dir := root / f"T[{i}]%/frames_2").mkdir(parents=True)
            pdf.to_parquet(frames_dir / "frame_0.parquet")
            # Simulate corruption with a non-numeric value and an invalid Parquet file.
            pdf.assign(log_return=["0", "up"]).to_parquet(
                frames_dir / "frame_1.parquet"
            )
            (frames_dir / "frame_2.parquet").write_text("PAR1" * i + "?")
        spark.sparkContext.setJobGroup(str(root), "")
        result = sequences.load_frames(spark, root, f"{root}-table", 2)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert (result.table.row_count, result.tickers) == (2 * n_tickers, n_tickers)
        skip_counts = Counter(row.problem for row in result.skipped.collect())
        assert skip_counts == {
            "cannot be decoded": n_tickers,
            "has no readable rows": n_tickers,
        }
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(root)))

    assert count_load_jobs(25) < count_load_jobs(1) + 5


def test_existing_table_is_preserved_when_no_frame_file_loads(spark, tmp_path):
    existing_file = write_rows(
        tmp_path / "table/old.parquet",
        [("A", make_date(0), 0.0, 0.0, 1.0)],
        FRAME_ROW_SCHEMA,
    )
    with pytest.raises(FileNotFoundError):
        sequences.load_frames(spark, tmp_path / "store", str(tmp_path / "table"), 1)
    write_rows(
        tmp_path / "store/A/frames_1/frame_000.parquet", [], FRAME_ROW_SCHEMA[:2]
    )
    with pytest.raises(ValueError, match="could be loaded"):
        sequences.load_frames(spark, tmp_path / "store", str(tmp_path / "table"), 1)
    assert spark.read.parquet(existing_file).count() == 1


def test_training_set_is_read_as_float32(spark, tmp_path):
    spark.sql("SELECT array(array(0.1D)) AS x, 0.1D AS y").write.parquet(
        str(tmp_path / "wide")
    )
    float32_value = float(np.float32(0.1))
    assert sequences.read_training_set(spark, str(tmp_path / "wide")).collect() == [
        ([[float32_value]], float32_value)
    ]
