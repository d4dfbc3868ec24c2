"""Test that converted files stay in sync with the landing folder across runs. All file contents are synthetic."""

import os

import pytest

from barloom.jobs.convert import ConversionHistory, convert_new_files
from barloom.sources.files import Location
from barloom.sources.landing import CsvFolder, read_csv_folder
from barloom.streaming.ingest import CsvIntake, ingest_csv_folder
from barloom.streaming.progress import StreamCheckpoint
from tests.markets import bar, make_date, file_name
from tests.test_ingest import to_csv_text


@pytest.fixture
def land(tmp_path):
    """Return a function that writes a daily file to the landing folder with a strictly increasing mtime."""
    (tmp_path / "landing").mkdir()
    mtimes = iter(range(1, 100))

    def write_daily_file(day, text):
        path = tmp_path / "landing" / file_name(day, "csv")
        path.write_text(text)
        os.utime(path, (0, next(mtimes)))

    return write_daily_file


@pytest.fixture
def convert(spark, tmp_path):
    folder = CsvFolder(spark, f"{tmp_path}/landing")
    return lambda **options: convert_new_files(
        folder, f"{tmp_path}/out", f"{tmp_path}/bad", **options
    )


@pytest.fixture
def stored(spark, tmp_path):
    def read_converted_rows():
        df = ConversionHistory(spark, f"{tmp_path}/out").read()
        return sorted(df.select("file_date", "ticker", "run_number").collect())

    return read_converted_rows


def test_only_new_and_redelivered_files_are_converted(land, convert, stored, tmp_path):
    for day in range(4):
        land(day, to_csv_text(bar("OLD", day), ["cut"]))
    convert()
    land(1, to_csv_text(bar("NEW", 1), ["cot"]))
    land(2, "")
    land(3, to_csv_text())
    land(4, to_csv_text(bar("NEW", 4)))
    second_run = convert()
    assert second_run.converted_dates == [str(make_date(day)) for day in (1, 3, 4)]
    assert second_run.failed_files == {file_name(2, "csv"): "no_header"}
    assert sorted(row.line for row in second_run.rejected.read().collect()) == [
        "cot",
        "cut",
    ]
    assert stored() == [
        (make_date(0), "OLD", 1),
        (make_date(1), "NEW", 2),
        (make_date(2), "OLD", 1),
        (make_date(4), "NEW", 2),
    ]

    files_before = set(tmp_path.rglob("*"))
    assert convert() is None
    assert set(tmp_path.rglob("*")) == files_before
    convert(again=True)
    assert [run_number for *_, run_number in stored()] == [3, 3, 1, 3]


def test_conversion_recovers_from_interrupted_run_and_mid_run_redelivery(
    land, convert, stored, monkeypatch
):
    def interrupt(*args):
        raise InterruptedError

    def redeliver_and_write_record(
        location, record, write_record=Location.write_record
    ):
        land(0, to_csv_text(bar("NEW", 0)))
        write_record(location, record)

    assert (convert().converted_dates, stored()) == ([], [])
    land(0, to_csv_text(bar("OLD", 0)))
    with monkeypatch.context() as patch:
        patch.setattr(Location, "write_record", interrupt)
        with pytest.raises(InterruptedError):
            convert()
        patch.setattr(Location, "write_record", redeliver_and_write_record)
        convert()
    assert stored() == [(make_date(0), "OLD", 2)]
    convert()
    assert stored() == [(make_date(0), "NEW", 3)]


def test_csv_reader_drops_only_first_line_and_uses_no_python_udf(
    spark, tmp_path, configure, capsys
):
    configure({"spark.sql.files.maxPartitionBytes": "12"})
    files = {
        "repeats [1].csv": [b"h", b"h", b"x", b"h", b" ", b"", *[b"h"] * 9],
        "latin.csv": [b"pr\xe9x", b"pr\xe9x", b"1"],
        "blank.csv": [b"", b"", b"a"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes(b"\r\n".join(lines))
    (tmp_path / "marked.csv").write_text("h\nh", encoding="utf-8-sig")
    lines_df = read_csv_folder(spark, str(tmp_path)).lines.selectExpr(
        "file_name", "binary(line)"
    )
    expected = [
        ("marked.csv", b"h"),
        *((name, line) for name, lines in files.items() for line in lines[1:]),
    ]
    assert sorted(lines_df.collect()) == sorted(expected)
    lines_df.explain()
    plan = capsys.readouterr().out
    assert "Arrow" not in plan and "Python" not in plan


def test_file_copy_with_glob_characters_in_name_does_not_duplicate_streamed_lines(
    spark, land, tmp_path
):
    land(0, to_csv_text(bar("A", 0)))
    (tmp_path / "landing/bars [1].csv").write_text(to_csv_text(bar("A", 0)))
    intake = CsvIntake.under(spark, f"{tmp_path}/intake")
    ingest_csv_folder(
        CsvFolder(spark, f"{tmp_path}/landing"),
        intake,
        StreamCheckpoint(spark, tmp_path / "progress"),
    )
    counts = intake.file_counts().select(
        "file_name", "accepted_lines", "rejected_lines"
    )
    assert sorted(counts.collect()) == [
        ("bars [1].csv", 0, 1),
        (file_name(0, "csv"), 1, 0),
    ]
