"""Tests for the ingest jobs using on-disk landing folders. All data, including corrupt files, is synthetic."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql.types import LongType

from barloom.functions.dates import DAILY_PARQUET, DailyFilePattern
from barloom.functions.text import literal
from barloom.jobs import merge, nightly
from barloom.jobs.convert import convert_daily_files
from barloom.jobs.uploads import reload_tables, get_upload_path
from barloom.operators.drops import filter_dated_files, with_file_date
from barloom.plans.ingest_sql import CONVERT_DAILY_CSV, NIGHTLY_REFRESH
from barloom.schemas import (
    BAR_COLUMNS,
    BAR_SCHEMA,
    HEADER_SCHEMA,
    BAR_KEYS,
    LINE_SCHEMA,
    METRICS_SCHEMA,
    SOURCE_FILE_SCHEMA,
    build_schema,
)
from barloom.session import create_local_df
from barloom.sources.bars import read_source
from barloom.sources.landing import (
    ConvertedDrops,
    DropFolder,
    DropTable,
    TextFiles,
    read_csv_folder,
)
from barloom.sources.market import Market
from barloom.sources.tables import KeyedTable, AppendOnlyTable
from tests.compare import assert_same_rows, run_sql
from tests.markets import (
    EDGE_CASE_TICKERS,
    HEADER,
    bar,
    make_date,
    file_name,
    write_rows,
)


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def table(spark, tmp_path):
    """Return a base table whose high watermark is day 2."""
    return AppendOnlyTable(spark, tmp_path / "table").create(
        BAR_SCHEMA, write_rows(tmp_path / "old.parquet", [bar("A", 2)])
    )


def to_csv_text(*rows):
    return "\n".join([HEADER, *(",".join(map(str, row)) for row in rows)]) + "\n"


def test_file_date_parsing_matches_in_python_and_sql(spark):
    invalid_names = [
        "bars_2023-02-29.parquet",
        "bars_2024-2-29.parquet",
        "Bars_2024-02-29.parquet",
    ]
    invalid_names += [
        "bars_2024-02-29.parquet\n",
        "bars_2024-02-29xparquet",
        "bars_0000-01-01.parquet",
    ]
    expected_dates = dict.fromkeys(invalid_names) | {
        "bars_2024-02-29.parquet": dt.date(2024, 2, 29)
    }
    assert {
        name: DAILY_PARQUET.date_in(name) for name in expected_dates
    } == expected_dates
    assert (
        dict(
            with_file_date(
                create_local_df(spark, zip(expected_dates), SOURCE_FILE_SCHEMA[:1])
            ).collect()
        )
        == expected_dates
    )


def test_sql_literal_round_trips_special_characters(spark):
    strings = [*EDGE_CASE_TICKERS, "${spark.sql.shuffle.partitions}", "\\u0041%_"]
    assert list(spark.range(1).selectExpr(*map(literal, strings)).first()) == strings


def test_conversion_quarantines_invalid_input_and_overwrites_date_partitions(
    spark, landing, tmp_path
):
    def convert():
        return convert_daily_files(
            read_csv_folder(spark, str(landing)), f"{tmp_path}/out", f"{tmp_path}/bad"
        )

    malformed_csv = to_csv_text(
        bar(" A", 0), BAR_COLUMNS, ["cut"], [], bar("#B", 0, volume="1..5")
    )
    (landing / file_name(0, "csv")).write_text(
        malformed_csv, encoding="utf-8-sig", newline="\r\n"
    )
    (landing / file_name(1, "csv")).write_text(to_csv_text(bar("A", 1)))
    (landing / file_name(2, "csv")).write_text(to_csv_text(bar("A", 2)))
    (landing / file_name(3, "csv")).write_text("")
    (landing / "bars_latest.csv").write_text(to_csv_text(bar("A", 4)))
    result = convert()
    assert sorted(result.accepted.read().collect()) == [
        (make_date(day), *bar(ticker, day))
        for day, ticker in enumerate([" A", "A", "A"])
    ]
    reject_reasons = sorted(row.fault for row in result.rejected.read().collect())
    assert reject_reasons == ["bad_date", "bad_file", "bad_volume", "field_count"]
    assert result.failed_files == {
        file_name(3, "csv"): "no_header",
        "bars_latest.csv": "bad_name",
    }

    (landing / file_name(0, "csv")).write_text(to_csv_text(bar("NEW", 0)))
    (landing / file_name(1, "csv")).write_text(to_csv_text())
    (landing / file_name(2, "csv")).write_text("code,message\n")
    assert sorted(convert().accepted.read().collect()) == [
        (make_date(0), *bar("NEW", 0)),
        (make_date(2), *bar("A", 2)),
    ]


def test_merge_is_incremental_and_idempotent(spark, landing, table):
    write_rows(landing / file_name(2), [bar("A", 4)])
    write_rows(landing / file_name(3), [bar("A", 2), bar("A", 3), bar("A", 3)])
    for part in ("one", "two"):
        write_rows(landing / file_name(9) / f"{part}.parquet", [bar("A", 3)])
    (landing / file_name(1)).write_text("never opened")
    (landing / "bars_latest.parquet").write_text("never opened")
    report = merge.merge_daily_files(table, DropFolder(spark, landing))
    assert (report.mark, report.appended_rows) == (make_date(2), 2)
    assert (report.skipped, report.misnamed) == (
        [file_name(1), file_name(2)],
        ["bars_latest.parquet"],
    )

    rerun_report = merge.merge_daily_files(
        AppendOnlyTable(spark, table.path), DropFolder(spark, landing)
    )
    assert (rerun_report.mark, rerun_report.files, len(table.loads())) == (
        make_date(3),
        [],
        1,
    )
    assert sorted(table.read().collect()) == [bar("A", 2), bar("A", 3), bar("A", 3)]


def test_failed_merge_commits_nothing(spark, landing, table):
    write_rows(landing / file_name(3), [bar("A", 3)])
    (landing / file_name(4)).write_text("not Parquet at all")
    with pytest.raises(Exception, match=file_name(4)):
        merge.merge_daily_files(table, DropFolder(spark, landing))
    assert (table.read().count(), merge.get_merged_files(table)) == (1, set())
    write_rows(landing / file_name(4), [bar("A", 4)])
    assert merge.merge_daily_files(table, DropFolder(spark, landing)).appended_rows == 2


def test_initial_load_infers_schema_from_earliest_file(spark, landing, tmp_path):
    table = AppendOnlyTable(spark, tmp_path / "new")
    source = DropFolder(spark, landing, DailyFilePattern("parquet", "EOD +.v2"))
    merge.merge_daily_files(table, source)
    assert not (tmp_path / "new").exists()
    bars_pdf = pd.DataFrame([bar("A", 0)], columns=BAR_COLUMNS).astype(
        {"date": "datetime64[ns]"}
    )
    bars_pdf.assign(venue="X").to_parquet(landing / source.naming.of(make_date(0)))
    reordered_pdf = bars_pdf.assign(venue="Y").astype({"volume": "int64"}).iloc[:, ::-1]
    reordered_pdf.to_parquet(landing / source.naming.of(make_date(1)))
    merge.merge_daily_files(table, source)
    assert sorted(table.read().collect()) == [(*bar("A", 0), "X"), (*bar("A", 0), "Y")]


def test_csv_and_parquet_files_for_same_date_are_merged_separately(
    spark, landing, table, tmp_path
):
    write_rows(landing / file_name(3), [bar("A", 3)])
    (landing / file_name(3, "csv")).write_text(to_csv_text(bar("A", 3), bar("A", 3)))
    converted = ConvertedDrops(spark, f"{tmp_path}/converted")
    convert_daily_files(
        read_csv_folder(spark, str(landing)), converted.path, f"{tmp_path}/bad"
    )
    merge.merge_daily_files(table, DropFolder(spark, landing), converted)
    source_files = (
        table.read_loads(SOURCE_FILE_SCHEMA).select("file_name", "file_date").collect()
    )
    assert sorted(source_files) == [
        (file_name(3, "csv"), make_date(3)),
        (file_name(3), make_date(3)),
    ]


def test_append_metrics_requires_history_and_is_idempotent(spark, tmp_path):
    table = AppendOnlyTable(spark, tmp_path).create(METRICS_SCHEMA)
    feed_df = create_local_df(
        spark,
        [("A", make_date(0), 1.0), ("B", None, 1.0), *[(None, make_date(1), None)] * 2],
        METRICS_SCHEMA,
    )
    with pytest.raises(ValueError, match="no dated row"):
        merge.append_metrics(table, feed_df)
    table.append(feed_df.where("ticker = 'A'"))
    assert [merge.append_metrics(table, feed_df) for _ in range(2)] == [2, 0]
    assert (table.read().count(), len(table.loads())) == (3, 2)


def test_replay_matches_sequential_daily_merges(spark, odd_market):
    market = Market(spark, odd_market)
    replayed_table = market.writable("daily_bars")
    merged_table = market.writable("daily_bars")
    report_df = merge.replay_merges(
        replayed_table, market.drops(), market.listing("daily")
    )
    for (run_date,) in sorted(report_df.select("run_date").distinct().collect()):
        landed_df = market.table("bar_drops").join(
            report_df.where(f"run_date = '{run_date}'"), "file_name", "semi"
        )
        merge.merge_daily_files(merged_table, DropTable(landed_df))
    assert_same_rows(
        replayed_table.read(SOURCE_FILE_SCHEMA), merged_table.read(SOURCE_FILE_SCHEMA)
    )


def test_upsert_is_idempotent(spark, odd_market, tmp_path):
    market = Market(spark, odd_market)
    table = KeyedTable(spark, tmp_path, BAR_KEYS).replace(market.bars())
    first_df, second_df = (
        merge.upsert_bars(table, filter_dated_files(market.table("bar_drops")))
        for _ in range(2)
    )
    assert_same_rows(second_df, first_df.selectExpr(*BAR_COLUMNS, "'kept' AS outcome"))


def test_failed_upload_preserves_table_and_does_not_block_other_uploads(
    spark, landing, tmp_path
):
    def reload():
        report_df = reload_tables(read_csv_folder(spark, str(landing)), tmp_path)
        return {
            row.table_name: (row.row_count, row.cause) for row in report_df.collect()
        }

    (landing / "My+Deals 1%'.CSV").write_text(
        'when,Price,price,,ok\n2024-02-29,1,"1.5","a,""b""",TRUE\n'
    )
    (landing / "holders.csv").write_text("units\n1\n1\n")
    (landing / "notes.txt").write_text("ignored")
    assert reload() == {"my+deals 1%'": (1, None), "holders": (2, None)}
    deals_df = spark.read.parquet(get_upload_path(tmp_path, "my+deals 1%'"))
    assert deals_df.columns == ["when", "Price", "price_2", "column_3", "ok"]
    assert deals_df.collect() == [(dt.date(2024, 2, 29), 1, 1.5, 'a,"b"', True)]

    (landing / "holders.csv").write_text("units\n1,2\n")
    assert reload() == {"my+deals 1%'": (1, None), "holders": (None, "field_count")}
    assert spark.read.parquet(get_upload_path(tmp_path, "holders")).count() == 2


def test_nightly_refresh_recovers_from_interruption_after_each_stage(
    spark, odd_market, tmp_path, monkeypatch
):
    market = Market(spark, odd_market)
    bars_table = market.writable("daily_bars")
    metrics_table = market.writable("ticker_metrics")

    def refresh():
        return nightly.run_nightly_refresh(
            csv_files=market.daily_csv_files(),
            drops=market.drops(),
            metrics_feed=market.table("metrics_feed"),
            master=market.table("ticker_master"),
            bars=bars_table,
            metrics=metrics_table,
            output=str(tmp_path),
            as_of="2025-07-03",
        )

    def raise_interrupted(*args):
        raise InterruptedError

    def read_conversion_output():
        dfs = (
            spark.read.parquet(f"{tmp_path}/{subdir}")
            for subdir in ("converted", "rejected")
        )
        return [sorted(df.collect(), key=str) for df in dfs]

    conversion_outputs = []
    for stage in [
        "merge_daily_files",
        "append_metrics",
        "publish_universe",
        "write_matrix",
    ]:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(nightly, stage, raise_interrupted)
            refresh()
        conversion_outputs.append(read_conversion_output())
    assert_same_rows(refresh().read(), run_sql(NIGHTLY_REFRESH, odd_market))
    assert (len(bars_table.loads()), len(metrics_table.loads())) == (1, 1)
    assert conversion_outputs == [read_conversion_output()] * 4
    assert len(conversion_outputs[0][0]) == len(run_sql(CONVERT_DAILY_CSV, odd_market))
    assert conversion_outputs[0][1]


def test_converting_one_file_preserves_rejected_lines_of_other_files(
    spark, landing, tmp_path
):
    def convert_and_get_rejected_lines(day, *rows):
        (landing / file_name(day, "csv")).write_text(to_csv_text(*rows))
        files = read_csv_folder(spark, str(landing)).where(
            f"file_name = '{file_name(day, 'csv')}'"
        )
        rejected = convert_daily_files(
            files, f"{tmp_path}/out", f"{tmp_path}/bad"
        ).rejected
        return sorted(row.line for row in rejected.read().collect())

    assert convert_and_get_rejected_lines(0, ["  "]) == ["  "]
    assert convert_and_get_rejected_lines(1, ["cut"]) == ["  ", "cut"]
    assert convert_and_get_rejected_lines(0, bar("A", 0)) == ["cut"]


def test_reload_from_folder_matches_reload_from_dataframes(
    spark, landing, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "16"})
    lines_by_file = {
        "one.csv": [
            "word",
            "word",
            "  ",
            "",
            "and a line that starts in one block and ends in another",
        ],
        "two.csv": ["a,b", "1,2", " "],
        "_three.csv": ["n", "3"],
        "no bytes.csv": [],
    }
    for name, lines in lines_by_file.items():
        (landing / name).write_text("\n".join(lines))
    headers = create_local_df(
        spark,
        [(name, next(iter(lines), None)) for name, lines in lines_by_file.items()],
        HEADER_SCHEMA,
    )
    lines = create_local_df(
        spark,
        [(name, line) for name, lines in lines_by_file.items() for line in lines[1:]],
        LINE_SCHEMA,
    )
    expected = sorted(
        reload_tables(TextFiles(headers, lines), tmp_path / "tables").collect()
    )
    assert [row.row_count for row in expected] == [1, None, 3, None]
    assert (
        sorted(
            reload_tables(
                read_csv_folder(spark, str(landing)), tmp_path / "folder"
            ).collect()
        )
        == expected
    )
    assert spark.sql("SELECT n FROM _three").collect() == [(3,)]


def test_reload_replaces_schema_but_does_not_overwrite_managed_table(
    spark, landing, tmp_path
):
    spark.range(2).write.saveAsTable("precious")
    (landing / "precious.csv").write_text("id\n7\n")
    for csv_text, expected_rows in [
        ("a\n1\n", [(1,)]),
        ("b,c\nx,2.5\n", [("x", 2.5)]),
        ("b\n1,2\n", [("x", 2.5)]),
        ("d\n", []),
    ]:
        (landing / "Q1 v1.2.csv").write_text(csv_text)
        report_df = reload_tables(read_csv_folder(spark, str(landing)), tmp_path)
        assert (
            read_source(spark, "table:q1 v1.2", BAR_SCHEMA).collect() == expected_rows
        )
    assert report_df.where("table_name = 'precious'").first().status == "failed"
    assert spark.table("precious").count() == 2


@pytest.mark.parametrize("is_declared", [True, False])
def test_extra_columns_are_converted_and_merged_by_name(
    spark, landing, tmp_path, is_declared
):
    table = AppendOnlyTable(spark, tmp_path / "table").create(
        build_schema(BAR_SCHEMA, line=LongType())
    )
    bar_csv = ",".join(map(str, bar("A", 3)))
    (landing / file_name(3, "csv")).write_text(
        f"line,{HEADER},file_date\n 7,{bar_csv},x\n7,{bar_csv},y\nN/A,{bar_csv},\n"
    )
    converted = ConvertedDrops(spark, f"{tmp_path}/converted")
    files = read_csv_folder(spark, str(landing))
    convert_daily_files(
        files,
        converted.path,
        f"{tmp_path}/bad",
        schema=table.schema if is_declared else BAR_SCHEMA,
    )
    assert {
        row.file_date_10 for row in converted.read(converted.names()).collect()
    } == {"x", "y", None}
    assert merge.merge_daily_files(table, converted).unmerged_columns == [
        "file_date_10"
    ]
    assert set(table.read().collect()) == {(*bar("A", 3), 7), (*bar("A", 3), None)}
    assert table.read().count() == 2

    write_rows(landing / file_name(4), [bar("A", 4)])
    with pytest.raises(ValueError, match="lack.*line"):
        merge.merge_daily_files(table, DropFolder(spark, landing))


def test_merge_reads_only_latest_commit_record(spark, landing, table, tmp_path):
    for day in (3, 4, 5):
        for commit_file in sorted((tmp_path / "table/_receipts").glob("0*"))[:-1]:
            commit_file.write_text("never opened")
        write_rows(landing / file_name(day), [bar("A", day)])
        assert (
            merge.merge_daily_files(
                AppendOnlyTable(spark, table.path), DropFolder(spark, landing)
            ).appended_rows
            == 1
        )
