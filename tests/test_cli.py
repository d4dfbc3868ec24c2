"""End-to-end CLI tests, from landing files to predictions. All data is synthetic."""

import pandas as pd
import pytest

from barloom.cli import main
from barloom.schemas import (
    BAR_COLUMNS,
    BAR_SCHEMA,
    TICKER_MASTER_SCHEMA,
    METRICS_SCHEMA,
)
from barloom.sources.bars import read_source
from tests.compare import assert_same_rows
from tests.markets import HEADER, make_date, file_name, generate_bars, write_rows

TICKERS = ["007", "B"]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test data directory and counts the rows in ``output``, if given."""
    histories = [
        generate_bars(ticker, range(402), seed) for seed, ticker in enumerate(TICKERS)
    ]
    write_rows(
        tmp_path / "archive.parquet", [row for rows in histories for row in rows[:400]]
    )
    write_rows(tmp_path / "landing" / file_name(400), [rows[400] for rows in histories])
    lines = [HEADER, *(",".join(map(str, rows[401])) for rows in histories), "cut"]
    (tmp_path / "landing" / file_name(401, "csv")).write_text("\n".join(lines))
    write_rows(
        tmp_path / "master.parquet",
        [(t, None, "Common Stock", "N") for t in TICKERS],
        TICKER_MASTER_SCHEMA,
    )
    write_rows(
        tmp_path / "volumes.parquet",
        [(t, make_date(0), 1.0) for t in TICKERS],
        METRICS_SCHEMA,
    )
    write_rows(
        tmp_path / "feed/1.parquet", [("007", make_date(401), 2e6)], METRICS_SCHEMA
    )
    (tmp_path / "universe.csv").write_text("ticker\n007\n")

    def run_command(command, output=None):
        assert main([arg.replace("@", f"{tmp_path}/") for arg in command.split()]) == 0
        return output and read_source(spark, f"{tmp_path}/{output}", BAR_SCHEMA).count()

    return run_command


def test_pipeline_from_landing_files_to_feature_matrix(run, tmp_path):
    assert (
        run("convert --landing @landing --output @typed --quarantine @bad", "typed")
        == 2
    )
    assert (
        run(
            "merge --table @bars --history @archive.parquet --landing @landing --converted @typed",
            "bars",
        )
        == 804
    )
    assert (
        run(
            "append-metrics --table @metrics --history @volumes.parquet --feed @feed",
            "metrics",
        )
        == 3
    )
    assert (
        run("validate --bars @bars --output @valid --quarantine @invalid", "valid")
        == 804
    )
    assert run("publish --bars @bars --output @current", "current") == 804
    table_args = "--bars @bars --master @master.parquet --metrics @metrics"
    date = "2025-01-01"
    assert (
        run(
            f"screen {table_args} --output @screens --date {date} --bucket top",
            "screens/top/bars",
        )
        == 402
    )
    feature_args = f"--bars @current --published --store @features --date {date}"
    assert run(f"block --name trend {feature_args}", "features/trend") == 2 * (402 - 25)
    assert (
        run(
            f"matrix --universe @screens/top/universe/as_of={date} {feature_args}",
            "features/matrix",
        )
        == 381
    )
    nightly_command = f"nightly {table_args} --landing @landing --metrics-feed @feed --output @night --date {date}"
    assert run(nightly_command, "night/matrix") == 381
    redelivered_file = tmp_path / "landing" / file_name(401, "csv")
    redelivered_file.write_text(
        "\n".join(redelivered_file.read_text().splitlines()[:2])
    )
    assert run(nightly_command, "night/converted") == 1


def test_compacts_tables_and_restores_outputs(run, tmp_path, capsys):
    run("merge --table @bars --history @archive.parquet --landing @landing")
    assert run("publish --bars @bars --output @current --buckets 2", "current") == 802
    write_rows(tmp_path / "landing" / file_name(402), generate_bars("B", [402], 0))
    run("merge --table @bars --landing @landing")
    assert run("compact --table @bars --file-mb 1", "bars") == 803
    assert capsys.readouterr().out.count("bars/load=") == 2
    assert run("misfits --table @bars --output @misfits", "misfits") == 0
    assert run("publish --bars @bars --output @current", "current") == 803
    assert run("restore --path @current", "current") == 802
    run("versions --path @current")
    assert capsys.readouterr().out.count("_versions/current/") == 1


def test_commands_can_read_uploads_from_previous_session(spark, run, tmp_path, capsys):
    def drop_from_catalog():
        spark.catalog.dropTempView("universe")
        spark.sql("DROP TABLE IF EXISTS universe")

    run("reload --uploads @ --output @store")
    drop_from_catalog()
    run("reopen --store @store")
    assert "universe: ticker bigint" in capsys.readouterr().out
    assert (
        run("reopen --store @store --sql TABLE`universe` --output @copy", "copy") == 1
    )
    drop_from_catalog()
    run("query --with-uploads @store")
    assert spark.table("universe").count() == 1


def test_extends_matrix_snapshot(run):
    run(
        "matrix --bars @archive.parquet --universe @universe.csv --store @features --date 2025-01-01"
    )
    run("merge --table @bars --history @archive.parquet --landing @landing")
    input_args = "--history @features/matrix/as_of=2025-01-01 --bars @bars --universe @universe.csv"
    assert run(f"extend-matrix --table @extended {input_args}", "extended") == 401 - 21


@pytest.mark.parametrize("command", ["extend-matrix", "reconcile-matrix"])
def test_incremental_matrix_matches_full_rebuild_after_universe_change(
    spark, run, tmp_path, command
):
    run(
        "matrix --bars @archive.parquet --universe @universe.csv --store @features --date 2025-01-01"
    )
    run("merge --table @bars --history @archive.parquet --landing @landing")
    (tmp_path / "universe.csv").write_text("ticker\nB\n")
    input_args = "--bars @bars --universe @universe.csv"
    run(
        f"{command} --table @kept --history @features/matrix/as_of=2025-01-01 {input_args}"
    )
    run(f"matrix {input_args} --store @features --date 2025-01-02")
    rebuilt_df = spark.read.parquet(f"{tmp_path}/features/matrix/as_of=2025-01-02")
    assert_same_rows(read_source(spark, f"{tmp_path}/kept", BAR_SCHEMA), rebuilt_df)


def test_extra_column_propagates_through_streaming_and_nightly_jobs_to_matrix(
    spark, run, tmp_path
):
    bars_pdf = pd.DataFrame(
        generate_bars("007", range(403), 0), columns=BAR_COLUMNS
    ).astype({"date": "datetime64[ns]"})
    bars_pdf["closeunadj"] = 2 * bars_pdf.close
    (tmp_path / "wide").mkdir()
    bars_pdf[:400].to_parquet(tmp_path / "wide.parquet", index=False)
    bars_pdf[400:401].to_parquet(tmp_path / "wide" / file_name(400), index=False)
    assert (
        run(
            "stream-drops --landing @wide --table @bars --history @wide.parquet --checkpoint @c",
            "bars",
        )
        == 401
    )

    bars_pdf[401:402].to_parquet(tmp_path / "wide" / file_name(401), index=False)
    for day in (5, 402):
        bars_pdf[day : day + 1].to_csv(
            tmp_path / "wide" / file_name(day, "csv"), index=False
        )
    run("append-metrics --table @metrics --history @volumes.parquet --feed @feed")
    table_args = (
        "--bars @bars --master @master.parquet --metrics @metrics --metrics-feed @feed"
    )
    assert (
        run(
            f"nightly {table_args} --landing @wide --output @night --date 2025-01-01",
            "night/converted",
        )
        == 2
    )
    matrix_df = spark.read.parquet(f"{tmp_path}/night/matrix").orderBy("date")
    assert [row.closeunadj for row in matrix_df.tail(3)] == list(
        bars_pdf.closeunadj[400:]
    )


def test_pipeline_from_bars_to_predictions(run):
    bar_args = "--bars @archive.parquet --size 30"
    assert run(f"frames {bar_args} --align causal --output @frames", "frames") == 800
    assert run("load-frames --store @frames --size 30 --table @table", "table") == 780
    assert (
        run(
            f"windows {bar_args} --universe @universe.csv --include-last --output @windows",
            "windows",
        )
        == 315 + 7
    )
    assert run(f"training-set {bar_args} --output @samples", "samples") == 26
    assert (
        run(f"training-set {bar_args} --store @frames --output @samples", "samples")
        == 26
    )
    for model_args in (
        "mlp --epochs 1 --shards 2",
        "trees --trees 1 --depth 1",
        "ridge --alpha 2",
    ):
        run(f"train --samples @samples --size 30 --model {model_args} --output @model")
    assert (
        run("predict --samples @samples --model @model --output @scored", "scored")
        == 26
    )


def test_keyed_table_and_streaming_commands(run, capsys):
    assert (
        run(
            "upsert --table @keyed --history @archive.parquet --landing @landing",
            "keyed",
        )
        == 802
    )
    assert run("compact --table @keyed", "keyed") == 802
    assert "keyed/load=" in capsys.readouterr().out
    for keep_mode, expected_count in [("rows", 2), ("latest", 2), ("counts", 1)]:
        path_args = (
            f"--landing @landing --table @{keep_mode} --checkpoint @c/{keep_mode}"
        )
        assert (
            run(f"stream-drops --keep {keep_mode} {path_args}", keep_mode)
            == expected_count
        )
    assert (
        run(
            "stream-csv --landing @landing --output @intake --checkpoint @c/csv",
            "intake/accepted",
        )
        == 2
    )
    static_table_args = "--metrics @volumes.parquet --master @master.parquet"
    assert (
        run(
            f"stream-candidates --feed @feed {static_table_args} --table @liquid --checkpoint @c/liquid",
            "liquid",
        )
        == 2
    )
    input_args = "--landing @landing --bars @archive.parquet --universe @universe.csv"
    signal_command = f"stream-signal --name macd {input_args}"
    assert run(f"{signal_command} --table @macd --checkpoint @c/macd", "macd") == 1
    for name, command in [
        ("days", "stream-drops --keep counts --landing @landing"),
        ("ema", signal_command),
    ]:
        assert (
            run(f"{command} --mixed-types --table @{name} --checkpoint @c/{name}", name)
            == 1
        )


def test_lists_and_runs_built_in_queries(run, odd_market, capsys):
    run("query")
    assert "feature_matrix" in capsys.readouterr().out
    assert (
        run(
            f"query --name table_load_counts --folder {odd_market} --output @report",
            "report",
        )
        == 4
    )


def test_failures_exit_with_nonzero_status(spark, tmp_path):
    (tmp_path / "ragged.csv").write_text("a\n1,2\n")
    assert (
        main(["reload", "--uploads", str(tmp_path), "--output", f"{tmp_path}/tables"])
        == 1
    )
    with pytest.raises(SystemExit):
        main(
            [
                "block",
                "--name",
                "trend",
                "--bars",
                "b",
                "--store",
                "s",
                "--date",
                "2025-02-30",
            ]
        )
