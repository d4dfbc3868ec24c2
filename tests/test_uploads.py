"""Tests that uploaded tables keep their exact names across sessions. All file contents are synthetic."""

from itertools import product

import pytest

from barloom.functions.text import quoted
from barloom.jobs.uploads import (
    reload_tables,
    register_stored_tables,
    list_stored_tables,
    summarise_by_ticker,
)
from barloom.schemas import BAR_SCHEMA
from barloom.session import create_isolated_session
from barloom.sources.bars import read_source
from barloom.sources.catalog import catalog_name
from barloom.sources.landing import read_csv_folder


@pytest.fixture
def new_session(spark, tmp_path):
    """Return a factory for isolated sessions, each with its own database and temporary views."""
    session_ids = iter(range(9))

    def create_session():
        session = create_isolated_session(spark)
        database = f"{tmp_path.name}_{next(session_ids)}"
        session.sql(f"CREATE DATABASE {database}")
        session.catalog.setCurrentDatabase(database)
        return session

    return create_session


@pytest.fixture
def upload(tmp_path, tmp_path_factory):
    def upload_csv_files(session, files):
        upload_dir = tmp_path_factory.mktemp("uploads")
        for name, content in files.items():
            (upload_dir / f"{name}.csv").write_text(content)
        report = reload_tables(read_csv_folder(session, str(upload_dir)), str(tmp_path))
        return {row.table_name: row.status for row in report.collect()}

    return upload_csv_files


def test_catalog_names_do_not_collide():
    names = {
        "".join(parts)
        for n in range(6)
        for parts in product(["_", "x", "2d", "5f", "-", "é"], repeat=n)
    }
    assert len(set(map(catalog_name, names))) == len(names)
    assert catalog_name("fx_xrates_x") == "fx_xrates_x"


def test_new_session_registers_tables_under_original_names(
    new_session, upload, tmp_path
):
    names = [
        "a-b",
        "a_x2d_b",
        "a_b",
        "a.b",
        "a~2db",
        "é1",
        "e\N{COMBINING ACUTE ACCENT}1",
        "x`y 😀",
        "",
    ]
    statuses = upload(
        new_session(),
        {name: f"n\n{i}\n" for i, name in enumerate(names)} | {"bad": "a\n1,2"},
    )
    assert statuses == dict.fromkeys(names, "loaded") | {"bad": "failed"}
    mtimes_before = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}

    later_session = new_session()
    assert later_session.catalog.listTables() == []
    assert register_stored_tables(later_session, str(tmp_path)) == sorted(names)
    for i, name in enumerate(names):
        assert later_session.sql(f"SELECT n FROM {quoted(name)}").collect() == [(i,)]
        assert read_source(later_session, f"table:{name}", BAR_SCHEMA).collect() == [
            (i,)
        ]
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
    } == mtimes_before

    upload(later_session, {"A-B": "word\nnew\n"})
    assert later_session.sql("SELECT word FROM `a-b`").collect() == [("new",)]


def test_table_name_conflict_fails_before_overwriting_data(
    new_session, upload, tmp_path
):
    upload(new_session(), {"deals": "n\n1\n"})
    conflicting_session = new_session()
    conflicting_session.range(1).write.saveAsTable("deals")
    assert upload(conflicting_session, {"deals": "n\n2\n"}) == {"deals": "failed"}
    later_session = new_session()
    register_stored_tables(later_session, str(tmp_path))
    assert later_session.table("deals").collect() == [(1,)]
    assert list_stored_tables(later_session, f"{tmp_path}/nowhere") == []


def test_summary_groups_by_first_string_column_named_exactly_ticker(
    new_session, upload, tmp_path
):
    files = {
        "both": "Ticker,ticker,ticker\nX,A,Y\n,A,\nX,a ,Y\nX,,Y\n",
        "digits": "ticker\n7\n",
        "bare": "ticker,n\n",
    }
    upload(new_session(), files)
    later_session = new_session()
    assert sorted(
        summarise_by_ticker(
            later_session, register_stored_tables(later_session, str(tmp_path))
        ).collect()
    ) == [
        ("bare", "", 0, 0, ["string"] * 2),
        ("both", "", 1, 1, ["string"] * 3),
        ("both", "A", 2, 2, ["string"] * 3),
        ("both", "a ", 1, 0, ["string"] * 3),
        ("digits", "", 1, 0, ["bigint"]),
    ]
