"""Tests for fill-in-the-middle, using a reference implementation and exact round-trip checks."""

import re
from collections import Counter
from hashlib import sha256

import pytest

from barloom.llm.infilling import (
    InfillingConfig,
    Sentinels,
    fill_in_middle,
    restore_original_text,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    make_df,
    preserves_conflicting_columns,
    generate_text,
)

EDGE_CASE_TEXTS = [
    "a",
    "😀",
    "<P",
    "x<S>y",
    "S><",
    "<<M",
    "a\r\nb\n",
    "e\N{COMBINING ACUTE ACCENT} K\N{KELVIN SIGN}",
    "M>",
]
ROWS = [
    *EDGE_CASE_ROWS,
    *((n, generate_text(n, n)) for n in range(60)),
    *enumerate(EDGE_CASE_TEXTS * 20, start=100),
]


def brute_force(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    *split_hashes, sample_hash, order_hash = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or sample_hash % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    start, end = sorted(split_hash % (len(units) + 1) for split_hash in split_hashes)
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    form, context = (
        ("spm", f"<S>{suffix}<P>{prefix}")
        if order_hash % 100 < 20
        else ("psm", f"<P>{prefix}<S>{suffix}")
    )
    return doc_id, len(units), form, len(prefix), len(middle), f"{context}<M>{middle}"


def test_output_matches_reference_and_round_trips(spark):
    infilled_df = fill_in_middle(
        add_conflicting_columns(make_df(spark, ROWS), "form", "OUTPUT", "_cuts")
    )
    actual = infilled_df.select(
        "doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"
    ).collect()
    assert Counter(actual) == Counter(brute_force(*row) for row in ROWS)
    assert {row.form for row in actual} == {"plain", "psm", "spm"}
    assert any(row.middle_chars == 0 for row in actual)
    assert preserves_conflicting_columns(infilled_df.collect())
    restored = (
        infilled_df.select("output", "form").select(restore_original_text()).collect()
    )
    assert Counter(text for (text,) in restored) == Counter(
        text or "" for _, text in ROWS
    )


def test_supports_custom_units_and_sentinels(spark):
    sentinels = Sentinels("[pre]", "[suf]", "[mid]")
    line_config = InfillingConfig(
        r"[^\n]*\n", percent=100, suffix_first_percent=0, seed=7, sentinels=sentinels
    )
    infilled_df = fill_in_middle(
        make_df(spark, [(n, "one\ntwo\n<P>") for n in range(80)]), line_config
    )
    rows = infilled_df.withColumn(
        "restored", restore_original_text(sentinels)
    ).collect()
    assert {(row.n_units, row.form, row.restored) for row in rows} == {
        (5, "psm", "one\ntwo\n<P>")
    }
    assert {row.prefix_chars for row in rows} == {0, 4, 8, 9, 10, 11}


def test_handles_large_text_and_invalid_utf8(spark):
    docs = spark.sql(
        "SELECT 1 AS doc_id, repeat('ab é', 3000000) AS text UNION ALL SELECT 2, string(X'61FF62')"
    )
    infilled_df = fill_in_middle(docs).withColumn("restored", restore_original_text())
    actual = infilled_df.selectExpr(
        "n_units", "restored = make_valid_utf8(text)"
    ).collect()
    assert sorted(actual) == [(3, True), (9_000_000, True)]


def test_empty_input_returns_no_rows(spark):
    assert fill_in_middle(make_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "settings",
    [
        {"percent": 101},
        {"unit": "a*"},
        {"sentinels": Sentinels("|p|")},
        {"sentinels": Sentinels("<M>")},
    ],
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        InfillingConfig(**settings)
