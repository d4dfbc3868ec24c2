"""Tests for BWT merging and repeated passage removal, using a suffix sort and a sliding-window scan as references."""

import os
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm import bwt
from barloom.llm.batches import sizes_to_offsets
from barloom.llm.passages import RepeatSearchConfig, mark_repeats, remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    edited,
    make_df,
    preserves_conflicting_columns,
    generate_text,
)

BYTE_STRINGS = st.lists(st.sampled_from([0, 1, 255]), max_size=24).map(bytes)


@settings(deadline=None)
@given(
    st.lists(st.lists(BYTE_STRINGS, min_size=1, max_size=4), min_size=1, max_size=3),
    st.integers(1, 26),
)
def test_bwt_merge_sorts_suffixes_and_computes_lcp(shards, depth):
    transforms = [
        bwt.transform(
            np.frombuffer(b"".join(x), np.uint8), sizes_to_offsets(list(map(len, x)))
        )
        for x in shards
    ]
    merged = bwt.BwtMerge(transforms, depth)
    strings = [string for shard in shards for string in shard]
    suffix_by_row = {
        row: strings[string_id][len(strings[string_id]) - length :][:depth]
        for length, string_ids, rows in merged.suffixes()
        for string_id, row in zip(string_ids, rows)
    }
    expected = sorted(
        string[i:][:depth] for string in strings for i in range(len(string) + 1)
    )
    assert [suffix_by_row[row] for row in merged.interleave] == expected
    assert list(merged.lcp[1:]) == [
        len(os.path.commonprefix(pair)) for pair in pairwise(expected)
    ]


def brute_force(rows, window_bytes):
    """Return a Counter of the expected (doc_id, removed spans, retained bytes) for each row."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window_bytes + 1):
            if data[start : start + window_bytes] in seen:
                removed_mask[start : start + window_bytes] = True
            seen.add(data[start : start + window_bytes])
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.item)
            if is_removed
        ]
        retained_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results[doc_id, text] = (
            doc_id,
            tuple((run[0], run[-1] + 1) for run in runs),
            retained_bytes,
        )
    return Counter(results[row] for row in rows)


PASSAGE = generate_text("shared", 40)
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (doc_id, f"{generate_text(doc_id, 12)} {PASSAGE} {generate_text(-doc_id, 12)}")
        for doc_id in range(10, 50)
    ),
    *((doc_id, generate_text("copied")) for doc_id in (3, 1, 2)),
    (4, edited(generate_text("copied"), 20, 22)),
    (5, "ab" * 400 + "c" + "ab" * 49),
    *[
        (6, "0123456789" * 9 + "ABCDEFGHIJ"),
        (7, "0123456789" * 9 + "ABCDEFGHI"),
        (8, "J" + generate_text(8)),
    ],
    (9, generate_text("nameless", 30)),
]


@pytest.mark.parametrize(
    "search",
    [RepeatSearchConfig(), RepeatSearchConfig(20, 5, bucket_bytes=600)],
    ids=["default", "crowded"],
)
def test_removes_all_but_first_occurrence(spark, search):
    rows = (
        ROWS
        if search == RepeatSearchConfig()
        else [row for row in ROWS if row[0] != 906]
    )
    marked_rows = mark_repeats(
        add_conflicting_columns(make_df(spark, rows), "spans", "kept"), search
    ).collect()
    actual = Counter(
        (row.doc_id, tuple(row.spans), bytes(row.kept)) for row in marked_rows
    )
    assert actual == brute_force(rows, search.window_bytes)
    assert preserves_conflicting_columns(marked_rows)


def test_removal_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    # The characters before the passage share their last UTF-8 byte, and those after it share their first.
    rows = [
        (1, f"é{PASSAGE}é"),
        (2, f"ũ{PASSAGE}è"),
        (3, f" {PASSAGE}\n"),
        (4, None),
        (5, ""),
        (5, "other"),
    ]
    deduplicated = remove_repeats(
        add_conflicting_columns(make_df(spark, rows))
    ).collect()
    assert Counter(row[:2] for row in deduplicated) == Counter(
        [rows[0], (2, "ũè"), *rows[3:]]
    )
    assert preserves_conflicting_columns(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert mark_repeats(make_df(spark, [])).collect() == []
