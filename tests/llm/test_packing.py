"""Tests for encoding and sequence packing, using full-text tokenization and a sequential bin packer as references."""

import os
import pickle
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barloom.llm import token_ids
from barloom.llm.packing import (
    encode_and_chunk,
    pack_sequences,
    plan_placements,
    write_sequences,
)
from barloom.llm.queries import packed_pieces
from barloom.llm.token_ids import DEFAULT_FILE, ID_TYPE, Encoder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    make_df,
    preserves_conflicting_columns,
    generate_text,
    read_table_rows,
)

FRAGMENTS = [
    *" \n\t\r\x1f\x85\xa0 　'.,|<éà漢😀1",
    "the",
    "s",
    "'ll",
    "  ",
    "<|endoftext|>",
    "endoftext",
]
ROWS = [
    *EDGE_CASE_ROWS,
    *((doc_id, generate_text(doc_id, doc_id)) for doc_id in range(90)),
]


@cache
def tokenizers_of(name=DEFAULT_FILE):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return Tokenizer.from_file(path), Encoder.load(path)


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = [*tokenizers_of()[0].encode(text or "", add_special_tokens=False).ids, 0]
        bounds = sorted({0, *range(len(ids), 0, -capacity)})
        for chunk_index, (start, stop) in enumerate(zip(bounds, bounds[1:])):
            yield doc_id, chunk_index, start, stop - start, np.array(
                ids[start:stop], ID_TYPE
            ).tobytes()


def reference_pack(lengths, capacity):
    """Return sorted sequence sizes after greedily pairing large chunks and packing the rest by best-fit decreasing."""
    large_lengths = sorted((x for x in lengths if 3 * x > capacity), reverse=True)
    bin_sizes = []
    while large_lengths:
        bin_sizes.append(large_lengths.pop(0))
        if paired_length := next(
            (x for x in large_lengths if bin_sizes[-1] + x <= capacity), 0
        ):
            large_lengths.remove(paired_length)
            bin_sizes[-1] += paired_length
    for length in sorted((x for x in lengths if 3 * x <= capacity), reverse=True):
        best_fit = max((x for x in bin_sizes if x + length <= capacity), default=0)
        if best_fit:
            bin_sizes.remove(best_fit)
        bin_sizes.append(best_fit + length)
    return sorted(bin_sizes)


def sequence_sizes(placements):
    """Return sorted sequence sizes from (sequence_id, offset, length) placements, asserting they are contiguous."""
    sizes = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sizes[sequence_id]
        sizes[sequence_id] += length
    assert list(sizes) == list(range(len(sizes)))
    return sorted(sizes.values())


@pytest.mark.parametrize("name", [DEFAULT_FILE, "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12).map(
            "".join
        ),
        max_size=4,
    )
)
def test_token_ids_match_full_text_tokenization(name, texts):
    tokenizer, encoder = tokenizers_of(name)
    ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:stop].tolist() for start, stop in zip(bounds, bounds[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(token_ids, "_REMEMBERED_WORDS", 5)
    text = generate_text("forgetful", 500)
    assert (
        Encoder.load().encode(pa.array([text]))[0].tolist()
        == tokenizers_of()[0].encode(text).ids
    )


@settings(max_examples=500, deadline=None)
@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=80)
        )
    )
)
def test_plan_from_length_counts_matches_reference_packing(case):
    capacity, lengths = case
    plan = sorted(plan_placements(Counter(lengths), capacity))
    assignments = [(entry, i) for entry in plan for i in range(entry.n_pieces)]
    assert [(entry.first_rank + i, entry.length) for entry, i in assignments] == list(
        enumerate(sorted(lengths))
    )
    placements = (
        (
            x.first_sequence + i // x.per_sequence,
            x.first_offset + i % x.per_sequence * x.length,
            x.length,
        )
        for x, i in assignments
    )
    assert sequence_sizes(placements) == reference_pack(lengths, capacity)


def test_plan_size_does_not_grow_with_corpus():
    rng = np.random.default_rng(0)
    counts = {
        length: int(rng.integers(1, 10**12 // length)) for length in range(1, 2049)
    }
    plan = plan_placements(counts)
    assert len(plan) < 5 * 2048
    assert sum(entry.n_pieces for entry in plan) == sum(counts.values())


def test_packs_edge_cases_identically_regardless_of_partitioning(spark, configure):
    def pack_rows(rows, n_partitions):
        configure(
            {
                "spark.sql.shuffle.partitions": n_partitions,
                "spark.sql.adaptive.coalescePartitions.enabled": False,
            }
        )
        docs = add_conflicting_columns(
            make_df(spark, rows), "ids", "length"
        ).repartition(n_partitions)
        return pack_sequences(encode_and_chunk(docs, Encoder.load(), 64), 64).collect()

    rows = pack_rows(ROWS, 7)
    assert Counter(
        (x.doc_id, x.piece, x.start, x.length, x.ids) for x in rows
    ) == Counter(expected_pieces(ROWS, 64))
    sizes = sequence_sizes((x.sequence_id, x.offset, x.length) for x in rows)
    assert sizes == reference_pack([x.length for x in rows], 64)
    assert Counter(pack_rows(ROWS[::-1], 2)) == Counter(rows)


def test_duplicate_chunks_get_distinct_placements_and_preserve_columns(spark):
    chunks_df = add_conflicting_columns(
        spark.range(1000).selectExpr("0 AS piece", "3 AS length"),
        "offset",
        "_row",
        "_place",
    )
    rows = pack_sequences(chunks_df, 10).collect()
    assert (
        sequence_sizes((x.sequence_id, x.offset, x.length) for x in rows)
        == [3] + [9] * 333
    )
    assert preserves_conflicting_columns(rows)
    with pytest.raises(ValueError, match="1 to 2 tokens"):
        pack_sequences(chunks_df, 2)


def test_sequences_decode_to_original_texts(spark, tmp_path):
    texts = {doc_id: generate_text(doc_id, 9 * doc_id) for doc_id in range(40)} | {
        40: f"{generate_text('long', 999)}\n" * 500
    }
    sequences_df = write_sequences(
        encode_and_chunk(make_df(spark, texts.items()), Encoder.load()),
        f"{tmp_path}/sequences",
    )
    chunks_by_doc = defaultdict(dict)
    for row in sequences_df.collect():
        assert row.n_tokens == len(row.ids) // ID_TYPE.itemsize <= 2048
        for part in row.parts:
            chunks_by_doc[part.doc_id][part.piece] = np.frombuffer(row.ids, ID_TYPE)[
                part.offset :
            ][: part.length]
    tokens_by_doc = {
        doc_id: np.concatenate([chunks[n] for n in range(len(chunks))]).tolist()
        for doc_id, chunks in chunks_by_doc.items()
    }
    assert {
        doc_id: tokenizers_of()[0].decode(ids[:-1])
        for doc_id, ids in tokens_by_doc.items()
    } == texts


def test_broadcast_tokenizer_does_not_depend_on_barloom(spark, monkeypatch):
    payloads = []
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: payloads.append(pickle.dumps(value)),
    )
    Encoder.load().on_workers(spark)
    assert [b"barloom" in payload for payload in payloads] == [False]


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_sequences(encode_and_chunk(make_df(spark, []), Encoder.load())).collect()
        == []
    )


def test_query_packs_documents_with_high_utilisation(spark, medium_market):
    rows = packed_pieces(spark, medium_market).collect()
    documents = read_table_rows(medium_market, "documents", "doc_id", "text")
    expected = (
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in expected_pieces(documents, 2048)
    )
    assert Counter(row[:5] for row in rows) == Counter(expected)
    sizes = sequence_sizes((row.sequence_id, row.offset, row.length) for row in rows)
    assert sizes == reference_pack([row.length for row in rows], 2048)
    assert sum(sizes) / len(sizes) > 0.99 * 2048
