"""Test the built-in queries against equivalent SQL, brute-force references, or held-out accuracy."""

import zlib
from collections import Counter, defaultdict
from functools import cache, partial
from hashlib import sha256

import duckdb
import pandas as pd
import pyarrow as pa
import pytest

from barloom.llm import queries, queries_sql
from barloom.llm.token_counts import WORD_BOUNDARY_MARKER, read_pieces
from tests.compare import assert_same_rows
from tests.llm import test_mixing, test_passages
from tests.llm.corpora import make_df, generate_text, read_table_rows, split_words
from tests.llm.test_token_counts import best_count

QUERIES_WITH_SQL = [
    name
    for name in vars(queries)
    if name.islower() and name.upper() in vars(queries_sql)
]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "conversations"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def held_out(query, spark, data_dir, table, fold, num_folds):
    pdf = query(spark, data_dir).toArrow().to_pandas()
    assert list(pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % num_folds == fold for doc_id in pdf.doc_id
    ]
    return pdf[pdf.held_out].merge(
        pd.read_parquet(f"{data_dir}/{table}.parquet"), on="doc_id"
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, medium_market, name):
    expected = run_sql(getattr(queries_sql, name.upper()), medium_market)
    assert_same_rows(getattr(queries, name)(spark, medium_market), expected)


def test_language_detection_held_out_accuracy(spark, medium_market):
    held_out_pdf = held_out(
        queries.document_languages, spark, medium_market, "documents", 0, 5
    )
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() > 0.98


def test_toxicity_held_out_recall_and_false_positive_rate(spark, large_market):
    held_out_pdf = held_out(
        queries.toxicity_scores, spark, large_market, "labels", 0, 5
    )
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() > 0.9
    assert held_out_pdf.predicted[held_out_pdf.toxic == 0].mean() < 0.01


def test_language_model_beats_unigram_baseline_on_held_out_data(spark, medium_market):
    held_out_pdf = held_out(
        queries.language_model_scores, spark, medium_market, "documents", 2, 7
    )
    assert held_out_pdf.base_score.sum() < held_out_pdf.score.sum() < 0


def test_repeated_passages_match_brute_force(spark, small_market):
    texts = dict(read_table_rows(small_market, "documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            len(texts[doc_id].encode()),
            len(texts[doc_id].encode()) - len(deduped),
            len(spans),
            sha256(deduped).hexdigest(),
        )
        for doc_id, spans, deduped in test_passages.brute_force(texts.items(), 100)
    ]
    assert any(n_removed for _, _, n_removed, _, _ in expected)
    assert sorted(queries.repeated_passages(spark, small_market).collect()) == sorted(
        expected
    )


def test_conversation_digests_match_concatenated_turns(spark, medium_market):
    transcripts = defaultdict(list)
    assistant_text = defaultdict(str)
    turns = read_table_rows(
        medium_market, "conversations", "conv_id", "turn", "role", "text"
    )
    for conv_id, _, role, text in sorted(turns):
        transcripts[conv_id].append(f"{role}\n{text}\n")
        assistant_text[conv_id] += text if role == "assistant" else ""
    expected = [
        (
            x,
            len(transcripts[x]),
            digest("".join(transcripts[x])),
            len(assistant_text[x]),
            digest(assistant_text[x]),
        )
        for x in transcripts
    ]
    actual_df = queries.conversation_digests(
        queries.read_table(spark, medium_market, "conversations")
    )
    assert sorted(row[:5] for row in actual_df.collect()) == expected


def test_source_mix_matches_iterative_reference_allocation(spark, tmp_path):
    make_df(spark, test_mixing.ROWS, test_mixing.SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    sizes, targets = test_mixing.expected_allocation(
        zip(test_mixing.SOURCES, [5, 2, 1] * 3), scale=1
    )
    rows = queries.source_mix(spark, str(tmp_path)).collect()
    assert Counter(row[:3] for row in rows) == Counter(
        (x, len(split_words(t)), sizes[s]) for x, t, s in test_mixing.ROWS
    )
    for source, target in targets.items():
        assert sum(row.taken for row in rows if row.source == source) == pytest.approx(
            target, abs=0.5
        )
    assert all(row.target == pytest.approx(targets[row.source]) for row in rows)


def test_token_counts_match_optimal_word_segmentation(spark, small_market):
    reference_count = cache(partial(best_count, pieces=read_pieces()))
    texts = dict(read_table_rows(small_market, "documents", "doc_id", "text"))
    rows = sorted(
        queries.document_token_counts(spark, small_market).collect(),
        key=lambda row: row.n_pre_tokens,
    )
    assert {row.doc_id: row.n_pre_tokens for row in rows} == {
        doc_id: len(split_words(text)) for doc_id, text in texts.items()
    }
    for row in rows[:30]:
        assert row.n_tokens == sum(
            reference_count(WORD_BOUNDARY_MARKER + word)
            for word in split_words(texts[row.doc_id])
        )


def test_multi_megabyte_document_is_not_truncated(spark, tmp_path):
    n_words = 600_000
    question = generate_text("question", 10)
    rows = [(1, f"{generate_text('huge', n_words - 10)} {question}", "a")]
    make_df(spark, rows, test_mixing.SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    make_df(spark, [(1, question)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert queries.benchmark_contamination(spark, str(tmp_path)).first()[1:3] == (
        n_words,
        10,
    )
    assert (
        queries.document_token_counts(spark, str(tmp_path)).first().n_pre_tokens
        == n_words
    )
    assert queries.quality_verdicts(spark, str(tmp_path)).first().n_words == n_words
