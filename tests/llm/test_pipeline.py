"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from barloom.llm.queries import read_table
from barloom.llm.workspace import store
from tests.llm.corpora import (
    TOXIC_WORDS,
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    edited,
    preserves_conflicting_columns,
    generate_text,
    split_words,
)
from tests.markets import write_rows

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}
CLEAN_DOCS = [(doc_id, generate_text(doc_id, 100)) for doc_id in range(80)]
TOXIC_DOCS = [
    (doc_id, f"{generate_text(doc_id)} {TOXIC_WORDS[0]}.") for doc_id in range(100, 130)
]
DUPLICATE_DOCS = [(200, CLEAN_DOCS[0][1]), (201, edited(CLEAN_DOCS[1][1], 50))]
QUOTING_DOC = (300, f"{generate_text(300)}|{generate_text(2, 55)}")
CONTAMINATED_DOC = (
    400,
    f"{generate_text(400)} {generate_text('question', 12).title()}",
)
DOCS_WITH_ANSWERS = [
    (
        doc_id,
        f"{generate_text(doc_id)} {generate_text('question', 30)} The answer is B.",
    )
    for doc_id in (401, 402)
]


def write_tables(directory, **tables) -> str:
    for name, schema in SCHEMAS.items():
        write_rows(
            directory / f"{name}.parquet",
            tables.get(name, []),
            StructType.fromDDL(schema),
        )
    return str(directory)


@pytest.fixture
def corpus(tmp_path):
    rows = [
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        *DUPLICATE_DOCS,
        QUOTING_DOC,
        CONTAMINATED_DOC,
        *DOCS_WITH_ANSWERS,
        *EDGE_CASE_ROWS,
    ]
    return write_tables(
        tmp_path,
        documents=[
            (x, text, None, ["a", "b", None][(x or 0) % 3], len(text or ""))
            for x, text in rows
        ],
        labels=[
            (doc_id, int(doc_id >= 100))
            for doc_id, _ in (*CLEAN_DOCS, *TOXIC_DOCS[:25])
        ],
        benchmark=[(1, generate_text("question", 30))],
    )


def test_each_stage_changes_only_targeted_documents(spark, corpus):
    docs = add_conflicting_columns(read_table(spark, corpus, "documents"))
    input_dtypes = docs.dtypes
    snapshots = [docs.collect()]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = store(stage(spark, docs, corpus), f"{corpus}/{name}")
        snapshots.append(docs.collect())
        assert preserves_conflicting_columns(snapshots[-1])
    changed_ids = [
        {row.doc_id for row in Counter(before) - Counter(after)}
        for before, after in zip(snapshots, snapshots[1:5])
    ]
    assert changed_ids == [
        set(dict(TOXIC_DOCS)),
        {200, 201, 907},
        {300, 402, -908},
        {400, 401, 402},
    ]
    assert {row.doc_id: (row.text, row.n_chars) for row in snapshots[4]}[300] == (
        f"{generate_text(300)}|",
        len(generate_text(300)) + 1,
    )
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows) for rows in snapshots[4:]
    )
    assert words_after == pytest.approx(words_before, abs=2)


def test_empty_corpus_returns_empty_mix_and_cleans_up_intermediates(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
    assert [
        path.name.rpartition("-")[0]
        for path in set(checkpoint_dir.iterdir()) - existing_paths
    ] == ["training-mix"]
