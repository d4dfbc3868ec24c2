"""Tests for word counts and lookups across any number of blocks, checked against ``collections.Counter``."""

import re
from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest

from barloom.llm import jaccard, katz, workspace
from barloom.llm.exchange import (
    DOCS_SCHEMA,
    scatter_by_index,
    count_keys,
    cogroup_blocks,
    lookup_block_keys,
    cell_to_numpy,
    per_document,
    compute_cross_block_totals,
    build_word_blocks,
    get_word_hashes,
    get_word_indices,
)
from barloom.llm.workspace import Workspace
from tests.llm.corpora import EDGE_CASE_ROWS, make_df, generate_text, split_words

ROWS = [
    *EDGE_CASE_ROWS,
    *((doc_id, generate_text(doc_id, 300)) for doc_id in range(200)),
]


@pytest.mark.parametrize("split", ["16k", "64k", "16m"])
def test_results_are_independent_of_block_size(spark, configure, split):
    def count_words(block):
        hashes = get_word_hashes(block)
        return hashes, np.bincount(get_word_indices(block), minlength=len(hashes))

    def map_counts_to_tokens(block, results):
        lengths, tokens, (_, local_counts) = (
            cell_to_numpy(block["lengths"]),
            get_word_indices(block),
            count_words(block),
        )
        summed_counts = scatter_by_index(
            results.filter(pc.invert(results["joined"])), "total", local_counts
        )
        joined_counts = scatter_by_index(
            results.filter(results["joined"]), "total", np.zeros_like(local_counts)
        )
        doc_totals, doc_lookups = (
            np.split(word_counts[tokens], np.cumsum(lengths)[:-1])
            for word_counts in (summed_counts, joined_counts)
        )
        return per_document(block, totals=doc_totals, found=doc_lookups)

    configure({"spark.sql.files.maxPartitionBytes": split})
    with Workspace(spark, "exchange") as ws:
        blocks_df = ws.store(build_word_blocks(make_df(spark, ROWS)))
        counts_df = ws.store(count_keys(blocks_df, count_words, ["word"])).toDF(
            "word", "total"
        )
        total_dfs = [
            df.selectExpr("*", "false AS joined")
            for df in compute_cross_block_totals(blocks_df, count_words)
        ]
        lookup_df = lookup_block_keys(
            blocks_df,
            lambda block: [get_word_hashes(block)],
            counts_df.where("total > 2"),
            ["word"],
        )
        result_dfs = [*total_dfs, lookup_df.selectExpr("*", "true AS joined")]
        rows = cogroup_blocks(
            blocks_df,
            result_dfs,
            map_counts_to_tokens,
            f"{DOCS_SCHEMA}, totals array<long>, found array<long>",
        ).collect()

    expected_counts = Counter(
        word for _, text in ROWS for word in split_words(text, lower=True)
    )
    texts = dict(ROWS)
    assert Counter(row.doc_id for row in rows) == Counter(doc_id for doc_id, _ in ROWS)
    for row in rows:
        assert row.totals == [
            expected_counts[word] for word in split_words(texts[row.doc_id], lower=True)
        ]
        assert row.found == [total if total > 2 else 0 for total in row.totals]


def test_ngram_aggregation_and_joins_use_native_spark_operators(
    spark, tmp_path, monkeypatch
):
    def store_spy(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_store(df, *args, **kwargs)

    plans = []
    original_store = workspace.store
    docs = make_df(spark, [(1, generate_text(1)), (2, "hot " * 80)])
    for module in (workspace, katz):
        monkeypatch.setattr(module, "store", store_spy)
    katz.fit_katz_model(
        docs, f"{tmp_path}/model", katz.Training(shard_tokens=70)
    ).score(docs)
    jaccard.find_similar_pairs(docs)
    exchange_patterns = (rf"hashpartitioning\({column}#" for column in ("key", "shard"))
    for pattern in (
        r"HashAggregate\(keys=\[w1#\w+, w2#",
        r"SortMergeJoin \[w1#\w+, w2#",
        *exchange_patterns,
    ):
        assert any(re.search(pattern, plan) for plan in plans), pattern
