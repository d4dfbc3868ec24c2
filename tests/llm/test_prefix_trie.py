"""Tests for the prefix trie, using a reference built from fully reconstructed conversations. All turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256
from math import fmod
from zlib import crc32

import pytest

from barloom.llm import prefix_trie
from barloom.llm.fingerprints import FingerprintExpressions
from barloom.llm.prefix_trie import BranchingConfig, PrefixTrie, build_prefix_trie
from barloom.llm.queries import conversation_prefixes
from tests.llm.corpora import add_conflicting_columns, make_df

SCHEMA = "conv_id long, turn long, role string, text string"


def generate_random_turns(seed, conv_ids):
    """Generate turns with NULLs, ties and duplicates, using low-cardinality values so that prefixes often match."""
    rng = random.Random(seed)
    return [
        (
            conv_id,
            *map(
                rng.choice,
                ([turn, turn, 2, None], ["u", "u", "", None], ["é", "é", "u", None]),
            ),
        )
        for conv_id in conv_ids
        for turn in range(rng.choice([0, 1, 2, 3, 5, 12]))
    ]


def rebuild_with_shared_prefixes(rows):
    originals = defaultdict(list)
    for conv_id, *_, role, text in sorted(
        (c, n is not None, n or 0, r or "", t or "") for c, n, r, t in rows
    ):
        originals[conv_id].append((role, text))
    prefix_lengths = {
        conv_id: crc32(str(conv_id).encode()) % 9 for conv_id in originals
    }
    return {
        c: (*originals.get(c - int(fmod(c, 5)), [])[:length], *originals[c][length:])
        for c, length in prefix_lengths.items()
    }


def build_reference_trie(conversations):
    ids_by_path = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_path[turns[:depth]].append(conv_id)
    child_counts = {
        path: sum(other[:-1] == path for other in ids_by_path if other)
        for path in ids_by_path
    }
    for path, ids in ids_by_path.items():
        subtree = [other for other in ids_by_path if other[: len(path)] == path]
        saved_bytes = sum(
            (len(ids_by_path[other]) - 1) * len(other[-1][1].encode())
            for other in subtree
            if other
        )
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if conversations[conv_id] == path
        )
        parent_id = ids_by_path[path[:-1]][0] if path else None
        n_leaves = sum(not child_counts[other] for other in subtree)
        yield ids[0], len(path), parent_id, len(ids), child_counts[
            path
        ], n_leaves, saved_bytes, sha256(terminal_ids.encode()).hexdigest()


def collect_node_rows(trie):
    return sorted(trie.with_end_digests().drop("ref").collect())


@pytest.fixture
def many_ranges(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "13",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def test_query_matches_reference_trie(spark, tmp_path, many_ranges):
    rows = generate_random_turns(0, [*range(-20, 200), *range(2**40, 2**40 + 20)])
    conversations = rebuild_with_shared_prefixes(rows)
    assert () in conversations.values()
    turns_df = add_conflicting_columns(
        make_df(spark, [*rows, (None, 0, "u", "nobody's")], SCHEMA),
        "ref",
        "prefix",
        "range_id",
        "head",
    )
    turns_df.write.parquet(f"{tmp_path}/conversations.parquet")
    assert sorted(conversation_prefixes(spark, str(tmp_path)).collect()) == sorted(
        build_reference_trie(conversations)
    )


def test_skewed_conversation_spans_partitions_and_shares_long_prefix(
    spark, tmp_path, many_ranges
):
    n_turns, prefix_length = 30_000, 20_000
    skewed_df = spark.range(n_turns).selectExpr(
        "1L AS conv_id", "id AS turn", "'u' AS role", "string(id % 10) AS text"
    )
    turns_df = skewed_df.union(
        make_df(spark, [(2, 0, "u", "replaced"), (3, 0, "u", "é" * 3_000_000)], SCHEMA)
    )
    trie = build_prefix_trie(
        turns_df,
        f"{tmp_path}/trie",
        BranchingConfig("1", f"if(conv_id = 2, {prefix_length}, NULL)"),
    )
    assert (
        max(count for _, count in trie.turns.groupBy("range_id").count().collect())
        < n_turns / 5
    )
    assert trie.nodes.count() == 1 + n_turns + 1
    assert trie.nodes.where("depth = 0").drop("ref").collect() == [
        (1, 0, None, 3, 2, 2, prefix_length)
    ]
    assert sorted(trie.ends.collect()) == [
        (1, 1, n_turns),
        (2, 1, prefix_length),
        (3, 3, 1),
    ]


def test_hashes_ids_of_many_duplicates_in_sorted_order(spark, tmp_path):
    ids = range(-70_000, 200_000, 7)
    duplicates_df = spark.range(ids.start, ids.stop, ids.step).selectExpr(
        "id AS conv_id", "0 turn", "'u' role", "'hi' text"
    )
    _, node = collect_node_rows(build_prefix_trie(duplicates_df, f"{tmp_path}/trie"))
    assert (node.n_convs, node.saved_bytes) == (len(ids), 2 * (len(ids) - 1))
    assert node.ends_sha256 == sha256(",".join(map(str, ids)).encode()).hexdigest()
    last_turns_df = (
        PrefixTrie.load(spark, f"{tmp_path}/trie")
        .with_last_turns()
        .select("depth", "role", "text")
    )
    assert sorted(last_turns_df.collect()) == [(0, None, None), (1, "u", "hi")]


def test_detects_fingerprint_collisions_and_retries(spark, tmp_path, monkeypatch):
    conversations = {conv_id: (("u", text),) for conv_id, text in enumerate("abca")}
    turns_df = make_df(
        spark,
        [(conv_id, 0, *turn) for conv_id, (turn,) in conversations.items()],
        SCHEMA,
    )
    weak_hashers = [
        FingerprintExpressions(seed, prime=5, n_hashes=1) for seed in range(30)
    ]
    distinct_counts = turns_df.selectExpr(
        *(f"size(collect_set({x.of_item('1', 'role', 'text')}))" for x in weak_hashers)
    ).first()
    colliding_hasher = next(
        hasher
        for hasher, count, next_count in zip(
            weak_hashers, distinct_counts, distinct_counts[1:]
        )
        if count < next_count == 3
    )
    assert collect_node_rows(
        build_prefix_trie(turns_df, f"{tmp_path}/a", prints=colliding_hasher)
    ) == sorted(build_reference_trie(conversations))
    monkeypatch.setattr(prefix_trie, "_ATTEMPTS", 1)
    with pytest.raises(RuntimeError, match="collided"):
        build_prefix_trie(turns_df, f"{tmp_path}/b", prints=colliding_hasher)


def test_empty_input_returns_no_nodes(spark, tmp_path):
    assert (
        collect_node_rows(
            build_prefix_trie(make_df(spark, [], SCHEMA), f"{tmp_path}/trie")
        )
        == []
    )
