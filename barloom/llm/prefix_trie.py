"""Build a prefix trie of conversations to find shared prefixes and the bytes saved by deduplicating them.

Turns are written once and then represented by a reference and a fingerprint. Branched conversations are never
materialized: each prefix fingerprint is the product of the fingerprints of the base's head and the conversation's
own suffix. Prefixes with equal fingerprints form a node, which is then verified against the stored turns.

No step traverses the trie level by level. A node is owned by its smallest ``conv_id``, so a conversation owns
exactly the nodes after its fork, the last node it shares with a smaller id. Every subtree metric is then a sum
over the members of the subtree's root, which is partially aggregated before the shuffle regardless of skew.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, fields, replace
from itertools import batched, groupby
from operator import itemgetter
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.columns import to_named_columns
from barloom.llm.fingerprints import FingerprintExpressions
from barloom.llm.workspace import Workspace, store

NODE = ["conv_id", "depth"]

_ATTEMPTS = 8
_DIGESTS_PER_BATCH = 10_000

# Ids are serialized in runs that differ only in this many low-order bits, which bounds the row size.
_RUN_BITS = 16


@dataclass(frozen=True)
class BranchingConfig:
    """SQL expressions over ``conv_id`` that replace a conversation's first ``head`` turns with those of ``base``.

    The base contributes its original turns: all of them if it has fewer than ``head``, and none if it does not
    exist. A NULL head is treated as 0.
    """

    base: str = "conv_id"
    head: str = "0"


AS_GIVEN = BranchingConfig()
DEFAULT_FINGERPRINTS = FingerprintExpressions()


def _hash_id_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Incrementally hash the sorted id runs of each node."""

    def hash_node(node: tuple[int, int], runs: Iterator[tuple]) -> tuple:
        hasher = hashlib.sha256(next(runs)[-1])
        for *_, ids in runs:
            hasher.update(b"," + ids)
        return *node, hasher.hexdigest()

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for digest_rows in batched(
        (hash_node(*group) for group in groupby(rows, itemgetter(0, 1))),
        _DIGESTS_PER_BATCH,
    ):
        yield pa.record_batch(
            list(map(pa.array, zip(*digest_rows))), [*NODE, "ends_sha256"]
        )


@dataclass(frozen=True)
class PrefixTrie:
    """A conversation prefix trie stored as three tables.

    ``nodes`` has one row per distinct prefix, keyed by its smallest member ``conv_id`` and its ``depth``. Each row
    has ``parent_conv_id``, ``n_convs``, ``n_children`` and the subtree totals ``n_leaves`` and ``saved_bytes``
    (the text bytes saved by storing shared turns once). ``ref`` references the node's last turn in ``turns``.
    ``ends`` maps each ``member`` conversation to its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame
    turns: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the trie that ``build_prefix_trie`` wrote to ``path``."""
        return cls(
            *(spark.read.parquet(f"{path}/{field.name}") for field in fields(cls))
        )

    def with_last_turns(self) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn (NULL for the root)."""
        return self.nodes.join(
            self.turns.select("ref", "role", "text"), "ref", "left"
        ).drop("ref")

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a hash of the sorted, comma-separated ids that end at each node.

        Hashing is sequential, so one task processes all ids of a node, but it holds only one run at a time.
        """
        ids_expr = "binary(array_join(cast(sort_array(collect_list(member)) AS array<string>), ','))"
        runs = self.ends.groupBy(
            *NODE, *to_named_columns(run=f"shiftright(member, {_RUN_BITS})")
        ).agg(*to_named_columns(ids=ids_expr))
        sorted_runs = runs.repartition(*NODE).sortWithinPartitions(*NODE, "run")
        digests = sorted_runs.mapInArrow(
            _hash_id_runs, "conv_id long, depth long, ends_sha256 string"
        )
        return self.nodes.join(digests, NODE, "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )


def _range_partition_turns(turns: DataFrame) -> DataFrame:
    """Range-partition and sort the turns, adding the partition's ``range_id`` and an increasing ``ref``."""
    string_exprs = (
        f"coalesce(string({name}), '') AS {name}" for name in ("role", "text")
    )
    normalized = turns.selectExpr(
        "bigint(conv_id) AS conv_id", "turn", *string_exprs
    ).where("conv_id IS NOT NULL")
    # Range boundaries are computed on the driver, so truncate the text in the partition key.
    partitioned = normalized.repartitionByRange(
        "conv_id", "turn", "role", F.substring("text", 1, 16)
    )
    id_exprs = (
        "spark_partition_id() AS range_id",
        "monotonically_increasing_id() AS ref",
    )
    return partitioned.sortWithinPartitions(*normalized.columns).selectExpr(
        "*", *id_exprs
    )


def _compute_original_prefixes(
    workspace: Workspace, turns: DataFrame, prints: FingerprintExpressions
) -> DataFrame:
    """Return each turn's ``conv_id``, ``ref``, size (``last_bytes``) and the fingerprint of the ``prefix`` it ends.

    A long conversation can span partitions. Each partition computes a running product over its own turns, then
    combines it with the product carried over from the preceding partitions.
    """
    fingerprint_expr = prints.of_item("last_bytes", "role", "text")
    fingerprinted = turns.selectExpr(
        "range_id",
        "conv_id",
        "ref",
        "octet_length(text) AS last_bytes",
        f"{fingerprint_expr} AS prefix",
    )
    local_prefixes = workspace.store(
        prints.running_products(
            fingerprinted, "prefix", "PARTITION BY range_id, conv_id ORDER BY ref"
        )
    )
    range_products = local_prefixes.groupBy("range_id", "conv_id").agg(
        *to_named_columns(earlier="max(prefix)")
    )
    carries = prints.running_products(
        range_products,
        "earlier",
        "PARTITION BY conv_id ORDER BY range_id",
        "1 PRECEDING",
    )
    # Only a partition's first conversation can start in an earlier one, so at most one row per partition is broadcast.
    with_carries = local_prefixes.join(
        F.broadcast(carries.where("earlier.depth > 0")), ["range_id", "conv_id"], "left"
    )
    prefix_expr = (
        f"if(earlier IS NULL, prefix, {prints.product('earlier', 'prefix')}) AS prefix"
    )
    return workspace.store(
        with_carries.selectExpr("conv_id", "ref", "last_bytes", prefix_expr)
    )


def _compute_branched_prefixes(
    workspace: Workspace,
    originals: DataFrame,
    branching: BranchingConfig,
    prints: FingerprintExpressions,
) -> DataFrame:
    """Return every prefix after branching, including the empty one, with the input columns plus ``is_end``."""
    empty_expr = prints.empty()
    own_prefixes = originals.selectExpr(
        "*", f"greatest(bigint({branching.head}), 0) AS head"
    )
    branches = own_prefixes.where("prefix.depth = 1").selectExpr(
        "conv_id", f"bigint({branching.base}) AS base", "head"
    )
    max_head = branches.agg(F.max("head")).first()[0] or 0
    base_prefixes = originals.where(f"prefix.depth <= {max_head}").withColumnRenamed(
        "conv_id", "base"
    )
    roots = branches.selectExpr(
        "conv_id", "bigint(NULL) AS ref", "0 AS last_bytes", f"{empty_expr} AS prefix"
    )
    inherited_prefixes = branches.join(base_prefixes, "base").where(
        "prefix.depth <= head"
    )
    heads = workspace.store(inherited_prefixes.select(*roots.columns).union(roots))

    head_rows = heads.selectExpr(
        "conv_id", "prefix AS lent", f"{empty_expr} AS given_up", "false AS is_kept"
    )
    own_rows = own_prefixes.selectExpr(
        "conv_id",
        empty_expr,
        f"if(prefix.depth > head, {empty_expr}, prefix)",
        "prefix.depth > head",
    )
    splice_points = head_rows.union(own_rows).groupBy("conv_id")
    splice_points = splice_points.agg(
        *to_named_columns(
            lent="max(lent)", given_up="max(given_up)", n_kept="count_if(is_kept)"
        )
    )
    rebase_factors = splice_points.selectExpr(
        "*", f"{prints.inverse('given_up')} AS undo"
    ).selectExpr(
        "conv_id",
        f"{prints.product('lent', 'undo')} AS graft",
        "lent.depth + n_kept AS n_turns",
    )

    suffixes = own_prefixes.where("prefix.depth > head").selectExpr(
        *roots.columns, "true AS is_own"
    )
    combined = suffixes.union(heads.selectExpr("*", "false")).join(
        workspace.store(rebase_factors), "conv_id"
    )
    rebased = combined.withColumn(
        "prefix", F.expr(f"if(is_own, {prints.product('graft', 'prefix')}, prefix)")
    )
    return workspace.store(
        rebased.selectExpr(*roots.columns, "prefix.depth = n_turns AS is_end")
    )


def _find_shared_prefixes(workspace: Workspace, prefixes: DataFrame) -> DataFrame:
    """Return prefixes shared by multiple conversations, with their node's ``owner``, ``is_leaf`` and ``has_refs``."""
    aggregations = to_named_columns(
        owner="min(conv_id)",
        is_leaf="bool_and(is_end)",
        has_refs="min(ref) < max(ref)",
        n="count(*)",
    )
    shared_nodes = workspace.store(
        prefixes.groupBy("prefix").agg(*aggregations).where("n > 1").drop("n")
    )
    return workspace.store(prefixes.join(shared_nodes, "prefix"))


def _has_collision(
    workspace: Workspace, shared_prefixes: DataFrame, turns: DataFrame
) -> bool:
    """Detect fingerprint collisions by checking whether any node's members differ in their last turn.

    Equal fingerprints and equal last turns imply equal fingerprints one turn earlier, so by induction this
    verifies entire prefixes. Members that reference the same stored turn need no comparison. The rest are
    materialized first, so Spark knows their size and can avoid shuffling the text when there are few of them.
    """
    refs_to_verify = workspace.store(
        shared_prefixes.where("has_refs").select("prefix", "ref").distinct()
    )
    distinct_turns = (
        refs_to_verify.join(turns, "ref").select("prefix", "role", "text").distinct()
    )
    return not distinct_turns.groupBy("prefix").count().where("count > 1").isEmpty()


def _with_branch_points(
    workspace: Workspace, prefixes: DataFrame, shared_prefixes: DataFrame
) -> DataFrame:
    """Add the depth, byte count and owner of each conversation's fork, plus an ``owns_leaf`` flag."""
    fork_columns = {
        "fork_depth": "prefix.depth",
        "fork_bytes": "prefix.bytes",
        "fork_owner": "owner",
    }
    forks = shared_prefixes.groupBy("conv_id").agg(
        *to_named_columns(
            **{
                name: f"max(if(owner < conv_id, {value}, NULL))"
                for name, value in fork_columns.items()
            }
        ),
        *to_named_columns(
            owns_leaf="bool_and(NOT is_end OR is_leaf AND owner = conv_id)"
        ),
    )
    return prefixes.join(workspace.store(forks), "conv_id", "left").fillna(
        {"fork_depth": -1, "owns_leaf": True}
    )


def _aggregate_nodes(prefixes_with_forks: DataFrame) -> DataFrame:
    parent_expr = "CASE WHEN prefix.depth > fork_depth + 1 THEN conv_id WHEN prefix.depth > fork_depth THEN fork_owner END"
    aggregations = to_named_columns(
        conv_id="min(conv_id)",
        depth="min(prefix.depth)",
        parent_conv_id=f"max({parent_expr})",
        n_convs="count(*)",
        n_children="count_if(prefix.depth >= fork_depth AND NOT is_end)",
        n_leaves="count_if(owns_leaf)",
        saved_bytes="sum(if(prefix.depth <= fork_depth, fork_bytes - prefix.bytes + last_bytes, 0))",
        ref="min(ref)",
    )
    return prefixes_with_forks.groupBy("prefix").agg(*aggregations).drop("prefix")


def build_prefix_trie(
    turns: DataFrame,
    path: str,
    branching: BranchingConfig = AS_GIVEN,
    prints: FingerprintExpressions = DEFAULT_FINGERPRINTS,
) -> PrefixTrie:
    """Build a trie from (``conv_id``, ``turn``, ``role``, ``text``) rows and write it to the new directory ``path``.

    The trie is exact: on a fingerprint collision, the build is retried with a new seed. Turns are ordered by
    ``turn`` (NULLs first), then by role and text. A NULL role or text is treated as empty, duplicate rows count as
    separate turns, and rows with a NULL ``conv_id`` are dropped. Other columns are ignored, and empty input
    produces no nodes. Only individual turns must fit in memory; conversation length is unbounded.
    """
    stored_turns = store(_range_partition_turns(turns), f"{path}/turns")
    for seed in range(prints.seed, prints.seed + _ATTEMPTS):
        with Workspace(turns.sparkSession, "prefix-trie") as workspace:
            seeded_exprs = replace(prints, seed=seed)
            prefixes = _compute_branched_prefixes(
                workspace,
                _compute_original_prefixes(workspace, stored_turns, seeded_exprs),
                branching,
                seeded_exprs,
            )
            shared_prefixes = _find_shared_prefixes(workspace, prefixes)
            if _has_collision(workspace, shared_prefixes, stored_turns):
                continue
            prefixes_with_forks = _with_branch_points(
                workspace, prefixes, shared_prefixes
            )
            owner_expr = "if(prefix.depth > fork_depth, conv_id, fork_owner) AS conv_id"
            ends = prefixes_with_forks.where("is_end").selectExpr(
                "conv_id AS member", owner_expr, "prefix.depth"
            )
            return PrefixTrie(
                store(_aggregate_nodes(prefixes_with_forks), f"{path}/nodes"),
                store(ends, f"{path}/ends"),
                stored_turns,
            )
    raise RuntimeError(
        f"fingerprints collided {_ATTEMPTS} times; give them more hashes"
    )
