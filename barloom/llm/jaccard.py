"""Exact self-join of documents on the Jaccard similarity of their word n-grams.

Follows PPJoin+ (Xiao et al., 2008). N-grams are sorted by ascending corpus-wide document frequency.
Two sufficiently similar sets must share an n-gram in their short prefixes, so only prefixes are joined.
Length, positional and suffix filters prune the candidate pairs, and each remaining pair is verified
once. Identical sets are deduplicated before the join. N-grams are compared by 58-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.columns import to_named_columns
from barloom.llm.batches import changes, hash_rows, sizes_to_offsets, concat_ranges
from barloom.llm.components import connected_components
from barloom.llm.documents import DOC_KEY, exclude_and_deduplicate
from barloom.llm.exchange import (
    DOCS_SCHEMA,
    Block,
    scatter_by_index,
    cogroup_blocks_in_parts,
    cell_to_numpy,
    per_document,
    compute_cross_block_totals,
    build_word_blocks,
    get_word_hashes,
    get_word_indices,
)
from barloom.llm.workspace import Workspace
from barloom.session import checkpointed

# A token packs an n-gram's frequency class into these high bits and its hash into the rest, so tokens sort
# rarest first. Class 0 holds n-grams that occur in one document; frequency grows by a factor of 1.4 per class.
_CLASS_BITS = np.uint64(6)
_HASH_BITS = np.uint64(64) - _CLASS_BITS
_SUFFIX_FILTER_DEPTH = 2
_PARITY_WORDS = 4
_SET_PARTS = 3

_SETS = f"{DOCS_SCHEMA}, size long, digest binary, skipped long, prefix array<long>, parity array<long>, tokens binary"


def _hamming_lower_bound(left: np.ndarray, right: np.ndarray, depth: int) -> int:
    """Return a lower bound on the Hamming distance between two sorted sets, for the suffix filter."""
    if not depth or not len(left) or not len(right):
        return abs(len(left) - len(right))
    mid = len(right) // 2
    split_index = int(np.searchsorted(left, right[mid]))
    pivot_found = int(split_index < len(left) and left[split_index] == right[mid])
    lower_half_bound = _hamming_lower_bound(left[:split_index], right[:mid], depth - 1)
    return (
        lower_half_bound
        + 1
        - pivot_found
        + _hamming_lower_bound(
            left[split_index + pivot_found :], right[mid + 1 :], depth - 1
        )
    )


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if the Jaccard similarity of their ``ngram_words``-word shingles is at least ``threshold``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than ``ngram_words`` words is one shingle.
    A NULL or blank text has no shingles and matches nothing. The threshold comparison is exact.
    """

    ngram_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.ngram_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold's numerator and denominator."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def prefix_length(self, size: int) -> int:
        """Return the prefix length for a set of ``size`` tokens; any similar set contains a token of that prefix."""
        numerator, denominator = self.ratio
        return size * (denominator - numerator) // denominator + 1

    def _members(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a block's sorted shingle hashes and its distinct (document index, shingle index) pairs."""
        lengths = cell_to_numpy(block["lengths"])
        word_indices = get_word_indices(block)
        ngram_size = self.ngram_words
        offsets = sizes_to_offsets(lengths + ngram_size)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], lengths)] = get_word_hashes(block)[
            word_indices
        ]
        hashes = hash_rows(
            [
                padded[shift : len(padded) - ngram_size + shift]
                for shift in range(ngram_size)
            ]
        )
        shingle_counts = np.where(
            lengths > 0, np.maximum(1, lengths - ngram_size + 1), 0
        )
        shingle_hashes, shingle_indices = np.unique(
            hashes[concat_ranges(offsets[:-1], shingle_counts)] >> _CLASS_BITS,
            return_inverse=True,
        )
        pairs = np.sort(
            np.repeat(np.arange(len(shingle_counts)), shingle_counts) << 32
            | shingle_indices
        )
        pairs = pairs[changes(pairs)]
        return shingle_hashes, pairs >> 32, pairs & 0xFFFFFFFF

    def count_shingles(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's shingle hashes and their document frequencies within the block."""
        shingle_hashes, _, shingle_indices = self._members(block)
        return shingle_hashes, np.bincount(shingle_indices)

    def order_sets(self, block: Block, totals: pa.Table) -> pa.Table:
        """Build each document's sorted ``tokens``, or NULL if no other document contains a token of its prefix.

        ``prefix`` excludes the ``skipped`` tokens that are unique to the document. ``parity`` has one bit for
        each of 256 hash buckets; the number of differing bits is a lower bound on the number of differing tokens.
        """
        shingle_hashes, doc_indices, shingle_indices = self._members(block)
        doc_frequencies = scatter_by_index(
            totals, "total", np.bincount(shingle_indices)
        )
        frequency_classes = np.minimum(
            np.ceil(2 * np.log2(doc_frequencies)), 63
        ).astype(np.uint64)
        sizes = np.bincount(doc_indices, minlength=len(block["docs"]))
        digests = []
        skipped_counts = []
        prefixes = []
        parities = []
        token_sets = []
        for tokens in np.split(
            (frequency_classes << _HASH_BITS | shingle_hashes)[shingle_indices],
            np.cumsum(sizes)[:-1],
        ):
            tokens.sort()
            n_skipped = int(np.searchsorted(tokens, np.uint64(1) << _HASH_BITS))
            prefix = tokens[n_skipped : self.prefix_length(len(tokens))]
            bucket_counts = np.bincount(
                tokens.astype(np.uint8), minlength=64 * _PARITY_WORDS
            )
            digests.append(xxhash.xxh3_128_digest(tokens))
            skipped_counts.append(n_skipped)
            prefixes.append(prefix.view(np.int64))
            parities.append(
                np.packbits(bucket_counts & 1).view(np.int64) if len(prefix) else None
            )
            token_sets.append(tokens.tobytes() if len(prefix) else None)
        return per_document(
            block,
            size=sizes,
            digest=digests,
            skipped=skipped_counts,
            prefix=pa.array(prefixes, pa.list_(pa.int64())),
            parity=pa.array(parities, pa.list_(pa.int64())),
            tokens=pa.array(token_sets, pa.binary()),
        )

    def verify(self, left: np.ndarray, right: np.ndarray) -> float | None:
        """Return the Jaccard similarity of two sorted sets, or None if it is below the threshold."""
        numerator, denominator = self.ratio
        total_size = len(left) + len(right)
        min_overlap = -(-numerator * total_size // (numerator + denominator))
        pivot = min(
            tokens[self.prefix_length(len(tokens)) - 1] for tokens in (left, right)
        )
        prefixes, suffixes = zip(
            *(np.split(x, [np.searchsorted(x, pivot, "right")]) for x in (left, right))
        )
        overlap = len(np.intersect1d(*prefixes, assume_unique=True))
        if (
            overlap
            + (
                sum(map(len, suffixes))
                - _hamming_lower_bound(*suffixes, _SUFFIX_FILTER_DEPTH)
            )
            // 2
            < min_overlap
        ):
            return None
        overlap += len(np.intersect1d(*suffixes, assume_unique=True))
        return overlap / (total_size - overlap) if overlap >= min_overlap else None


class _PrefixIndex:
    """Inverted index of all documents' materialized sets, the distinct sets that may match, and their prefix postings."""

    def __init__(
        self, workspace: Workspace, docs: DataFrame, config: SimilarityConfig
    ) -> None:
        self._work, self._similarity = workspace, config
        blocks = workspace.store(build_word_blocks(docs))
        totals = [
            workspace.store(part)
            for part in compute_cross_block_totals(blocks, config.count_shingles)
        ]
        self.sets = cogroup_blocks_in_parts(
            workspace, blocks, totals, config.order_sets, _SETS, _SET_PARTS
        )
        workspace.discard(blocks, *totals)

        first_value_exprs = {
            name: f"first({name})"
            for name in ("size", "skipped", "prefix", "parity", "tokens")
        }
        agg_exprs = to_named_columns(
            n_docs="count(*)",
            first_doc="min(struct(doc_order, text_hash, doc_id))",
            **first_value_exprs,
        )
        distinct_sets = (
            self.sets.where("parity IS NOT NULL").groupBy("digest").agg(*agg_exprs)
        )
        self.nodes = workspace.store(
            distinct_sets.withColumn("node", F.monotonically_increasing_id())
        )

        # If this is the first token two sets share, only tokens from this position on can overlap, which caps
        # the other set's size at ``reach``. This is the positional filter, or the length filter at position 0.
        numerator, denominator = config.ratio
        reach_expr = f"(size - skipped - place) * {numerator + denominator} div {numerator} - size AS reach"
        prefix_tokens = self.nodes.select(
            "node",
            "size",
            "skipped",
            "parity",
            F.posexplode("prefix").alias("place", "token"),
        )
        self.postings = prefix_tokens.selectExpr(
            "token", "node", "size", "parity", reach_expr
        )

    def _compatible(self) -> str:
        """Return a SQL predicate for whether postings ``x`` and ``y`` may belong to similar sets."""
        numerator, denominator = self._similarity.ratio
        parity_distance = " + ".join(
            f"bit_count(x.parity[{i}] ^ y.parity[{i}])" for i in range(_PARITY_WORDS)
        )
        return (
            "x.size <= y.reach AND y.size <= x.reach "
            f"AND ({parity_distance}) * {denominator + numerator}L <= (x.size + y.size) * {denominator - numerator}"
        )

    @staticmethod
    def _distinct_pairs(joined_df: DataFrame) -> DataFrame:
        return joined_df.selectExpr(
            "least(x.node, y.node) AS a", "greatest(x.node, y.node) AS b"
        ).distinct()

    def hub_candidates(self) -> DataFrame:
        """Pair each posting with its token's hub only: the posting with the largest ``reach - size``."""
        hubs = self.postings.groupBy("token").agg(
            *to_named_columns(y="min(struct(size - reach, node, size, reach, parity))")
        )
        joined_df = self.postings.selectExpr("token", "struct(*) AS x").join(
            self._work.store(hubs), "token"
        )
        return self._distinct_pairs(
            joined_df.where(f"x.node != y.node AND {self._compatible()}")
        )

    def candidates(self, components: DataFrame | None = None) -> DataFrame:
        """Return all candidate pairs that pass the filters, excluding pairs within one of the known ``components``.

        Postings are first joined with one summary row per token and component, so pairs within a component
        are never generated. The smaller set of a pair is indexed by a shorter prefix, which is sufficient for it.
        """
        postings = _with_components(self.postings, components)
        indexed = postings.where("reach >= size").selectExpr(
            "token", "component AS other", "struct(*) AS y"
        )
        component_bounds = indexed.groupBy("token", "other").agg(
            *to_named_columns(least_size="min(y.size)", most_reach="max(y.reach)")
        )
        probes = (
            postings.selectExpr("token", "struct(*) AS x")
            .join(component_bounds, "token")
            .where("x.component != other")
        )
        probes = probes.where(
            "x.size BETWEEN least_size AND most_reach AND least_size <= x.reach"
        )
        joined_df = probes.join(indexed, ["token", "other"])
        return self._distinct_pairs(
            joined_df.where(
                f"(y.size, y.node) < (x.size, x.node) AND {self._compatible()}"
            )
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Verify and materialize the node pairs ``a``, ``b`` with their ``similarity``, or NULL if below the threshold."""
        verify = self._similarity.verify

        def verify_pairs(tokens_a: pa.Array, tokens_b: pa.Array) -> pa.Array:
            set_pairs = (
                (np.frombuffer(tokens.as_buffer(), np.uint64) for tokens in pair)
                for pair in zip(tokens_a, tokens_b)
            )
            return pa.array([verify(*pair) for pair in set_pairs], pa.float64())

        for side in "ab":
            pairs = pairs.join(
                self.nodes.selectExpr(f"node AS {side}", f"tokens AS tokens_{side}"),
                side,
            )
        similarity = F.arrow_udf(verify_pairs, "double")("tokens_a", "tokens_b")
        return self._work.store(pairs.select("a", "b", similarity.alias("similarity")))

    def per_document(self, results_df: DataFrame) -> DataFrame:
        """Join ``results_df`` to every document on its set's ``digest``; sets that cannot match skip the join."""
        columns = ["doc_id", *DOC_KEY, F.col("size").alias("n_shingles"), "digest"]
        joined_df = (
            self.sets.where("parity IS NOT NULL")
            .select(*columns)
            .join(results_df, "digest")
        )
        unmatched_df = self.sets.where("parity IS NULL").select(*columns)
        return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def _with_components(df: DataFrame, components: DataFrame | None) -> DataFrame:
    if components is None:
        return df.withColumn("component", F.col("node"))
    return df.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _filter_similar_pairs(verified_pairs: DataFrame) -> DataFrame:
    return verified_pairs.where("similarity IS NOT NULL")


def find_similarity_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id``, ``is_first`` and ``DOC_KEY``.

    ``component_id`` is the smallest ID in the connected component, and ``is_first`` flags that document.
    Sets are first compared with one hub per prefix n-gram, which connects a large group of near-duplicates
    in linear time. The full join then covers every pair that is not yet connected, so the groups are
    exactly the connected components of the full similarity graph.

    Each input row has one output row, and duplicate rows get identical results. A NULL ID sorts last in its group,
    and a text without words forms its own group. Other columns are ignored. Empty input gives empty output.
    """
    with Workspace(docs.sparkSession, "jaccard") as workspace:
        index = _PrefixIndex(workspace, docs, config)
        hub_pairs = index.verified(index.hub_candidates())
        components = connected_components(workspace, _filter_similar_pairs(hub_pairs))
        cross_component_edges = _filter_similar_pairs(
            index.verified(
                index.candidates(components).join(hub_pairs, ["a", "b"], "left_anti")
            )
        )
        if not cross_component_edges.isEmpty():
            components = connected_components(
                workspace, cross_component_edges.select("a", "b").union(components)
            )
        members = workspace.store(
            _with_components(
                index.nodes.select("node", "digest", "first_doc"), components
            )
        )
        representatives = workspace.store(
            members.groupBy("component").agg(*to_named_columns(leader="min(first_doc)"))
        )
        groups = index.per_document(
            members.join(representatives, "component").select("digest", "leader")
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(leader.doc_id, doc_id) AS component_id",
            "coalesce(leader.doc_order = doc_order AND leader.text_hash = text_hash, true) AS is_first",
            *DOC_KEY,
        )
        return checkpointed(groups)


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs between equivalence classes of identical sets, and the members of those classes.

    Pairs have ``class_a``, ``class_b`` and ``similarity``. Members have ``doc_id``, ``n_shingles``,
    ``class_id`` (the smallest ID with the same set) and ``n_links`` (the number of other rows that match
    this one). A group of n distinct near-duplicates has about n * n / 2 pairs; ``find_similarity_groups``
    avoids generating them. See that function for edge case handling.
    """
    with Workspace(docs.sparkSession, "jaccard") as workspace:
        index = _PrefixIndex(workspace, docs, config)
        edges = _filter_similar_pairs(index.verified(index.candidates()))
        for side in "ab":
            endpoints = index.nodes.selectExpr(
                f"node AS {side}",
                f"first_doc.doc_id AS id_{side}",
                f"n_docs AS docs_{side}",
            )
            edges = edges.join(endpoints, side)
        sorted_ids = "array_sort(array(id_a, id_b))"
        pairs = edges.selectExpr(
            f"{sorted_ids}[0] AS class_a", f"{sorted_ids}[1] AS class_b", "similarity"
        )
        neighbours = edges.selectExpr("stack(2, a, docs_b, b, docs_a) AS (node, docs)")
        classes = index.nodes.join(
            neighbours.groupBy("node").agg(*to_named_columns(docs="sum(docs)")),
            "node",
            "left",
        )
        members = index.per_document(
            classes.select("digest", "first_doc", "n_docs", "docs")
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(first_doc.doc_id, doc_id) AS class_id",
            "coalesce(n_docs - 1, 0) + coalesce(docs, 0) AS n_links",
        )
        return checkpointed(pairs), checkpointed(members)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the first document of each ``find_similarity_groups`` group unchanged."""
    groups = find_similarity_groups(docs, config)
    duplicate_keys = (
        groups.where("is_first").groupBy(*DOC_KEY).count().where("count > 1")
    )
    return exclude_and_deduplicate(
        docs, groups.where("NOT is_first"), checkpointed(duplicate_keys)
    )
