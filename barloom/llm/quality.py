"""Rule-based document quality filtering using a failure bitmask.

Texts are scanned once to compute metrics and evaluate every rule. The resulting table holds the metrics
and one bit per failed rule. Applying policies, comparing them and running ablations are then bitwise
operations on that table, which can be stored without the texts.
"""

from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.columns import to_named_columns
from barloom.llm.batches import (
    TextSegments,
    add_text_metrics,
    to_text_segments,
    split_words,
)
from barloom.llm.workspace import store
from barloom.operators.panel import union_by_name

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letter_words",
]

# Failure condition for each rule. A rule's position is its bit in stored bitmasks, so only append new rules.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "few_letters": "100 * n_letter_words < 70 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}

# Rules enforced by each policy version. A version must not change once it is in use.
POLICIES = {
    1: ("too_short", "repeated_phrases"),
    2: (
        "too_short",
        "repeated_phrases",
        "many_symbols",
        "repeated_lines",
        "few_letters",
        "odd_word_length",
    ),
}
BASE_POLICY = POLICIES[1]
CURRENT_POLICY = POLICIES[2]

_SYMBOL_PATTERN = "[#*$%&|<>]"


def _in_repeated_phrase(words: TextSegments) -> np.ndarray:
    """Return a mask of the words that belong to a trigram occurring more than once in the same text."""
    vocab_size = len(words.distinct)
    word_ids = words.ids
    text_indices = words.owners
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    _, bigram_ids = np.unique(
        (text_indices[starts] * vocab_size + word_ids[starts]) * vocab_size
        + word_ids[starts + 1],
        return_inverse=True,
    )
    _, trigram_ids, counts = np.unique(
        bigram_ids * vocab_size + word_ids[starts + 2],
        return_inverse=True,
        return_counts=True,
    )
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[starts[counts[trigram_ids] > 1, None] + np.arange(3)] = True
    return is_repeated


def _compute_text_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    lines = to_text_segments(pc.split_pattern(texts, "\n"))

    def count_per_text(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(texts))

    def sum_per_text(distinct_word_values: pa.Array) -> np.ndarray:
        values = distinct_word_values.to_numpy(zero_copy_only=False)[words.ids]
        return np.bincount(words.owners, values, len(texts)).astype(np.int64)

    _, unique_line_indices = np.unique(
        lines.owners * len(lines.distinct) + lines.ids, return_index=True
    )
    return {
        "n_words": count_per_text(words.owners),
        "word_chars": sum_per_text(pc.utf8_length(words.distinct)),
        "n_symbols": sum_per_text(
            pc.count_substring_regex(words.distinct, _SYMBOL_PATTERN)
        ),
        "n_dup_lines": count_per_text(lines.owners)
        - count_per_text(lines.owners[unique_line_indices]),
        "n_repeat_words": count_per_text(words.owners[_in_repeated_phrase(words)]),
        "n_lines": count_per_text(lines.owners),
        "n_letter_words": sum_per_text(
            pc.match_substring_regex(words.distinct, r"\pL")
        ),
    }


def rule_mask(policy: Iterable[str], rules: Mapping[str, str] = RULES) -> int:
    """Return the bitmask of the rules named in ``policy``."""
    return sum(1 << list(rules).index(name) for name in set(policy))


def compute_quality_metrics(
    docs: DataFrame, rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Add the ``METRIC_COLUMNS`` for each full text and a ``failures`` bitmask with one bit per failed rule.

    Words are split on ASCII whitespace and lines on line feeds. Both are compared exactly, and blank lines
    are ignored. NULL or empty text gets 0 for every metric and so fails ``too_short``. Rows are evaluated
    independently, including duplicates. Other columns pass through unless they share an output column's name.
    """
    if len(rules) > 63:
        raise ValueError("a ledger has room for 63 rules")
    bit_exprs = (
        f"if({condition}, {1 << bit}L, 0L)"
        for bit, condition in enumerate(rules.values())
    )
    metrics = add_text_metrics(
        docs,
        _compute_text_metrics,
        ", ".join(f"{name} long" for name in METRIC_COLUMNS),
    )
    return metrics.withColumn("failures", F.expr(" | ".join(["0L", *bit_exprs])))


def write_quality_metrics(
    docs: DataFrame, path: str, rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Write ``doc_id`` and the ``compute_quality_metrics`` results to the new directory ``path`` and read them back."""
    return store(
        compute_quality_metrics(docs.select("doc_id", "text"), rules).drop("text"), path
    )


def passes(
    policy: Iterable[str] = CURRENT_POLICY, rules: Mapping[str, str] = RULES
) -> Column:
    """Return a boolean column that is true when a metrics row passes every rule in ``policy``."""
    return F.col("failures").bitwiseAND(rule_mask(policy, rules)) == 0


def _aggregate_failures_by_mask(
    metrics: DataFrame, key_column: str, masks: Mapping
) -> DataFrame:
    """Count documents and words per ``failures`` value, then explode to one row per entry in ``masks``."""
    failure_counts = metrics.groupBy("failures").agg(
        *to_named_columns(docs="count(*)", words="sum(n_words)")
    )
    mask_map = F.create_map(
        *(
            x
            for key, mask in masks.items()
            for x in (F.lit(key), F.lit(mask).cast("long"))
        )
    )
    return failure_counts.select("*", F.explode(mask_map).alias(key_column, "mask"))


def compute_ablations(
    metrics: DataFrame,
    policy: Iterable[str] = CURRENT_POLICY,
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """For each rule in ``policy``, count failing documents and the documents and words regained by removing only it."""
    masks = {name: rule_mask([name], rules) for name in policy}
    is_only_failure = f"failures & {sum(masks.values())}L = mask"
    aggregations = to_named_columns(
        failed_docs="sum(if(failures & mask != 0, docs, 0))",
        regained_docs=f"sum(if({is_only_failure}, docs, 0))",
        regained_words=f"sum(if({is_only_failure}, words, 0))",
    )
    return (
        _aggregate_failures_by_mask(metrics, "rule", masks)
        .groupBy("rule")
        .agg(*aggregations)
    )


def compare_policies(
    metrics: DataFrame,
    policies: Mapping[int, Iterable[str]] = POLICIES,
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """Return each policy version's retained document and word counts and a bitmask of the rules that reject any row."""
    masks = {version: rule_mask(policy, rules) for version, policy in policies.items()}
    aggregations = to_named_columns(
        kept_docs="sum(if(failures & mask = 0, docs, 0))",
        kept_words="sum(if(failures & mask = 0, words, 0))",
        active_rules="bit_or(failures & mask)",
    )
    return (
        _aggregate_failures_by_mask(metrics, "version", masks)
        .groupBy("version")
        .agg(*aggregations)
    )


def build_policy_report(
    metrics: DataFrame,
    policies: Mapping[int, Iterable[str]] = POLICIES,
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """Join the ``compute_ablations`` results for each policy version with that version's retention totals."""
    ablations = union_by_name(
        compute_ablations(metrics, policies[version], rules).withColumn(
            "version", F.lit(version)
        )
        for version in policies
    )
    return ablations.join(compare_policies(metrics, policies, rules), "version")
