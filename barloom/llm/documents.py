"""Document key, sampling and join helpers for document DataFrames."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.session import checkpointed

# Composite key used to identify and sort documents. Both columns are non-NULL.
DOC_KEY = ["doc_order", "text_hash"]
DOC_KEY_SCHEMA = "doc_order long, text_hash long"

# A word is a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

_MAX_DOC_ID = 2**63 - 1
_SAMPLE_HASH_RANGE = 2**53
_MAX_LABELS = 1000

# Extra hashes kept by the pre-filter, so that even very small samples do not come up short by chance.
_OVERSAMPLE_MARGIN = 50


def doc_key_columns() -> list[Column]:
    """Return the ``DOC_KEY`` column expressions, derived from ``doc_id`` and ``text``."""
    doc_order = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    return [
        doc_order.alias("doc_order"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def text_or_empty() -> Column:
    """Return the ``text`` column with NULL replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def apply_to_utf8_bytes(text: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the UTF-8 bytes of ``text``, avoiding the copy a column would incur on every slice."""
    return F.transform(F.array(text.cast("binary")), lambda data: func(data))[0]


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of the string ``doc_id`` modulo ``num_folds`` equals ``fold``; false for NULL IDs."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Expand a struct column into top-level columns, overwriting existing columns with the same names."""
    field_names = df.schema[struct_col].dataType.names
    return df.withColumns({name: F.col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )


def join_on_doc_key(docs: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join ``docs`` with ``results_df``, which must have at most one row per ``DOC_KEY``."""
    *join_keys, result_col = (
        unique_column_name(docs, name) for name in (*DOC_KEY, "_found")
    )
    left = docs.withColumns(dict(zip(join_keys, doc_key_columns(), strict=True)))
    right = results_df.select(
        *DOC_KEY, F.struct(*results_df.drop(*DOC_KEY).columns)
    ).toDF(*join_keys, result_col)
    return flatten_struct(
        left.join(right, join_keys, "left").drop(*join_keys), result_col
    )


def exclude_and_deduplicate(
    docs: DataFrame, excluded_keys: DataFrame, duplicate_keys: DataFrame | None = None
) -> DataFrame:
    """Drop rows whose ``DOC_KEY`` is in ``excluded_keys`` and keep one row per remaining key in ``duplicate_keys``.

    Only rows matching ``duplicate_keys`` are deduplicated, and each task shuffles one row per key.
    """
    join_keys = [unique_column_name(docs, name) for name in DOC_KEY]
    keyed_df = docs.withColumns(dict(zip(join_keys, doc_key_columns(), strict=True)))

    def join_with(keys_df: DataFrame, how: str) -> DataFrame:
        return keyed_df.join(keys_df.select(*DOC_KEY).toDF(*join_keys), join_keys, how)

    if duplicate_keys is None or duplicate_keys.isEmpty():
        return join_with(excluded_keys, "left_anti").drop(*join_keys)
    unique_df = join_with(
        excluded_keys.select(*DOC_KEY).union(duplicate_keys.select(*DOC_KEY)),
        "left_anti",
    )
    return unique_df.union(
        join_with(duplicate_keys, "left_semi").dropDuplicates(join_keys)
    ).drop(*join_keys)


def sample_per_label(df: DataFrame, limit: int) -> tuple[DataFrame, dict]:
    """Return a stratified sample of up to ``limit`` distinct rows per non-NULL ``label``, and each label's row count.

    Rows with the smallest hashes are selected, so the sample is independent of partitioning. Each label's cutoff
    is computed from the hashes alone, pre-filtered to about twice the limit. Full rows are never grouped by label.
    """

    def lookup_by_label(mapping: Mapping) -> Column:
        return F.create_map(*(F.lit(x) for entry in mapping.items() for x in entry))[
            F.col("label")
        ]

    hashed_df = df.where("label IS NOT NULL").withColumn(
        "draw", F.pmod(F.xxhash64(*df.columns), _SAMPLE_HASH_RANGE) / _SAMPLE_HASH_RANGE
    )
    label_hashes = checkpointed(hashed_df.select("label", "draw"))
    label_counts = (
        label_hashes.groupBy("label")
        .agg(F.count("*"), F.count_distinct("draw"))
        .take(_MAX_LABELS + 1)
    )
    if len(label_counts) > _MAX_LABELS:
        raise ValueError(f"there are over {_MAX_LABELS} different labels")
    if not label_counts:
        return df.limit(0), {}
    fractions = {
        label: (2 * limit + _OVERSAMPLE_MARGIN) / n_distinct
        for label, _, n_distinct in label_counts
    }
    cutoff_expr = F.array_max(F.slice(F.sort_array(F.collect_set("draw")), 1, limit))
    cutoffs = dict(
        label_hashes.where(F.col("draw") < lookup_by_label(fractions))
        .groupBy("label")
        .agg(cutoff_expr)
        .collect()
    )
    sample_df = (
        hashed_df.where(F.col("draw") <= lookup_by_label(cutoffs))
        .select(*df.columns)
        .distinct()
    )
    return sample_df, {label: count for label, count, _ in label_counts}
