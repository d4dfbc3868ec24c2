"""Exact global ranking and order statistics without moving all rows to a single partition."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.columns import to_named_columns
from barloom.session import checkpointed

# Number of low bits in which monotonically_increasing_id stores the row number within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class RankedRows:
    """Rows with a consecutive, zero-based ``position`` column, and their total count."""

    rows: DataFrame
    count: int


def rank_rows(df: DataFrame, order_cols: Sequence[str]) -> RankedRows:
    """Assign global row numbers ordered by ``order_cols``, which should uniquely identify each row.

    Rows are range-partitioned, sorted and checkpointed, so the numbering survives executor loss.
    Only partition sizes are collected. Pass a narrow DataFrame, since it is materialized once.
    """
    # Cache the input to avoid recomputing it when sampling the range boundaries. The extra
    # column keeps this cache entry separate from any that the caller holds.
    cached_df = df.selectExpr("*", "true AS _cached").persist()
    try:
        sorted_df = cached_df.repartitionByRange(*order_cols).sortWithinPartitions(
            *order_cols
        )
        indexed_df = checkpointed(
            sorted_df.selectExpr("*", "monotonically_increasing_id() AS _slot")
        )
    finally:
        cached_df.unpersist()
    partition_id_expr = f"int(shiftright(_slot, {_ROW_BITS}))"
    partition_sizes = dict(
        indexed_df.groupBy(*to_named_columns(range_id=partition_id_expr))
        .count()
        .collect()
    )
    offsets = list(
        accumulate(
            (
                partition_sizes.get(i, 0)
                for i in range(max(partition_sizes, default=0) + 1)
            ),
            initial=0,
        )
    )
    offset_expr = (
        f"array({', '.join(f'{value}L' for value in offsets)})[{partition_id_expr}]"
    )
    position_expr = f"{offset_expr} + _slot % {1 << _ROW_BITS} AS position"
    return RankedRows(indexed_df.selectExpr(*df.columns, position_expr), offsets[-1])


def flag_median_rows(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``is_middle``, true for the one or two middle rows of each group sorted by ``order_cols``.

    Averaging the sort value over those rows gives its exact median. Unlike Spark's ``median``, this never
    holds a group's values in one task. It is intended for a bounded number of large groups, such as
    years, since one row per group is broadcast. Group columns must not be NULL.
    """
    ranked_df = rank_rows(df, [*group_cols, *order_cols]).rows
    bounds_df = ranked_df.groupBy(*group_cols).agg(
        *to_named_columns(_ends="min(position) + max(position)")
    )
    return ranked_df.join(F.broadcast(bounds_df), list(group_cols)).selectExpr(
        *df.columns, "abs(2 * position - _ends) <= 1 AS is_middle"
    )
