"""Global prefix sums over a DataFrame, without moving all rows to a single partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.workspace import Workspace
from barloom.session import create_local_df


def with_prefix_sums(
    workspace: Workspace,
    df: DataFrame,
    order_by: Sequence[str | Column],
    sum_exprs: Mapping[str, str],
) -> DataFrame:
    """Add a column per entry in ``sum_exprs``: the sum of its non-NULL SQL expression over all preceding rows.

    Rows are range-partitioned and materialized, which keeps the partitions stable even if executors are lost.
    Per-partition totals are collected and broadcast as offsets, and each partition then sums its own rows.
    Sampling the range boundaries scans ``df`` an extra time, so it should be materialized and narrow.
    """
    partitioned = workspace.store(
        df.repartitionByRange(*order_by).withColumn("range_id", F.spark_partition_id())
    )
    totals = partitioned.groupBy("range_id").agg(
        *(F.sum(F.expr(expr)).alias(name) for name, expr in sum_exprs.items())
    )
    sorted_totals = sorted(totals.collect())
    start_values = [
        accumulate((row[name] for row in sorted_totals), initial=0)
        for name in sum_exprs
    ]
    offsets = create_local_df(
        df.sparkSession,
        zip((row.range_id for row in sorted_totals), *start_values),
        totals.schema,
    )
    preceding_window = (
        Window.partitionBy("range_id")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = {
        name: F.col(name) + F.zeroifnull(F.sum(F.expr(expr)).over(preceding_window))
        for name, expr in sum_exprs.items()
    }
    return (
        partitioned.join(F.broadcast(offsets), "range_id")
        .withColumns(prefix_sums)
        .drop("range_id")
    )
