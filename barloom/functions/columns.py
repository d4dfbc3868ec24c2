"""Helpers for using SQL expression strings with the DataFrame API."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.functions.text import literal, quoted


def to_select_exprs(exprs: Mapping[str, str]) -> list[str]:
    """Convert a mapping of alias to SQL expression into ``selectExpr`` arguments."""
    return [f"{expr} AS {quoted(alias)}" for alias, expr in exprs.items()]


def to_named_columns(**exprs: str) -> list[Column]:
    """Convert named SQL expressions into aliased columns for ``agg``, ``groupBy`` or ``observe``."""
    return [F.expr(expr) for expr in to_select_exprs(exprs)]


def all_not_null(columns: Iterable[str]) -> str:
    """Return a predicate that is true when none of the columns is NULL."""
    return (
        "(" + " AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns) + ")"
    )


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Build a CASE expression that returns the label of the first true condition, or ``otherwise``."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {when_clauses} ELSE {'NULL' if otherwise is None else literal(otherwise)} END"
