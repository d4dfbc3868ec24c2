"""Cast incoming rows to a table's schema and report the values that fail to cast."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType

from barloom.functions.casts import CheckedCast, checked_cast
from barloom.functions.columns import to_select_exprs
from barloom.functions.text import literal, quoted
from barloom.schemas import build_schema

CAST_ERRORS_SCHEMA = build_schema(
    **dict.fromkeys(
        ["file_name", "column_name", "value", "wanted_type", "row"], StringType()
    )
)


def _build_casts(df: DataFrame, schema: StructType) -> dict[str, CheckedCast]:
    source_types = dict(df.dtypes)
    return {
        field.name: checked_cast(
            quoted(field.name), source_types[field.name], field.dataType.simpleString()
        )
        for field in schema
    }


def conform_to_schema(
    df: DataFrame, schema: StructType, *passthrough_columns: str
) -> DataFrame:
    """Cast ``df`` to ``schema``, dropping rows with cast errors and keeping ``passthrough_columns``."""
    casts = _build_casts(df, schema)
    if error_conditions := [cast.is_unfit for cast in casts.values() if cast.is_unfit]:
        df = df.where(f"NOT ({' OR '.join(error_conditions)})")
    return df.selectExpr(
        *to_select_exprs({name: cast.value for name, cast in casts.items()}),
        *passthrough_columns,
    )


def misfits(df: DataFrame, schema: StructType) -> DataFrame | None:
    """Return one ``CAST_ERRORS_SCHEMA`` row per value that fails to cast, with its source row as JSON.

    Return None if the source types guarantee that every cast succeeds, so no data needs to be read.
    """
    error_conditions = {
        name: cast.is_unfit
        for name, cast in _build_casts(df, schema).items()
        if cast.is_unfit
    }
    if not error_conditions:
        return None

    def build_error_struct(name: str) -> str:
        fields = [
            literal(name),
            f"string({quoted(name)})",
            literal(schema[name].dataType.simpleString()),
        ]
        return f"if({error_conditions[name]}, struct({', '.join(to_select_exprs(dict(zip(CAST_ERRORS_SCHEMA.names[1:], fields))))}), NULL)"

    errors_expr = f"inline(array_compact(array({', '.join(map(build_error_struct, error_conditions))})))"
    return df.where(" OR ".join(error_conditions.values())).selectExpr(
        "file_name", errors_expr, "to_json(struct(*)) AS row"
    )
