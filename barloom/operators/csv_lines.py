"""Parse and validate lines from CSV files whose headers vary between files.

Inputs are ``lines_df`` (``file_name``, ``line``) and ``headers_df`` (``file_name``, ``header``). Each line
is validated independently, so a large file is processed in parallel with one task per block.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.functions.columns import (
    to_select_exprs,
    first_matching_label,
    to_named_columns,
)
from barloom.functions.dates import DAILY_CSV, DailyFilePattern
from barloom.functions.text import (
    split_csv_fields,
    literal,
    parse_field,
    parse_daily_field,
)
from barloom.operators.drops import with_file_date
from barloom.schemas import BAR_SCHEMA

# Candidate types for schema inference on uploads, in order of preference. The fallback is string.
_UPLOAD_TYPES = ["boolean", "bigint", "double", "date"]

IS_CSV = "endswith(lower(file_name), '.csv')"
EMPTY_LINE = "empty_line"


def sanitize_column_names(
    names: Iterable[str], reserved: Iterable[str] = ()
) -> list[str]:
    """Return the names in order, suffixing empty, reserved or duplicate ones (ignoring case) with their ordinal."""
    seen = {"", *map(str.lower, reserved)}
    sanitized = []
    for ordinal, name in enumerate(names):
        while name.lower() in seen:
            name = f"{name or 'column'}_{ordinal}"
        seen.add(name.lower())
        sanitized.append(name)
    return sanitized


def parse_daily_layouts(
    headers_df: DataFrame,
    file_pattern: DailyFilePattern = DAILY_CSV,
    schema: StructType = BAR_SCHEMA,
) -> DataFrame:
    """Return each file's date, header ``names``, schema column positions (``places``) and any ``file_fault``."""
    files_df = with_file_date(headers_df, file_pattern).selectExpr(
        "*", f"{split_csv_fields('header')} AS names"
    )
    positions_sql = ", ".join(
        f"int(array_position(names, {literal(name)})) - 1"
        for name in schema.fieldNames()
    )
    layouts_df = files_df.selectExpr(
        "file_name", "file_date", "names", f"array({positions_sql}) AS places"
    )
    error_expr = first_matching_label(
        {
            "bad_name": "file_date IS NULL",
            "no_header": "names IS NULL",
            "missing_column": "array_contains(places, -1)",
        }
    )
    return layouts_df.selectExpr("*", f"{error_expr} AS file_fault")


def mark_headers(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Replace ``starts_file`` with an ``is_header`` flag on lines that were read with their headers.

    File scans provide no line numbers, so every line in a file's first block that equals its header is flagged.
    ``headers_df`` is safe to broadcast: it has one line per file, already read by the driver.
    """
    if "starts_file" not in lines_df.columns:
        return lines_df
    joined_df = lines_df.join(
        F.broadcast(headers_df.select("file_name", "header")), "file_name", "left"
    )
    return joined_df.selectExpr(
        "file_name", "line", "starts_file AND line <=> header AS is_header"
    )


def drop_header_rows(df: DataFrame) -> DataFrame:
    """Drop one row flagged by ``mark_headers`` per file, keeping any repeated headers.

    Spark's CSV reader can also skip headers, but it discards lines that contain only spaces.
    """
    if "is_header" not in df.columns:
        return df
    row_number_expr = (
        "row_number() OVER (PARTITION BY file_name ORDER BY line) AS _copy"
    )
    repeated_headers_df = (
        df.where("is_header")
        .selectExpr("*", row_number_expr)
        .where("_copy > 1")
        .drop("_copy")
    )
    return df.where("NOT is_header").union(repeated_headers_df).drop("is_header")


def validate_daily_lines(
    lines_df: DataFrame, layouts_df: DataFrame, schema: StructType = BAR_SCHEMA
) -> DataFrame:
    """Add each line's ``file_date``, parsed ``bar`` struct and ``fault`` code (NULL if valid).

    Lines with columns not in ``schema`` also keep all their raw ``fields`` as strings.
    """
    # Only validly named files are kept, so the broadcast holds at most one small row per calendar day.
    valid_layouts_df = layouts_df.where("file_fault IS NULL").selectExpr(
        "file_name", "file_date", "places", "size(names) AS width"
    )
    split_df = lines_df.join(
        F.broadcast(valid_layouts_df), "file_name", "left"
    ).selectExpr("*", f"{split_csv_fields('line')} AS fields")

    value_exprs, field_errors = {}, {}
    for index, column in enumerate(schema):
        field_expr = f"get(fields, places[{index}])"
        value_exprs[f"value_{index}"], has_value = parse_daily_field(
            field_expr, column.dataType.simpleString()
        )
        field_errors[f"bad_{column.name}"] = f"value_{index} IS NULL AND {has_value}"

    line_error = first_matching_label(
        {
            EMPTY_LINE: "line = ''",
            "bad_file": "file_date IS NULL",
            "field_count": "size(fields) != width",
        }
    )
    return split_df.selectExpr("*", *to_select_exprs(value_exprs)).selectExpr(
        *lines_df.columns,
        "file_date",
        f"struct({', '.join(to_select_exprs(dict(zip(schema.fieldNames(), value_exprs))))}) AS bar",
        f"if(width > {len(schema)}, fields, NULL) AS fields",
        f"coalesce({line_error}, {first_matching_label(field_errors)}) AS fault",
    )


def accepted_rows(
    checked: DataFrame, further: Iterable[tuple[str, int]] = ()
) -> DataFrame:
    """Return the parsed bars of valid lines, with ``file_date`` and the extra (name, index) fields in ``further``."""
    extra_exprs = {
        name: parse_field(f"fields[{index}]", "string") for name, index in further
    }
    return checked.where("fault IS NULL").selectExpr(
        "file_date", "bar.*", *to_select_exprs(extra_exprs)
    )


def rejected_lines(checked: DataFrame) -> DataFrame:
    """Return the raw, non-empty lines that failed validation."""
    return checked.where(f"fault != '{EMPTY_LINE}'").select(
        "file_name", "line", "fault"
    )


def line_counts(checked: DataFrame) -> DataFrame:
    """Return each file's accepted, rejected and empty line counts, and its latest accepted date."""
    return checked.groupBy("file_name").agg(
        *to_named_columns(
            accepted_lines="count_if(fault IS NULL)",
            rejected_lines=f"count_if(fault != '{EMPTY_LINE}')",
            empty_lines=f"count_if(fault = '{EMPTY_LINE}')",
            newest_date="max(if(fault IS NULL, bar.date, NULL))",
        )
    )


def _records(lines_df: DataFrame) -> DataFrame:
    return lines_df.where("line != ''").selectExpr(
        "file_name", f"{split_csv_fields('line')} AS fields"
    )


def profile_uploads(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Return the name, inferred type and null count of each column in each CSV file.

    ``fault`` is set on all rows of a file with a missing header or a mismatched field count. Types are
    inferred in one pass: each field yields a bitmask of compatible types, and these are ANDed per column.
    """
    type_bits = {dtype: 1 << index for index, dtype in enumerate(_UPLOAD_TYPES)}
    type_masks = type_bits | {"bigint": type_bits["bigint"] | type_bits["double"]}
    when_clauses = " ".join(
        f"WHEN {parse_field('field', dtype)} IS NOT NULL THEN {type_masks[dtype]}"
        for dtype in type_masks
    )
    fields_df = _records(lines_df.where(IS_CSV)).selectExpr(
        "file_name", "size(fields) AS width", "posexplode(fields) AS (ordinal, field)"
    )
    stats_df = fields_df.groupBy("file_name", "ordinal").agg(
        *to_named_columns(
            fitting=f"bit_and(CASE WHEN field = '' THEN NULL {when_clauses} ELSE 0 END)",
            blanks="count_if(field = '')",
            narrowest="min(width)",
            widest="max(width)",
        )
    )
    columns_df = (
        headers_df.where(IS_CSV)
        .selectExpr(
            "file_name", f"{split_csv_fields(parse_field('header', 'string'))} AS names"
        )
        .selectExpr(
            "file_name",
            "size(names) AS width",
            "posexplode_outer(names) AS (ordinal, column_name)",
        )
    )
    type_expr = first_matching_label(
        {dtype: f"fitting & {bit} != 0" for dtype, bit in type_bits.items()}, "string"
    )
    is_ragged = (
        "bool_or(narrowest != width OR widest != width) OVER (PARTITION BY file_name)"
    )
    error_expr = first_matching_label(
        {"no_header": "ordinal IS NULL", "field_count": is_ragged}
    )
    return columns_df.join(stats_df, ["file_name", "ordinal"], "left").selectExpr(
        "file_name",
        "ordinal",
        "column_name",
        f"{type_expr} AS inferred_type",
        "coalesce(blanks, 0) AS null_count",
        f"{error_expr} AS fault",
    )


def parse_records(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse one file's lines into the columns of ``schema``, matching fields by position."""
    value_exprs = (
        parse_field(f"fields[{index}]", field.dataType.simpleString())
        for index, field in enumerate(schema)
    )
    return _records(lines_df).select(
        *(
            F.expr(expr).alias(field.name, metadata=field.metadata)
            for expr, field in zip(value_exprs, schema)
        )
    )
