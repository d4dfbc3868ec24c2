"""SQL expressions for splitting CSV records and strictly parsing their fields."""

from collections.abc import Iterable

DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# The regex a field must match to be parsed as each type. Spark's built-in casts are far more lenient.
_TYPE_PATTERNS = {
    "boolean": "(?i)true|false",
    "bigint": "[+-]?[0-9]+",
    "double": "[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?",
    "date": DATE_PATTERN,
    "timestamp_ntz": DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]+)?",
}

# Types that reuse one of the patterns above.
_TYPE_PATTERN_ALIASES = {
    **dict.fromkeys(["tinyint", "smallint", "int"], "bigint"),
    **dict.fromkeys(["float", "decimal"], "double"),
    "timestamp": "timestamp_ntz",
}

# Null markers that data vendors use in numeric columns.
_NUMERIC_NULL_VALUES = "'', 'N/A', 'NaN'"

# Matches one field and its trailing comma. Possessive quantifiers avoid a regex stack overflow on long fields.
_CSV_FIELD_PATTERN = '("(?:[^"]++|"")*+"|[^,]*+),'


def literal(text: str) -> str:
    """Return a SQL string literal, escaped so that Spark does not apply ``${variable}`` substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def is_one_of(value: str, allowed_values: Iterable[str]) -> str:
    """Return a predicate that is true when ``value`` is in ``allowed_values``."""
    in_list = ", ".join(map(literal, allowed_values))
    return f"{value} IN ({in_list})" if in_list else "false"


def quoted(name: str) -> str:
    """Quote a column name with backticks so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def whole(pattern: str) -> str:
    """Return a SQL literal for the regex ``pattern``, anchored to match the entire string."""
    return literal(rf"\A(?:{pattern})\z")


def split_csv_fields(line: str) -> str:
    """Split a CSV record into fields, stripping enclosing quotes and unescaping doubled quotes."""
    raw_fields = f"regexp_extract_all(concat({line}, ','), '{_CSV_FIELD_PATTERN}', 1)"
    unescaped_field = """replace(substring(field, 2, length(field) - 2), '""', '"')"""
    unquoted_fields = f"""transform({raw_fields}, field -> if(field LIKE '"%"', {unescaped_field}, field))"""
    return f"""if(contains({line}, '"'), {unquoted_fields}, split({line}, ','))"""


def _get_pattern_type(kind: str) -> str:
    return _TYPE_PATTERN_ALIASES.get(kind.partition("(")[0], kind)


def is_numeric_type(kind: str) -> bool:
    """Return whether the SQL type ``kind`` is numeric."""
    return _get_pattern_type(kind) in ("bigint", "double")


def parse_field(field: str, kind: str) -> str:
    """Parse ``field`` as the SQL type ``kind``; NULL if it is empty or malformed."""
    if kind == "string":
        return f"nullif({field}, '')"
    if _get_pattern_type(kind) not in _TYPE_PATTERNS:
        raise ValueError(f"a CSV field cannot hold the type {kind}")
    return f"if({field} RLIKE {whole(_TYPE_PATTERNS[_get_pattern_type(kind)])}, try_cast({field} AS {kind}), NULL)"


def parse_daily_field(field: str, kind: str) -> tuple[str, str]:
    """Return a daily file's field parsed as ``kind``, and a has-value predicate. Non-string types are trimmed."""
    text = field if kind == "string" else f"trim({field})"
    return (
        parse_field(text, kind),
        f"{text} NOT IN ({_NUMERIC_NULL_VALUES if is_numeric_type(kind) else literal('')})",
    )
