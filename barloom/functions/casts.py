"""Safe casts to a table's column types that flag invalid or lossy conversions instead of failing."""

from typing import NamedTuple

from barloom.functions.text import is_numeric_type, parse_daily_field, whole

_TEXT_PARSEABLE_TYPES = ("boolean", "date", "timestamp_ntz", "timestamp")
_CALENDAR_TYPES = ("date", "timestamp_ntz")

# Maps each source type to the types it can be widened to without loss.
_WIDENING_CASTS = {
    "tinyint": ("smallint", "int", "bigint", "float", "double"),
    "smallint": ("int", "bigint", "float", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
}

_ISO_TIMESTAMP_TZ_PATTERN = whole(
    "[-0-9]{10}[T ][:0-9]{8}(?:[.][0-9]+)?(?:Z|[+-][0-9]{2}:[0-9]{2})"
)


class CheckedCast(NamedTuple):
    """A cast expression and a predicate that flags failed or lossy casts (None if the cast always succeeds)."""

    value: str
    is_unfit: str | None = None


def _micros_to_timestamp_ntz(microseconds: str) -> str:
    """Convert epoch microseconds to a UTC ``timestamp_ntz``, regardless of the session time zone."""
    seconds = f"cast({microseconds} AS decimal(18, 0)) / 1000000"
    return f"(TIMESTAMP_NTZ '1970-01-01' + make_dt_interval(0, 0, 0, {seconds}))"


def cast_from_nanoseconds(value: str, target_type: str) -> str:
    """Cast epoch nanoseconds to a date or ``timestamp_ntz``. Spark reads pandas timestamps as such integers."""
    return f"cast({_micros_to_timestamp_ntz(f'{value} div 1000')} AS {target_type})"


def _cast_from_string(text: str, target_type: str) -> CheckedCast:
    value, has_value = parse_daily_field(text, target_type)
    if target_type in _CALENDAR_TYPES:
        parsed_tz = f"try_cast(if(trim({text}) RLIKE {_ISO_TIMESTAMP_TZ_PATTERN}, {text}, NULL) AS timestamp)"
        parsed_ntz = parse_daily_field(f"replace({text}, 'T', ' ')", "timestamp_ntz")[0]
        parsed_date = parse_daily_field(text, "date")[0]
        candidates = [
            parsed_ntz,
            parsed_date,
            _micros_to_timestamp_ntz(f"unix_micros({parsed_tz})"),
        ]
        value = f"coalesce({', '.join(f'cast({candidate} AS {target_type})' for candidate in candidates)})"
    return CheckedCast(value, f"({has_value} AND {value} IS NULL) IS TRUE")


def checked_cast(value: str, source_type: str, target_type: str) -> CheckedCast:
    """Build a checked cast of ``value`` from the SQL type ``source_type`` to ``target_type``.

    Numbers must round-trip unchanged. Strings must use the daily CSV format or be ISO timestamps. For date and time
    targets, timestamps truncate to dates, zoned timestamps are converted to UTC, and bigints are epoch nanoseconds.
    """
    if (
        source_type in (target_type, "void")
        or target_type == "string"
        or target_type in _WIDENING_CASTS.get(source_type, ())
    ):
        return CheckedCast(f"cast({value} AS {target_type})")
    if source_type == "string" and (
        is_numeric_type(target_type) or target_type in _TEXT_PARSEABLE_TYPES
    ):
        return _cast_from_string(value, target_type)
    if target_type in _CALENDAR_TYPES:
        if source_type == "bigint":
            return CheckedCast(cast_from_nanoseconds(value, target_type))
        if source_type == "timestamp":
            return CheckedCast(
                f"cast({_micros_to_timestamp_ntz(f'unix_micros({value})')} AS {target_type})"
            )
        if source_type in _CALENDAR_TYPES:
            return CheckedCast(f"cast({value} AS {target_type})")
    if target_type == "timestamp" and source_type in _CALENDAR_TYPES:
        return CheckedCast(f"timestamp(string(cast({value} AS timestamp_ntz)) || 'Z')")
    both_numeric = all(
        is_numeric_type(dtype) or dtype == "boolean"
        for dtype in (source_type, target_type)
    )
    if both_numeric or all(
        dtype.startswith("array<") for dtype in (source_type, target_type)
    ):
        cast_expr = f"try_cast({value} AS {target_type})"
        return CheckedCast(
            cast_expr,
            f"(try_cast({cast_expr} AS {source_type}) IS DISTINCT FROM {value})",
        )
    return CheckedCast(f"cast(NULL AS {target_type})", f"({value} IS NOT NULL)")
