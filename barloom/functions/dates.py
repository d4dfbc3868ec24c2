"""Date helpers and the naming convention for daily files."""

import datetime as dt
import re
from dataclasses import dataclass

from barloom.functions.text import DATE_PATTERN, literal, whole


def as_date(value: str | dt.date) -> dt.date:
    """Convert a date or a strict YYYY-MM-DD string to a date; raise ValueError for anything else."""
    if not re.fullmatch(DATE_PATTERN, str(value)):
        raise ValueError(f"expected a date as YYYY-MM-DD, got {value!r}")
    return dt.date.fromisoformat(str(value))


def parse_optional_date(text: str | None) -> dt.date | None:
    """Parse ``text`` with ``as_date``, or return None if it is None."""
    return None if text is None else as_date(text)


def date_literal(value: str | dt.date | None) -> str:
    """Return a validated SQL date literal, or a NULL date for None."""
    return "date(NULL)" if value is None else f"DATE '{as_date(value)}'"


def is_after(date: str, high_water_mark: dt.date | None) -> str:
    """Return a predicate for dates after the high-water mark. If it is None, all dates match, including NULL."""
    return (
        "true"
        if high_water_mark is None
        else f"({date} > {date_literal(high_water_mark)})"
    )


def is_weekday(date: str) -> str:
    """Return a predicate that is true for Monday to Friday. Holidays are not taken into account."""
    return f"(weekday({date}) < 5)"


def day_of_month_bitmask(date: str, condition: str = "true") -> str:
    """Aggregate the days of one month on which ``condition`` is true into an integer bitmask.

    Counting distinct dates this way shuffles one row per month instead of one per day.
    """
    return f"bit_or(if({condition}, shiftleft(1L, day({date})), 0L))"


def count_weekdays(start_date: str, end_date: str) -> str:
    """Count the weekdays (Monday to Friday) from ``start_date`` to ``end_date``, inclusive."""
    days = f"(datediff({end_date}, {start_date}) + weekday({start_date}) + 1)"
    return (
        f"({days} div 7 * 5 + least({days} % 7, 5) - least(weekday({start_date}), 5))"
    )


@dataclass(frozen=True)
class DailyFilePattern:
    """The daily file name pattern ``<prefix>_YYYY-MM-DD.<extension>``, where the date must be valid."""

    extension: str
    prefix: str = "bars"

    @property
    def pattern(self) -> str:
        """The file name regex, with the date as its only capture group."""
        return (
            f"{re.escape(self.prefix)}_({DATE_PATTERN})[.]{re.escape(self.extension)}"
        )

    def of(self, date: str | dt.date) -> str:
        """Return the file name for ``date``."""
        return f"{self.prefix}_{date}.{self.extension}"

    def of_sql(self, date: str) -> str:
        """Return a SQL expression that builds the file name from a date column."""
        return f"concat({literal(f'{self.prefix}_')}, {date}, {literal(f'.{self.extension}')})"

    def date_in(self, file_name: str) -> dt.date | None:
        """Extract the date from a file name, or return None if the name is invalid."""
        match = re.fullmatch(self.pattern, file_name)
        try:
            return match and as_date(match[1])
        except ValueError:
            return None

    def date_sql(self, name_col: str = "file_name") -> str:
        """Return a SQL expression that extracts the date from a file name column, or NULL for invalid names."""
        return f"try_cast(regexp_extract({name_col}, {whole(self.pattern)}, 1) AS date)"

    def resembles_sql(self, name_col: str = "file_name") -> str:
        """Return a predicate that checks a file name's prefix and extension without validating the date."""
        start = literal(f"{self.prefix}_")
        end = literal(f".{self.extension}")
        return f"(startswith({name_col}, {start}) AND endswith({name_col}, {end}))"


DAILY_CSV = DailyFilePattern("csv")
DAILY_PARQUET = DailyFilePattern("parquet")
