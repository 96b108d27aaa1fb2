"""Parse clinical dates and times, and format timestamps in UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = r"(?!0000)\d\d\d\d"
_COMPLETE_DATE_TIME = rf"^{_YEAR}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
_DATE_TIME = (
    rf"^({_YEAR}-\d\d-\d\dT\d\d(?::\d\d)?(?::\d\d)?)"
    r"((?<=:\d\d:\d\d)[.,]\d+)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)?\z"
)
_DATE = rf"^{_YEAR}-\d\d?-\d\d?\z"
_PARTIAL_DATE = r"^\d\d\d\d(-\d\d)?\z"

BIRTH_DATE_PATTERN = rf"^{_YEAR}(-\d\d(-\d\d)?)?\z"

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000


def parse_date_time(text: Column) -> Column:
    """Parse a ``T``-separated ISO date-time, or return null. The offset defaults to UTC."""
    local_datetime, fraction, offset = (
        F.regexp_extract(text, _DATE_TIME, group) for group in (1, 2, 3)
    )
    padded = F.concat(
        F.rpad(local_datetime, len("yyyy-MM-ddTHH:mm:ss"), ":00"),
        F.translate(fraction, ",", "."),
        F.when(offset == "", "Z").otherwise(offset),
    )
    normalized = F.when(text.rlike(_COMPLETE_DATE_TIME), text).when(
        text.rlike(_DATE_TIME), padded
    )
    return normalized.try_cast("timestamp")


def parse_date(text: Column) -> Column:
    """Parse a year-month-day date as midnight UTC, or return null. Zero padding is optional."""
    return F.when(
        text.rlike(_DATE), F.concat(text, F.lit("T00:00:00Z")).try_cast("timestamp")
    )


def clinical_time(text: Column) -> Column:
    """Parse a date-time or date as a timestamp. Partial dates (year or year-month) return null."""
    return F.coalesce(parse_date_time(text), parse_date(text))


def is_partial_date(text: Column) -> Column:
    """Check whether a string has the format yyyy or yyyy-MM."""
    return text.rlike(_PARTIAL_DATE)


def birth_year(birth_date: Column) -> Column:
    """Extract the year from a valid yyyy, yyyy-MM or yyyy-MM-dd date, or return null."""
    return F.when(
        birth_date.rlike(BIRTH_DATE_PATTERN), F.year(birth_date.try_cast("date"))
    )


def age_in(year: int | Column) -> Column:
    """Return the age reached in ``year``, which is negative if ``birth_date`` is after it."""
    return F.lit(year) - birth_year(F.col("birth_date"))


def utc_date(instant: str | Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_text(instant: str | Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss`` in UTC, plus any fraction without trailing zeros."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch).cast("string")


def utc_digits(instant: str | Column) -> Column:
    """Format a timestamp as ``yyyyMMddHHmmss`` in UTC."""
    return F.regexp_replace(utc_text(instant), r"\..*|\D", "")


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Return the elapsed time in fractional hours, unaffected by daylight saving."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR
