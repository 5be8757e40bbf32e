"""Parse and convert report dates, period labels and event timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    lower,
    make_date,
    octet_length,
    pmod,
    regexp_extract,
    trim,
    trunc,
    unix_seconds,
    when,
    year,
)

MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()
FINANCIAL_YEAR_FIRST_MONTH = 4
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_DATE_PATTERN = r"(?s)\A *(?!0000)\d{4}(?:-\d\d?(?:-\d\d?(?:[ T].*+)?)?)? *\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d++)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_MONTH_LABEL_PATTERN = rf"\A({'|'.join(MONTH_NAMES)}) (?!0000)(\d{{4}})\z"
_QUARTER_LABEL_PATTERN = r"\Aq([1-4]) (?!0000)(\d{4})-\d\d\z"


def readable_date(text: Column) -> Column:
    """Parse ``yyyy``, ``yyyy-M`` or ``yyyy-M-d`` as a date, ignoring any time component after the day.

    Any other format returns null, including ambiguous ones such as ``10-01-25``.
    """
    # Fast path: nearly all dates are 20yy-MM-01, which the cast validates correctly without the regex.
    is_common = (
        (octet_length(text) == 10)
        & text.startswith("20")
        & (text.substr(5, 1) == "-")
        & text.endswith("-01")
    )
    return when(is_common | text.rlike(_DATE_PATTERN), text.try_cast("date"))


def readable_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with microsecond precision, assuming UTC if it has no offset."""
    trimmed = trim(text)
    with_timezone = when(
        trimmed.rlike(_TIMESTAMP_PATTERN + _TIMEZONE_PATTERN + r"\z"), trimmed
    ).when(trimmed.rlike(_TIMESTAMP_PATTERN + r"\z"), concat(trimmed, lit("Z")))
    return with_timezone.try_cast("timestamp_ltz")


def period_start(label: Column) -> Column:
    """Return the start date of a month (``October 2025``) or financial quarter (``Q1 2023-24``), or null if invalid."""
    text = lower(trim(label))

    def build_start_date(pattern: str, month_offset: Column) -> Column:
        year_start = make_date(
            regexp_extract(text, pattern, 2).try_cast("int"), lit(1), lit(1)
        )
        return add_months(year_start, month_offset.cast("int"))

    month = array_position(
        lit(MONTH_NAMES), regexp_extract(text, _MONTH_LABEL_PATTERN, 1)
    )
    quarter = regexp_extract(text, _QUARTER_LABEL_PATTERN, 1).try_cast("int")
    return coalesce(
        build_start_date(_MONTH_LABEL_PATTERN, month - 1),
        build_start_date(
            _QUARTER_LABEL_PATTERN, FINANCIAL_YEAR_FIRST_MONTH - 1 + 3 * (quarter - 1)
        ),
    )


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def month_number(date: Column | str) -> Column:
    """Return a month index where consecutive months differ by one, even across year boundaries."""
    return year(date) * 12 + F.month(date) - 1


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour (0 to 23) of a timestamp."""
    return (
        pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR
    ).cast("int")
