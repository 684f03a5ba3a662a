"""ISO date parsing and epoch arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from downrange.functions import ColumnOrName, to_column

SECONDS_PER_DAY = 86_400
LAST_YEAR = 9999

_HOURS_MINUTES = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_DATE_PATTERN = (
    "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    rf"(?:[T ]{_HOURS_MINUTES}:[0-5][0-9](?:\.[0-9]+)?(?:Z|[+-]{_HOURS_MINUTES})?)?\z"
)


def parse_local_date(text: ColumnOrName) -> Column:
    """Parse the date of an ISO string without time zone conversion; return null if invalid.

    Accepts a valid ``YYYY-MM-DD``, optionally followed by ``T`` or a space, a valid
    ``hh:mm:ss``, optional fractional seconds and an optional ``Z``, ``+hh:mm`` or ``-hh:mm``.
    """
    return F.when(
        to_column(text).rlike(_ISO_DATE_PATTERN),
        F.substring(text, 1, 10).try_cast("date"),
    )


def date_parts(text: ColumnOrName, precision: ColumnOrName) -> dict[str, Column]:
    """Extract year, month and day from an ISO string. Parts finer than ``precision`` are null."""
    date = parse_local_date(text)
    precision = to_column(precision)
    return {
        "year": F.year(date),
        "month": F.when(precision.rlike(r"(?i)^(month|day|hour)\z"), F.month(date)),
        "day": F.when(precision.rlike(r"(?i)^(day|hour)\z"), F.day(date)),
    }


def epoch_seconds(text: ColumnOrName) -> Column:
    """Convert a valid ISO string to whole epoch seconds, defaulting to UTC and midnight."""

    def parse_two_digits(position: int) -> Column:
        return F.substring(text, position, 2).try_cast("int")

    midnight = F.unix_date(parse_local_date(text)).cast("bigint") * SECONDS_PER_DAY
    seconds_of_day = (
        parse_two_digits(12) * 3600 + parse_two_digits(15) * 60 + parse_two_digits(18)
    )
    sign = F.substring(text, -6, 1)
    abs_offset = parse_two_digits(-5) * 3600 + parse_two_digits(-2) * 60
    utc_offset = (
        F.when(sign == "+", abs_offset).when(sign == "-", -abs_offset).otherwise(0)
    )
    return midnight + F.when(
        F.length(text) > 10, seconds_of_day - utc_offset
    ).otherwise(0)


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional days from ``start`` to ``end``, both in epoch seconds."""
    return (to_column(end).cast("double") - to_column(start)) / SECONDS_PER_DAY


def mean_gap_days(timestamp: ColumnOrName) -> Column:
    """Aggregate function: return the mean gap in days between consecutive non-null timestamps.

    Consecutive gaps sum to max minus min, so no sort is needed.
    """
    return F.try_divide(
        days_between(F.min(timestamp), F.max(timestamp)), F.count(timestamp) - 1
    )


def is_valid_year_month(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Check that the year is between 1 and 9999 and the month is between 1 and 12."""
    return to_column(year).between(1, LAST_YEAR) & to_column(month).between(1, 12)


def to_month_index(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Convert a year and month to an index that increases by one per calendar month."""
    return to_column(year) * 12 + to_column(month) - 1


def from_month_index(index: ColumnOrName) -> list[Column]:
    """Convert a :func:`to_month_index` value back to ``year`` and ``month`` columns."""
    index = to_column(index)
    return [
        (index / 12).cast("int").alias("year"),
        (index % 12 + 1).cast("int").alias("month"),
    ]
