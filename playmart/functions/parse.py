"""Tolerant parsers for the text columns of the sources.

Each returns NULL for text it cannot read instead of failing the job; with
ANSI mode on, plain casts would raise, so every cast here is a `try_cast`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def parse_count(c) -> Column:
    """Whole count with thousands commas, e.g. '1,234,567' -> 1234567 (BIGINT).

    '' and unreadable text give NULL, and so does a decimal such as '47.5'.
    """
    return F.regexp_replace(_col(c), ",", "").try_cast("bigint")


_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _plain_double(text: Column) -> Column:
    """The cast to double also takes Java's suffixes ('12d'); those are not numbers here."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def parse_rounded_int(c, dtype: str = "int") -> Column:
    """Number read from text and rounded half to even to an integer.

    '2.5' -> 2, '3.5' -> 4, '2.7' -> 3, '1,000' -> 1000; '' or junk -> NULL.
    """
    number = _plain_double(F.regexp_replace(_col(c), ",", ""))
    return F.bround(number, 0).try_cast(dtype)


def parse_double(c) -> Column:
    """Decimal number from text; '' and junk give NULL."""
    return _plain_double(_col(c))


_FOUR_DIGITS = r"^[0-9]{4}"


def release_year(c) -> Column:
    """First four characters as a year; NULL unless four digits, NULL for 0000."""
    text = _col(c)
    year = F.substring(text, 1, 4).try_cast("int")
    return F.when(text.rlike(_FOUR_DIGITS) & (year > 0), year)


def release_day(c) -> Column:
    """Calendar date of a release-date text that may be partial.

    'YYYY' -> 1 January, 'YYYY-MM' -> first of the month, otherwise the text
    read strictly as 'YYYY-MM-DD'. Impossible dates (year 0000, month 13,
    30 February) and other text give NULL.
    """
    text = _col(c)
    full = (
        F.when(F.length(text) == 4, F.concat(text, F.lit("-01-01")))
        .when(F.length(text) == 7, F.concat(text, F.lit("-01")))
        .otherwise(text)
    )
    day = F.try_to_date(full, "yyyy-MM-dd")
    return F.when(full.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & (F.year(day) > 0), day)


_DATE_AND_TIME = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[T ][0-9]{1,2}:[0-9]{2}"
_HAS_ZONE = r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def event_instant(c) -> Column:
    """Instant of an ISO-8601 event time, independent of the session zone.

    Accepts an offset ('+00:00') or 'Z'; text without a zone is read as UTC.
    Anything else ('', 'junk', a date or a time alone) gives NULL.
    """
    text = F.trim(_col(c))
    # ISO-8601 allows hh:mm without seconds; Spark's cast needs the seconds.
    text = F.regexp_replace(text, r"^(.*[T ][0-9]{1,2}:[0-9]{2})((Z|z|[+-].*)?)$", "$1:00$2")
    with_zone = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(_DATE_AND_TIME), with_zone.try_cast("timestamp"))
