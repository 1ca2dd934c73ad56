"""Small numeric and date derivations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.config import POPULAR_THRESHOLD


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator, divisor) -> Column:
    """numerator / divisor when the divisor is a positive number, else NULL.

    Spark orders NaN above every number, so NaN is excluded explicitly.
    """
    d = _col(divisor)
    return F.when((d > 0) & ~F.isnan(d), _col(numerator) / d)


def decade(year) -> Column:
    """floor(year / 10) * 10 as INT; NULL year gives NULL."""
    return (F.floor(_col(year) / 10) * 10).cast("int")


def threshold_label(c, threshold: int = POPULAR_THRESHOLD) -> Column:
    """1 when the value is at least `threshold`, else 0 (NULL gives 0)."""
    return F.when(_col(c) >= threshold, 1).otherwise(0).cast("int")


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def is_complete(*cols) -> Column:
    """True when none of the columns is NULL or NaN."""
    cond = F.lit(True)
    for c in cols:
        x = _col(c)
        cond = cond & x.isNotNull() & ~F.isnan(x)
    return cond
