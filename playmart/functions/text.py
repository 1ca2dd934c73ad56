"""Text normalisation for matching names across sources."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def match_key(c) -> Column:
    """Case-insensitive match key: lower-cased, outer spaces trimmed.

    Only the space character is trimmed; accents, quotes and brackets stay.
    """
    return F.lower(F.trim(_col(c)))


def primary_artist(c) -> Column:
    """The text before the first comma of an artist credit."""
    return F.split_part(_col(c), F.lit(","), F.lit(1))
