"""Surrogate keys compatible with the dbt_utils convention."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.config import SURROGATE_NULL


def surrogate_key(*cols) -> Column:
    """Lower-case hex MD5 of the fields as text joined by '-'.

    A NULL field is replaced by a fixed sentinel text, so the key is never NULL.
    Dates render as YYYY-MM-DD.
    """
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(SURROGATE_NULL))
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))
