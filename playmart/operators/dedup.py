"""Keep one row per key under a stated, total order.

The winner is found with `min(struct(...))` grouped by the key instead of a
window: `min` is a partial aggregate, so each map task reduces its share of a
key to one row before the shuffle. A key holding a third of all rows costs one
row per task on the wire, where a window would sort all of them in one task.

Struct comparison is field by field, NULL before any value and NaN after every
number, which is exactly "ascending, NULLs first, NaN above all numbers".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """One row per distinct key (NULL keys form one group).

    `order` lists the sort columns, compared ascending with NULLs first; it
    defaults to all non-key columns in table order, which makes the choice
    total (rows equal in every column are identical, so any of them will do).
    To sort a column descending, pass an order-reversing expression (for
    integers `bitwise_not(c)`), and to rank NULLs last pass `c.isNull()` first.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    if order is None:
        # The row is its own order, so each column is shuffled once.
        if not payload:
            return df.distinct()
        best = df.groupBy(*keys).agg(F.min(F.struct(*payload)).alias("_best"))
        return best.select(*[F.col(c) if c in keys else F.col("_best")[c].alias(c) for c in df.columns])
    sort_fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    row = F.struct(*sort_fields, F.struct(*[F.col(c) for c in payload]).alias("_row"))
    best = df.groupBy(*keys).agg(F.min(row).alias("_best"))
    return best.select(*keys, *[F.col("_best._row")[c].alias(c) for c in payload]).select(*df.columns)


def desc_nulls_last(c) -> list[Column]:
    """Sort fields that put larger integers first and NULLs last."""
    col = F.col(c) if isinstance(c, str) else c
    return [col.isNull(), F.bitwise_not(col)]


def desc_nulls_first(c) -> list[Column]:
    """Sort fields that put NULLs first, then larger integers."""
    col = F.col(c) if isinstance(c, str) else c
    return [col.isNotNull(), F.bitwise_not(col)]
