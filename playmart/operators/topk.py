"""Top-k with an explicit, total order and a 1-based rank column.

`orderBy(...).limit(k)` plans as TakeOrderedAndProject: each task keeps its
own best k rows and only k rows per task reach the final merge, so the cost
does not grow with the number of rows per task. The rank is numbered over the
k survivors only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first `k` rows under `order` with their rank 1..k as INT."""
    top = df.orderBy(*order).limit(k)
    # At most k rows reach this window, so its single partition is bounded by k.
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, *df.columns)


def first_rows(df: DataFrame, n: int, columns: Sequence[str] | None = None, seed: int = 42) -> DataFrame:
    """The first `n` rows ordered by `columns` ascending, NULLs first (all rows
    when fewer), exactly, for any n.

    A plain `orderBy().limit(n)` keeps n rows in every task and merges up to
    n per task in one task; for a large n that merge is the bottleneck. Here
    a sample of about n rows fixes a threshold row T that, with a safety
    margin, has at least n rows at or below it; only the rows up to T (about
    1.1 n) enter the final top-n, so no task ever holds much more than n
    rows. If the margin is not met the cut falls back to all rows, so the
    answer is always exact.
    """
    columns = list(columns or df.columns)
    key = F.struct(*[F.col(c) for c in columns])
    order = [F.col(c).asc_nulls_first() for c in columns]
    total = df.count()
    if total <= n:
        return df.orderBy(*order)
    fraction = min(1.0, (1.2 * n + 1000) / total)
    expected = n * fraction
    k = int(expected + 4 * expected ** 0.5 + 10)
    sample = df.sample(fraction=fraction, seed=seed).select(key.alias("_k"))
    cut = sample.orderBy("_k").limit(k).agg(F.max("_k").alias("t"), F.count(F.lit(1)).alias("m")).first()
    if cut["m"] == k:
        fields = {f.name: f.dataType for f in df.schema.fields}
        t = F.struct(*[F.lit(cut["t"][c]).cast(fields[c]).alias(c) for c in columns])
        candidates = df.filter(key <= t)
        if candidates.count() >= n:
            return candidates.orderBy(*order).limit(n)
    return df.orderBy(*order).limit(n)
