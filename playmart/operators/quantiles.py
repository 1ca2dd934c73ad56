"""Quantiles of one numeric column over a whole table.

`exact_quantiles` never puts all values (or all distinct values) into one
task, which Spark's exact `percentile` aggregate does in its final merge:

1. Values are reduced to (value, multiplicity) with a partial aggregate, so
   a value repeated on a third of all rows is one row per task.
2. The distinct values are cut into ranges at approximate quantile
   boundaries (a mergeable sketch), more ranges for more distinct values,
   and assigned to them by binary search (MLlib's Bucketizer).
3. Per-bucket row totals give each bucket's global rank offset.
4. Only the buckets holding a wanted rank are sorted, each in its own task,
   to read the values at those ranks.

Only bounded data reaches the Spark driver: `buckets` boundaries and totals and at
most two rows per requested probability.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def approx_quantiles(col: str, probs: Sequence[float], accuracy: int = 1000) -> Column:
    """Array of approximate quantiles; the rank error is at most n / accuracy."""
    return F.percentile_approx(F.col(col), F.array(*[F.lit(float(p)) for p in probs]), accuracy)


def exact_quantiles(
    df: DataFrame,
    col: str,
    probs: Sequence[float],
    buckets: int = 64,
    max_per_bucket: int = 2_000_000,
) -> list:
    """Exact quantiles by linear interpolation at position p * (n - 1).

    NULL inputs must be filtered by the caller. Returns one float per
    probability, or NULLs (None) when the input is empty. The number of
    buckets grows with the number of distinct values so that no bucket
    sorted in one task holds more than about `max_per_bucket` of them.
    """
    from pyspark.ml.feature import Bucketizer

    counts = df.groupBy(F.col(col).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("c"))
    fractions = [i / buckets for i in range(1, buckets)]
    first = counts.agg(F.count(F.lit(1)).alias("d"), approx_quantiles("v", fractions, 10000).alias("b")).first()
    distinct = first["d"]
    if distinct == 0:
        return [None for _ in probs]
    if distinct > buckets * max_per_bucket:
        # More distinct values than the default buckets hold: cut finer.
        buckets = math.ceil(distinct / max_per_bucket)
        fractions = [i / buckets for i in range(1, buckets)]
        first = counts.agg(approx_quantiles("v", fractions, 10000).alias("b")).first()
    bounds = sorted(set(first["b"] or []))
    # Bucket k holds the values in [bounds[k-1], bounds[k]); found by binary search.
    splits = [-math.inf, *bounds, math.inf] if bounds else [-math.inf, math.inf]
    bucketed = Bucketizer(splits=splits, inputCol="v", outputCol="_k", handleInvalid="keep").transform(counts)
    bucketed = bucketed.withColumn("k", F.col("_k").cast("int")).drop("_k")
    totals = {r["k"]: r["t"] for r in bucketed.groupBy("k").agg(F.sum("c").alias("t")).collect()}
    n = sum(totals.values())
    offsets, running = {}, 0
    for k in sorted(totals):
        offsets[k] = running
        running += totals[k]

    def locate(rank):
        for k in sorted(totals):
            if offsets[k] <= rank < offsets[k] + totals[k]:
                return k, rank - offsets[k]
        raise ValueError(rank)

    wanted = {}
    for p in probs:
        pos = p * (n - 1)
        for r in {math.floor(pos), math.ceil(pos)}:
            k, local = locate(r)
            wanted.setdefault(k, set()).add(local)
    frame = Window.partitionBy("k").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        bucketed.filter(F.col("k").isin(list(wanted)))
        .withColumn("before", F.coalesce(F.sum("c").over(frame), F.lit(0)))
    )
    hit = F.lit(False)
    for k, locals_ in wanted.items():
        for local in locals_:
            hit = hit | ((F.col("k") == k) & (F.col("before") <= local) & (F.col("before") + F.col("c") > local))
    rows = ranked.filter(hit).select("k", "v", "before", "c").collect()

    def value_at(rank):
        k, local = locate(rank)
        for r in rows:
            if r["k"] == k and r["before"] <= local < r["before"] + r["c"]:
                return float(r["v"])
        raise ValueError(rank)

    out = []
    for p in probs:
        pos = p * (n - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        a, b = value_at(lo), value_at(hi)
        out.append(a + (b - a) * (pos - lo))
    return out
