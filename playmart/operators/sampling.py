"""Repeatable uniform sampling of a fixed number of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_sample(df: DataFrame, n: int, key: str, seed: int = 42) -> DataFrame:
    """`n` distinct rows chosen by the hash of (seed, key), or all when fewer.

    Every row has the same chance, the same seed returns the same rows, and
    the choice does not depend on partitioning. `df` is computed once: each
    task keeps its n smallest hashes, so n should be a sample that one task
    can merge (`operators.topk.first_rows` cuts larger ones).
    """
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    return hashed.orderBy("_h", key).limit(n).drop("_h")
