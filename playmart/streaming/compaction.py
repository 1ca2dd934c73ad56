"""Snapshots that keep reads of a growing change log cheap.

A stream sink partitioned by `batch_id` grows with every trigger, and its
readers resolve the current rows (latest per key, smallest retry, ...) from
all of it. A snapshot stores that resolution for every batch up to B;
readers then resolve the snapshot plus the partitions after B only, which
Spark prunes by the partition column. Snapshots are new folders
(`upto=B`) listed in a small index table; nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Resolver = Callable[[DataFrame], DataFrame]


def _latest_snapshot(spark: SparkSession, root: str) -> int | None:
    try:
        row = spark.read.schema("upto bigint").json(f"{root}/_index").agg(F.max("upto")).first()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise
    return None if row is None or row[0] is None else int(row[0])


def read_resolved(spark: SparkSession, changes_path: str, snapshot_root: str | None, resolve: Resolver) -> DataFrame:
    """resolve(latest snapshot rows ∪ change rows after it)."""
    changes = spark.read.parquet(changes_path)
    upto = _latest_snapshot(spark, snapshot_root) if snapshot_root else None
    if upto is None:
        return resolve(changes)
    snapshot = spark.read.parquet(f"{snapshot_root}/upto={upto}")
    recent = changes.filter(F.col("batch_id") > upto)
    return resolve(snapshot.unionByName(recent.select(*snapshot.columns)))


def compact(spark: SparkSession, changes_path: str, snapshot_root: str, keep: Resolver) -> int | None:
    """Write the resolved rows of every committed batch as a new snapshot.

    `keep` must return the rows with all their stored columns (batch_id
    included), so later reads can resolve them again with newer batches.
    Returns the last batch covered, or None when there is nothing new. Only
    the index makes a snapshot visible, so one left by a run that ended
    before its entry is simply written again.
    """
    changes = spark.read.parquet(changes_path)
    last = changes.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    previous = _latest_snapshot(spark, snapshot_root)
    if previous is not None and previous >= last:
        return previous
    base = spark.read.parquet(f"{snapshot_root}/upto={previous}") if previous is not None else None
    upto_rows = changes.filter(F.col("batch_id") <= last)
    if base is not None:
        upto_rows = base.unionByName(upto_rows.filter(F.col("batch_id") > previous).select(*base.columns))
    keep(upto_rows).write.mode("overwrite").parquet(f"{snapshot_root}/upto={last}")
    spark.createDataFrame([(int(last),)], "upto bigint").write.mode("append").json(f"{snapshot_root}/_index")
    return int(last)
