"""Publishing models into warehouse layers (raw, staging, marts, ml).

A model is published either as a view (recomputed when read, like a staging
or intermediate model) or as a table that is rebuilt on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


ROWS_PER_BUCKET = 500_000  # of a mart: files of roughly 50 to 100 MB


def bucket_count(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Buckets for a table of `rows` rows, so that its files stay near one size as it grows.

    Always a power of two: Spark joins tables of different powers by reading
    several buckets as one, so a mart that has grown still needs no shuffle.
    """
    return 1 << max(0, -(-rows // rows_per_bucket) - 1).bit_length()


def materialize(
    df: DataFrame,
    layer: str,
    name: str,
    kind: str = "table",
    path: str | None = None,
    bucket_by: str | None = None,
    buckets: int | None = None,
    database_location: str | None = None,
) -> str:
    """Publish `df` as `layer.name`; returns the name it is reachable under.

    kind='view' registers a temporary view `layer__name`; kind='table'
    overwrites the catalog table `layer.name` (stored at `path` when given),
    creating the database if needed. `bucket_by` hash-buckets and sorts the
    table by that column: two tables bucketed alike on a join key are joined
    later without a shuffle, read through the catalog (`read_layer`).
    Without `buckets` their number follows from the rows of `df`, which are
    counted first.
    `database_location` places a newly created database's folder.
    """
    spark = df.sparkSession
    if kind == "view":
        view = f"{layer}__{name}"
        df.createOrReplaceTempView(view)
        return view
    if kind != "table":
        raise ValueError(f"unknown kind {kind!r}")
    location = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`{location}")
    if bucket_by:
        buckets = buckets or bucket_count(df.count())
        df = df.repartition(buckets, bucket_by)  # one task, and so one file, per bucket
    writer = df.write.mode("overwrite").format("parquet")
    if bucket_by:
        writer = writer.bucketBy(buckets, bucket_by).sortBy(bucket_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(f"`{layer}`.`{name}`")
    return f"{layer}.{name}"


def read_layer(spark: SparkSession, layer: str, name: str) -> DataFrame:
    """A published table or view by layer and name."""
    view = f"{layer}__{name}"
    if spark.catalog.tableExists(view):
        return spark.table(view)
    return spark.table(f"`{layer}`.`{name}`")
