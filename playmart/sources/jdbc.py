"""Reading and replacing whole tables over JDBC.

The JDBC driver jar must be on the Spark classpath. Without partition
options a JDBC read is one task, so large tables should name a numeric
partition column and its bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read `table`; with a partition column the read is split into ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or spark.sparkContext.defaultParallelism)
        )
    return reader.load()


def overwrite_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None, keep_ddl: bool = True) -> None:
    """Replace the rows of `table`.

    `keep_ddl` truncates and refills the table, keeping its declared types
    and keys; otherwise the table is dropped and recreated from the frame.
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("truncate", str(keep_ddl).lower())
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode("overwrite").save()
