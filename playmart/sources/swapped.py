"""Tables that are replaced in one step.

A table has two folders. A new version goes to the one that nobody reads and
replaces the version before last there; one line in `current`, a single file,
then names it. A run that dies before that line leaves the old table as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CURRENT = "version long, rows long"


def current_version(spark: SparkSession, path: str) -> tuple[int, int]:
    """(version, rows) of the table at `path`; version 0 while there is none."""
    try:
        last = spark.read.schema(CURRENT).json(f"{path}/current").agg(F.max(F.struct("version", "rows"))).first()[0]
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return 0, 0
        raise
    return (last["version"], last["rows"]) if last else (0, 0)


def replace_table(df: DataFrame, path: str) -> int:
    """Make `df`, which may read the table itself, its new content; returns the rows written."""
    spark = df.sparkSession
    version = current_version(spark, path)[0] + 1
    target = f"{path}/{'even' if version % 2 == 0 else 'odd'}"
    df.write.mode("overwrite").parquet(target)
    rows = spark.read.schema(df.schema).parquet(target).count()  # from the footers
    spark.createDataFrame([(version, rows)], CURRENT).coalesce(1).write.mode("append").json(f"{path}/current")
    return rows


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current version of the table at `path`."""
    version = current_version(spark, path)[0]
    if not version:
        raise FileNotFoundError(f"no version of {path} was published")
    return spark.read.parquet(f"{path}/{'even' if version % 2 == 0 else 'odd'}")
