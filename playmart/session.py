"""A Spark session configured for the jobs of this package.

Adaptive execution re-plans joins and shuffles on measured sizes: it turns a
sort-merge join into a broadcast when a side turns out small, splits skewed
partitions of a join, and coalesces small shuffle partitions. The session
time zone is UTC so that event times print as the UTC instants they are
(the jobs themselves never depend on the session zone).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.bucketing.coalesceBucketsInJoin.enabled": "true",  # marts of different sizes
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


# Keeps streaming state in RocksDB off the JVM heap: slower to start, but
# the choice for large state (many open windows, long dedup horizons).
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    app_name: str = "playmart", master: str | None = None, rocksdb_state: bool = False, **conf: str
) -> SparkSession:
    """Get or create a session with the recommended settings (overridable)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    extra = ROCKSDB_STATE if rocksdb_state else {}
    for key, value in {**RECOMMENDED, **extra, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
