"""A full count of the rows that a stream drops as late.

A running query remembers its last reports only. This listener keeps the count
of every batch in a table, so that the total outlives the query and its
restarts. A batch that is repeated after a failure counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

COUNTS = "query string, batch_id long, dropped long"


class LateRowCounter(StreamingQueryListener):
    """Stores what the stateful steps of query `name` drop per batch under `path`.

    Register it with `spark.streams.addListener` before the query starts.
    Reports come a moment after their batch; batches that dropped nothing are
    not stored.
    """

    def __init__(self, spark: SparkSession, name: str, path: str):
        self.spark, self.name, self.path = spark, name, path

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        dropped = sum(int(op.numRowsDroppedByWatermark) for op in progress.stateOperators)
        if progress.name == self.name and dropped:
            row = self.spark.createDataFrame([(str(progress.id), progress.batchId, dropped)], COUNTS)
            row.coalesce(1).write.mode("append").json(self.path)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def late_rows(spark: SparkSession, path: str) -> DataFrame:
    """(query, batch_id, dropped): late rows per batch; none before the first batch that dropped any."""
    try:
        return spark.read.schema(COUNTS).json(path).groupBy("query", "batch_id").agg(F.max("dropped").alias("dropped"))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], COUNTS)
        raise
