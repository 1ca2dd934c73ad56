"""Landing parsed play events keyed by event_id, merging producer retries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import utc_date
from playmart.operators.dedup import first_row_per_key
from playmart.sources.schemas import EVENT_FIELDS

LANDED_COLUMNS = (*EVENT_FIELDS, "event_ts")


def merge_retries(parsed: DataFrame, columns=LANDED_COLUMNS) -> DataFrame:
    """One event per non-NULL event_id: the message with the smallest
    (kafka_partition, kafka_offset) wins when retries differ.

    A partial `min` per event_id, so retries of one event meet as one row per
    task before the shuffle. Only `columns` ride along with the winner, so a
    caller that needs three fields passes three and the shuffle stays narrow.
    """
    payload = [c for c in columns if c != "event_id"]
    rows = parsed.filter(F.col("event_id").isNotNull()).select(
        "event_id", "kafka_partition", "kafka_offset", *payload
    )
    best = first_row_per_key(rows, ["event_id"], order=[F.col("kafka_partition"), F.col("kafka_offset")])
    return best.select("event_id", *payload)


def _exists(spark, path: str) -> bool:
    try:
        spark.read.parquet(path)
        return True
    except Exception as exc:  # a store with no batch yet has no files
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise


def landing_writer(path: str, tasks_per_date: int = 4):
    """foreachBatch function adding a micro-batch to the event store.

    The store is Parquet partitioned by `event_date` then `batch_id`. A batch
    keeps per event_id its smallest (partition, offset) message and overwrites
    its own partitions, so a replayed batch writes the same rows again instead
    of adding them. It reads nothing that landed before: a retry that reaches
    a later batch is stored there too, and `landed_events` resolves it. Each
    date is spread over `tasks_per_date` tasks with a file each; Spark merges
    those that are small.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        columns = ["event_id", "kafka_partition", "kafka_offset", *[c for c in LANDED_COLUMNS if c != "event_id"]]
        share = F.pmod(F.xxhash64("event_id"), F.lit(tasks_per_date))
        (
            smallest_positions(batch.filter(F.col("event_id").isNotNull()).select(*columns))
            .withColumns({"event_date": utc_date("event_ts"), "batch_id": F.lit(batch_id).cast("bigint")})
            .repartition("event_date", share)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("event_date", "batch_id")
            .parquet(path)
        )

    return write


def start_landing(messages: DataFrame, store_path: str, checkpoint: str, trigger_interval: str | None = "1 minute", available_now: bool = False):
    """Start the landing query: parsed events merged into the store by event_id."""
    from playmart.plans.events import parse_events

    writer = (
        parse_events(messages)
        .writeStream.foreachBatch(landing_writer(store_path))
        .option("checkpointLocation", checkpoint)
        .queryName("land_play_events")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_interval:
        writer = writer.trigger(processingTime=trigger_interval)
    return writer.start()


def smallest_positions(stored: DataFrame) -> DataFrame:
    """Per event_id the stored row with the smallest (partition, offset), all columns kept."""
    return first_row_per_key(stored, ["event_id"], order=[F.col("kafka_partition"), F.col("kafka_offset")])


def landed_events(spark, store_path: str, snapshot_root: str | None = None) -> DataFrame:
    """The event table: one row per event_id, smallest stored position wins.

    With `snapshot_root`, only batches after the latest snapshot are merged
    with it (see `playmart.streaming.compaction`).
    """
    if not _exists(spark, store_path):
        from playmart.sources.schemas import PLAY_EVENT

        return spark.createDataFrame([], PLAY_EVENT).withColumn("event_ts", F.lit(None).cast("timestamp"))
    from playmart.streaming.compaction import read_resolved

    return read_resolved(spark, store_path, snapshot_root, smallest_positions).select(*LANDED_COLUMNS)


def compact_landed_events(spark, store_path: str, snapshot_root: str) -> int | None:
    """Snapshot the merged event table of every committed batch."""
    from playmart.streaming.compaction import compact

    return compact(spark, store_path, snapshot_root, smallest_positions)
