"""Play, skip and like counts per track in 5-minute event-time windows, as a
Structured Streaming query with a watermark and a replay-safe sink.

Sink layout: one Parquet table partitioned by `batch_id`. Each micro-batch
overwrites only its own partition (dynamic partition overwrite), so a batch
replayed after a failure replaces its earlier attempt instead of adding to
it. Update mode emits the running total of every changed window, so readers
take the latest row per (window_start, track_id): `current_window_counts`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.config import TRIGGER_INTERVAL, WATERMARK_DELAY, WINDOW_DURATION
from playmart.operators.dedup import first_row_per_key
from playmart.streaming.compaction import compact, read_resolved
from playmart.plans.events import MESSAGE_KEY, WINDOW_COUNT_COLUMNS, counts_by_window, parse_events, window_counts


def windowed_counts_stream(
    messages: DataFrame,
    delay: str = WATERMARK_DELAY,
    duration: str = WINDOW_DURATION,
    drop_copies: bool = True,
) -> DataFrame:
    """The streaming aggregate: parse, watermark, drop stored copies, count.

    Copies of one message (same topic, partition and offset) carry the same
    event time and fall in the same window. They are dropped per window, so
    their state expires with the window, and an event counts as long as its
    window is open, however old the event itself is. Resent messages (new offset) count again. A Kafka source
    delivers each offset once per checkpointed run, so there `drop_copies`
    can be off and the extra state saved.
    """
    events = parse_events(messages).withWatermark("event_ts", delay)
    if drop_copies:
        events = (events.select(F.window("event_ts", duration).alias("w"), *MESSAGE_KEY, "track_id", "event_type")
                  .dropDuplicates(["w", *MESSAGE_KEY]))
        return counts_by_window(events)
    return window_counts(events, duration)


def replay_safe_writer(path: str):
    """foreachBatch function writing each micro-batch to its own partition."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def start_window_counts(
    messages: DataFrame,
    sink_path: str,
    checkpoint: str,
    trigger_interval: str | None = TRIGGER_INTERVAL,
    available_now: bool = False,
    drop_copies: bool = True,
) -> StreamingQuery:
    """Start the windowed-count query in update mode.

    It emits the changed windows every trigger (1 minute by default) and
    resumes from `checkpoint` after a stop. `available_now` processes what
    is there and stops, for backfills and tests.
    """
    writer = (
        windowed_counts_stream(messages, drop_copies=drop_copies)
        .writeStream.outputMode("update")
        .foreachBatch(replay_safe_writer(sink_path))
        .option("checkpointLocation", checkpoint)
        .queryName("window_counts")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_interval:
        writer = writer.trigger(processingTime=trigger_interval)
    return writer.start()


def window_changes(spark: SparkSession, sink_path: str) -> DataFrame:
    """Every row the query emitted, with the micro-batch that emitted it."""
    return spark.read.parquet(sink_path).select("batch_id", *WINDOW_COUNT_COLUMNS)


def latest_rows(changes: DataFrame) -> DataFrame:
    """The latest emitted row per (window_start, track_id), all columns kept."""
    return first_row_per_key(changes, ["window_start", "track_id"], order=[F.bitwise_not(F.col("batch_id"))])


def current_window_counts(spark: SparkSession, sink_path: str, snapshot_root: str | None = None) -> DataFrame:
    """The current count of every window and track: its latest emitted row.

    With `snapshot_root`, only the batches after the latest snapshot are
    read from the change log (see `playmart.streaming.compaction`).
    """
    return read_resolved(spark, sink_path, snapshot_root, latest_rows).select(*WINDOW_COUNT_COLUMNS)


def compact_window_counts(spark: SparkSession, sink_path: str, snapshot_root: str) -> int | None:
    """Snapshot the current window counts of every committed batch."""
    return compact(spark, sink_path, snapshot_root, latest_rows)


def rows_dropped_by_watermark(query: StreamingQuery) -> int:
    """Input rows the stateful operators dropped as late, over the progress
    reports the query still holds (its recent triggers)."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []) if isinstance(progress, dict) else progress.stateOperators:
            value = op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict) else op.numRowsDroppedByWatermark
            total += int(value or 0)
    return total
