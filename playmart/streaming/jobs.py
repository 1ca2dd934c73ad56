"""Stream jobs over a source folder, run to completion with `availableNow`.

Each job keeps its sink and checkpoint under the session's warehouse folder
for that source, so calling it again resumes from the checkpoint: messages
already processed are not read again and the results do not change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.config import STREAM_LAYOUT_VERSION
from playmart.sources.messages import encode_events, message_stream, write_messages
from playmart.sources.tables import table_path
from playmart.streaming import landing, monitor, windowed
from playmart.streaming.event_store import EventStore, merge_backlog
from playmart.workspace import layer_path, workspace


def _paths(spark, source_root, name):
    base = workspace(spark, source_root)
    versioned = f"{name}_v{STREAM_LAYOUT_VERSION}"
    return layer_path(base, "raw", versioned), layer_path(base, "checkpoints", versioned)


def run_window_counts(spark: SparkSession, source_root: str) -> str:
    """Run the windowed-count stream over the folder's messages; returns the sink."""
    sink, checkpoint = _paths(spark, source_root, "play_events_windowed")
    messages = message_stream(spark, table_path(source_root, "play_messages"))
    windowed.start_window_counts(messages, sink, checkpoint, available_now=True).awaitTermination()
    return sink


def windowed_play_counts(spark: SparkSession, source_root: str) -> DataFrame:
    """Current window counts after streaming all messages (one row per window and track).

    The change log is compacted into a snapshot after the run, so this and
    later reads resolve only the batches the snapshot does not cover.
    """
    sink = run_window_counts(spark, source_root)
    snapshots = sink + "_snapshots"
    windowed.compact_window_counts(spark, sink, snapshots)
    return windowed.current_window_counts(spark, sink, snapshots)


def incremental_window_updates(spark: SparkSession, source_root: str) -> DataFrame:
    """The change log of the windowed stream: each emitted row with its batch_id."""
    return windowed.window_changes(spark, run_window_counts(spark, source_root))


def run_landing(spark: SparkSession, source_root: str) -> str:
    """Run the landing stream over the folder's messages; returns the store."""
    store, checkpoint = _paths(spark, source_root, "play_events")
    messages = message_stream(spark, table_path(source_root, "play_messages"))
    landing.start_landing(messages, store, checkpoint, available_now=True).awaitTermination()
    return store


def land_play_events(spark: SparkSession, source_root: str) -> DataFrame:
    """The landed event table: one row per event_id (compacted after the run)."""
    store = run_landing(spark, source_root)
    snapshots = store + "_snapshots"
    landing.compact_landed_events(spark, store, snapshots)
    return landing.landed_events(spark, store, snapshots)


def _merged_events(spark: SparkSession, source_root: str, target_mb: int = 128, batch_mb: int = 1024) -> EventStore:
    """The folder's messages merged into its event table, going on from the last run."""
    path, checkpoint = _paths(spark, source_root, "event_store")
    store = EventStore(spark, path, target_mb)
    store.recover()
    messages = message_stream(spark, table_path(source_root, "play_messages"), max_mb_per_trigger=batch_mb)
    merge_backlog(messages, store, checkpoint)
    return store


def event_store_upkeep(spark: SparkSession, source_root: str, target_mb: int = 128) -> DataFrame:
    """Merge the backlog into the event table; events and data files of every date afterwards."""
    return _merged_events(spark, source_root, target_mb).files()


def event_day_stats(spark: SparkSession, source_root: str) -> DataFrame:
    """Events, listeners and time span of every date, kept up with each batch."""
    return _merged_events(spark, source_root).days()


def _landed_so_far(spark: SparkSession, source_root: str) -> DataFrame:
    """The landed events after catching up with the messages; compacts nothing."""
    store = run_landing(spark, source_root)
    return landing.landed_events(spark, store, store + "_snapshots")


def stream_monitor(spark: SparkSession, source_root: str) -> DataFrame:
    """Landed event count and staleness now."""
    return monitor.store_monitor(_merged_events(spark, source_root))


def source_freshness(spark: SparkSession, source_root: str) -> DataFrame:
    """Freshness status of the landed events now."""
    return monitor.store_freshness(_merged_events(spark, source_root))


def encode_play_events(spark: SparkSession, source_root: str) -> DataFrame:
    """Landed events re-encoded as topic messages, also written to a folder."""
    encoded = encode_events(_landed_so_far(spark, source_root))
    path = layer_path(workspace(spark, source_root), "outbox", "play_events")
    write_messages(encoded, path, mode="overwrite")  # the job's own outbox, replaced per run
    return spark.read.schema("event_id string, msg_key string, value string").json(path)
