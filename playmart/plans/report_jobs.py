"""Report jobs over a source folder: listeners, charts, delivery and catalogue upkeep."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from playmart.plans import catalogue, events, features, listening
from playmart.plans.jobs import Models
from playmart.sources.tables import Sources
from playmart.streaming.landing import merge_retries
from playmart.workspace import layer_path, workspace


def _landed(spark: SparkSession, source_root: str, *columns: str) -> DataFrame:
    """Columns of the landed events, recomputed in batch from the messages."""
    return merge_retries(events.parse_events(Sources(spark, source_root).play_messages), ("event_id", *columns))


def weekly_track_chart(spark: SparkSession, source_root: str) -> DataFrame:
    """Weekly top 100 tracks with last week's rank, best rank and weeks on the chart."""
    return listening.weekly_track_chart(Models(spark, source_root).daily)


def listener_retention(spark: SparkSession, source_root: str) -> DataFrame:
    """Share of each week's new listeners who are back in later weeks."""
    return listening.listener_retention(_landed(spark, source_root, "user_id", "event_ts"))


def listening_sessions(spark: SparkSession, source_root: str) -> DataFrame:
    """Listening sessions, ended by more than 30 minutes of silence."""
    return listening.listening_sessions(
        _landed(spark, source_root, "user_id", "event_ts", "track_id", "event_type", "duration_played"))


def ingestion_latency(spark: SparkSession, source_root: str) -> DataFrame:
    """Delay between event and arrival per day."""
    return listening.ingestion_latency(Sources(spark, source_root).play_messages)


def rejected_play_messages(spark: SparkSession, source_root: str) -> DataFrame:
    """Write the messages that parsing drops to the quarantine table; returns it."""
    path = layer_path(workspace(spark, source_root), "raw", "rejected_play_messages")
    listening.rejected_play_messages(Sources(spark, source_root).play_messages).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def event_feature_store(spark: SparkSession, source_root: str, as_of: _dt.date | None = None) -> DataFrame:
    """Overwrite the feature store with plays of the 30 days up to `as_of`; returns it."""
    m = Models(spark, source_root)
    path = layer_path(workspace(spark, source_root), "ml", "feature_store")
    features.event_feature_store(m.dim_track, m.daily, as_of).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def song_versions(spark: SparkSession, source_root: str) -> DataFrame:
    """Catalogue tracks grouped into songs."""
    return catalogue.song_versions(_main(spark, source_root))


def artist_collaborations(spark: SparkSession, source_root: str) -> DataFrame:
    """Pairs of artists who share tracks."""
    return catalogue.artist_collaborations(_main(spark, source_root), Sources(spark, source_root).artist_meta)


def catalogue_disagreements(spark: SparkSession, source_root: str) -> DataFrame:
    """Differences between the two catalogues, column by column."""
    from playmart.plans.staging import clean_history_catalog

    return catalogue.catalogue_disagreements(_main(spark, source_root), clean_history_catalog(Sources(spark, source_root).history_tracks))


def _main(spark: SparkSession, source_root: str) -> DataFrame:
    from playmart.plans.staging import clean_main_catalog

    return clean_main_catalog(Sources(spark, source_root).catalog_tracks)
