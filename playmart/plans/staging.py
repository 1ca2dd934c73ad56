"""Staging models: typed, deduplicated, renamed copies of the raw sources."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.config import AUDIO_FEATURES
from playmart.functions import (
    decade,
    parse_count,
    parse_double,
    parse_rounded_int,
    release_day,
    release_year,
    safe_ratio,
)
from playmart.operators.dedup import first_row_per_key

MAIN_CATALOG_COLUMNS = (
    "track_id", "track_name", "album", "album_id", "artists", "artist_ids",
    "track_number", "disc_number", "explicit", *AUDIO_FEATURES, "key", "mode",
    "duration_ms", "time_signature", "year", "release_date",
    "energy_dance_ratio", "decade",
)

HISTORY_CATALOG_COLUMNS = (
    "track_id", "track_name", "popularity", "duration_ms", "explicit", "artists",
    "artist_ids", "release_date", *AUDIO_FEATURES, "key", "mode",
    "time_signature", "release_year",
)

ENRICHED_COLUMNS = (
    "track_id", "track_name", "album", "album_id", "artists", "artist_ids",
    "track_number", "disc_number", "explicit", "danceability", "energy", "key",
    "loudness", "mode", "speechiness", "acousticness", "instrumentalness",
    "liveness", "valence", "tempo", "duration_ms", "time_signature", "year",
    "release_date", "popularity", "decade", "energy_dance_ratio",
    "in_both_sources", "loaded_at",
)


def dedup_catalog(raw: DataFrame) -> DataFrame:
    """One row per `id` (all NULL ids form one row).

    A repeated id keeps the first of its rows ordered by the other columns
    ascending in table order, NULLs first and NaN above every number.
    """
    return first_row_per_key(raw, ["id"])


def clean_main_catalog(catalog_tracks: DataFrame) -> DataFrame:
    """Deduplicated main catalogue with keys renamed, ratio and decade added.

    Audio values stay doubles; text is not trimmed or re-cased.
    """
    deduped = dedup_catalog(catalog_tracks)
    return (
        deduped.withColumnsRenamed({"id": "track_id", "name": "track_name"})
        .withColumns(
            {
                "energy_dance_ratio": safe_ratio("energy", "danceability"),
                "decade": decade("year"),
            }
        )
        .select(*MAIN_CATALOG_COLUMNS)
    )


def clean_history_catalog(history_tracks: DataFrame) -> DataFrame:
    """Deduplicated historical catalogue with keys renamed and release year."""
    deduped = dedup_catalog(history_tracks)
    return (
        deduped.withColumnsRenamed({"id": "track_id", "name": "track_name", "id_artists": "artist_ids"})
        .withColumn("release_year", release_year("release_date"))
        .select(*HISTORY_CATALOG_COLUMNS)
    )


def history_popularity(history_tracks: DataFrame) -> DataFrame:
    """`(track_id, popularity)` of each deduplicated historical id (NULL id dropped).

    The winning row is chosen over all history columns, so the historical rows
    are reduced before the join and never multiply catalogue rows.
    """
    return (
        dedup_catalog(history_tracks.filter(F.col("id").isNotNull()))
        .select(F.col("id").alias("track_id"), "popularity")
    )


def enrich_tracks(
    catalog_tracks: DataFrame,
    history_tracks: DataFrame,
    loaded_at: _dt.datetime | None = None,
) -> DataFrame:
    """Main catalogue with historical popularity: one row per main-catalogue id.

    `in_both_sources` is true when the id occurs in the history, even with a
    NULL popularity; the NULL id never matches. History-only ids are absent
    (see `merged_catalogues` for the union). `loaded_at` defaults to now and
    is the same literal on every row.
    """
    if loaded_at is None:
        loaded_at = _dt.datetime.now(_dt.timezone.utc)
    main = dedup_catalog(catalog_tracks).withColumnsRenamed({"id": "track_id", "name": "track_name"})
    hist = history_popularity(history_tracks).withColumn("_in_history", F.lit(True))
    joined = main.join(hist, on="track_id", how="left")
    return joined.withColumns(
        {
            "decade": decade("year"),
            "energy_dance_ratio": safe_ratio("energy", "danceability"),
            "in_both_sources": F.coalesce(F.col("_in_history"), F.lit(False)),
            "loaded_at": F.lit(loaded_at).cast("timestamp"),
        }
    ).select(*ENRICHED_COLUMNS)


def merged_catalogues(catalog_tracks: DataFrame, history_tracks: DataFrame) -> DataFrame:
    """Every non-NULL track id of either catalogue, main-catalogue values first.

    `track_name` is the main catalogue's name whenever the id is there (even a
    NULL name), else the historical one; `popularity` is historical only.
    """
    main = (
        dedup_catalog(catalog_tracks.filter(F.col("id").isNotNull()))
        .select(F.col("id").alias("track_id"), F.col("name").alias("main_name"), F.lit(True).alias("in_main"))
    )
    hist = (
        dedup_catalog(history_tracks.filter(F.col("id").isNotNull()))
        .select(
            F.col("id").alias("track_id"),
            F.col("name").alias("history_name"),
            "popularity",
            F.lit(True).alias("in_history"),
        )
    )
    merged = main.join(hist, on="track_id", how="full")
    in_main = F.coalesce(F.col("in_main"), F.lit(False))
    return merged.select(
        "track_id",
        F.when(in_main, F.col("main_name")).otherwise(F.col("history_name")).alias("track_name"),
        "popularity",
        in_main.alias("in_main"),
        F.coalesce(F.col("in_history"), F.lit(False)).alias("in_history"),
    )


# Chart counts typed as BIGINT: whole numbers, commas removed, decimals NULL.
CHART_BIGINT_COUNTS = (
    "main_streams", "main_playlist_reach", "youtube_views", "youtube_likes",
    "tiktok_posts", "tiktok_likes", "tiktok_views", "youtube_playlist_reach",
    "deezer_playlist_reach", "pandora_streams", "soundcloud_streams", "shazam_counts",
)
# Chart counts read as numbers and rounded half to even to INT.
CHART_ROUNDED_COUNTS = (
    "all_time_rank", "main_playlist_count", "main_popularity",
    "apple_music_playlist_count", "airplay_spins", "siriusxm_spins",
    "deezer_playlist_count", "amazon_playlist_count", "pandora_track_stations",
    "tidal_popularity",
)

STAGED_CHART_COLUMNS = (
    "track_name", "album_name", "artist_name", "release_date", "isrc",
    "all_time_rank", "track_score", *CHART_BIGINT_COUNTS,
    *[c for c in CHART_ROUNDED_COUNTS if c != "all_time_rank"], "explicit_track",
)


def staged_chart_entries(chart_entries: DataFrame) -> DataFrame:
    """Typed chart: one row per input row, repeats kept."""
    typed = {c: parse_count(c) for c in CHART_BIGINT_COUNTS}
    typed.update({c: parse_rounded_int(c) for c in CHART_ROUNDED_COUNTS})
    typed["track_score"] = parse_double("track_score")
    return (
        chart_entries.withColumns(typed)
        .withColumnsRenamed({"track": "track_name", "artist": "artist_name"})
        .select(*STAGED_CHART_COLUMNS)
    )


def staged_genre_tracks(genre_tracks: DataFrame) -> DataFrame:
    """Genre table with `album_type` upper-cased (not trimmed); all rows kept."""
    return genre_tracks.withColumn("album_type", F.upper("album_type"))


def parsed_release_dates(catalog_tracks: DataFrame, history_tracks: DataFrame) -> DataFrame:
    """Each distinct non-NULL release-date text of either catalogue, parsed.

    Distinct texts are found per side first (partial aggregation), so the
    parse runs once per text, not once per track.
    """
    texts = (
        catalog_tracks.select("release_date")
        .unionByName(history_tracks.select("release_date"))
        .filter(F.col("release_date").isNotNull())
        .distinct()
    )
    return texts.select(
        "release_date",
        release_year("release_date").alias("release_year"),
        release_day("release_date").alias("release_day"),
    )


def stg_tracks(enriched: DataFrame) -> DataFrame:
    """The enriched tracks as the staging view exposes them (all 29 columns)."""
    return enriched.select(*ENRICHED_COLUMNS)
