"""Declared schemas of the raw tables and of the play-event message.

Schemas are never inferred: every reader passes one of these, so a changed
file fails loudly instead of silently changing types.
"""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, B = StringType(), IntegerType(), LongType(), DoubleType(), BooleanType()

CATALOG_TRACKS = _schema(
    ("id", S), ("name", S), ("album", S), ("album_id", S), ("artists", S),
    ("artist_ids", S), ("track_number", I), ("disc_number", I), ("explicit", B),
    ("danceability", D), ("energy", D), ("key", I), ("loudness", D), ("mode", I),
    ("speechiness", D), ("acousticness", D), ("instrumentalness", D),
    ("liveness", D), ("valence", D), ("tempo", D), ("duration_ms", I),
    ("time_signature", I), ("year", I), ("release_date", S),
)

HISTORY_TRACKS = _schema(
    ("id", S), ("name", S), ("popularity", I), ("duration_ms", I), ("explicit", B),
    ("artists", S), ("id_artists", S), ("release_date", S), ("danceability", D),
    ("energy", D), ("key", I), ("loudness", D), ("mode", I), ("speechiness", D),
    ("acousticness", D), ("instrumentalness", D), ("liveness", D), ("valence", D),
    ("tempo", D), ("time_signature", I),
)

GENRE_TRACKS = _schema(
    ("track_id", S), ("track_name", S), ("track_number", I), ("track_popularity", I),
    ("explicit", B), ("artist_name", S), ("artist_popularity", I),
    ("artist_followers", L), ("artist_genres", S), ("album_id", S),
    ("album_name", S), ("album_release_date", S), ("album_total_tracks", I),
    ("album_type", S), ("track_duration_min", D),
)

ARTIST_META = _schema(
    ("id", S), ("followers", L), ("genres", S), ("name", S), ("popularity", I),
)

# The chart arrives as text only; staging types it.
CHART_COLUMNS = (
    "track", "album_name", "artist", "release_date", "isrc", "all_time_rank",
    "track_score", "main_streams", "main_playlist_count", "main_playlist_reach",
    "main_popularity", "youtube_views", "youtube_likes", "tiktok_posts",
    "tiktok_likes", "tiktok_views", "youtube_playlist_reach",
    "apple_music_playlist_count", "airplay_spins", "siriusxm_spins",
    "deezer_playlist_count", "deezer_playlist_reach", "amazon_playlist_count",
    "pandora_streams", "pandora_track_stations", "soundcloud_streams",
    "shazam_counts", "tidal_popularity", "explicit_track",
)
CHART_ENTRIES = _schema(*[(c, S) for c in CHART_COLUMNS])

PLAY_MESSAGES = _schema(
    ("kafka_offset", L), ("kafka_partition", I), ("kafka_ts", TimestampType()),
    ("msg_key", S), ("value", S), ("topic", S),
)

# The JSON body of one play-event message, field order as produced.
PLAY_EVENT = _schema(
    ("event_id", S), ("user_id", S), ("track_id", S), ("event_type", S),
    ("duration_played", I), ("device_type", S), ("country", S), ("ts", S),
)
EVENT_FIELDS = tuple(f.name for f in PLAY_EVENT.fields)

RAW_SCHEMAS = {
    "catalog_tracks": CATALOG_TRACKS,
    "history_tracks": HISTORY_TRACKS,
    "genre_tracks": GENRE_TRACKS,
    "artist_meta": ARTIST_META,
    "chart_entries": CHART_ENTRIES,
    "play_messages": PLAY_MESSAGES,
}

# The five batch sources of the hourly load, in load order.
BATCH_SOURCES = ("catalog_tracks", "history_tracks", "genre_tracks", "artist_meta", "chart_entries")
