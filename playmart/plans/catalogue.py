"""Reports over the cleaned catalogues: versions of a song, artists who work
together, and where the two catalogues disagree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.config import AUDIO_FEATURES

# A run of letters and digits is one artist id, in list literals and plain text alike.
ARTIST_ID = "[A-Za-z0-9]+"

SHARED_COLUMNS = (
    "track_name", "artists", "artist_ids", "release_date", "explicit", "duration_ms",
    *AUDIO_FEATURES, "key", "mode", "time_signature",
)


def song_versions(tracks: DataFrame) -> DataFrame:
    """Each track with its song: tracks of one main artist whose names are equal
    in lower case, apart from spaces at the ends.

    `song_id` is the song's smallest track id. A track without a name or an
    artist id is a song of its own.
    """
    named = tracks.filter(F.col("track_id").isNotNull()).select(
        "track_id",
        F.regexp_extract("artist_ids", ARTIST_ID, 0).alias("artist"),
        F.lower(F.trim("track_name")).alias("title"),
    )
    known = F.coalesce((F.col("artist") != "") & F.col("title").rlike(r"\S"), F.lit(False))
    songs = named.filter(known).groupBy("artist", "title").agg(
        F.min("track_id").alias("song_id"), F.count(F.lit(1)).alias("versions"))
    grouped = named.filter(known).join(songs, ["artist", "title"]).select("track_id", "song_id", "versions")
    alone = named.filter(~known).select("track_id", F.col("track_id").alias("song_id"), F.lit(1).cast("bigint").alias("versions"))
    return grouped.unionByName(alone)


def artist_collaborations(tracks: DataFrame, artist_meta: DataFrame) -> DataFrame:
    """Pairs of artists credited on the same track, with the number of such tracks.

    Pairs are made inside one track's credits and counted before the shuffle.
    """
    ids = F.array_sort(F.array_distinct(F.regexp_extract_all("artist_ids", F.lit(ARTIST_ID), F.lit(0))))
    credits = tracks.filter(F.col("track_id").isNotNull()).select(ids.alias("ids")).filter(F.size("ids") > 1)
    pairs = (
        credits.select("ids", F.posexplode("ids").alias("place", "artist_a"))
        .select("artist_a", F.explode(F.slice("ids", F.col("place") + 2, F.size("ids"))).alias("artist_b"))
        .groupBy("artist_a", "artist_b").agg(F.count(F.lit(1)).alias("tracks"))
    )
    names = artist_meta.filter(F.col("id").isNotNull()).groupBy("id").agg(F.min("name").alias("name"))
    return (
        pairs.join(names.toDF("artist_a", "name_a"), "artist_a", "left")
        .join(names.toDF("artist_b", "name_b"), "artist_b", "left")
        .select("artist_a", "artist_b", "name_a", "name_b", "tracks")
    )


def catalogue_disagreements(main: DataFrame, history: DataFrame) -> DataFrame:
    """Per shared column: tracks in both catalogues, how many differ, and how
    many lack the value on one side only. One aggregate over one join."""
    both = main.alias("main").join(history.alias("history"), F.col("main.track_id") == F.col("history.track_id"))

    def counts(column: str) -> Column:
        ours, theirs = F.col(f"main.{column}"), F.col(f"history.{column}")
        return F.struct(
            F.lit(column).alias("column_name"), F.count(F.lit(1)).alias("tracks"), F.count_if(ours != theirs).alias("differing"),
            F.count_if(ours.isNull() & theirs.isNotNull()).alias("missing_in_main"),
            F.count_if(ours.isNotNull() & theirs.isNull()).alias("missing_in_history"),
        )

    return both.agg(F.array(*[counts(c) for c in SHARED_COLUMNS]).alias("rows")).select(F.inline("rows"))
