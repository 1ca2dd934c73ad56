"""Star-schema marts: track, artist, date and platform dimensions and the
stream fact, plus the intermediate models they share."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.config import AUDIO_FEATURES, CALENDAR_END, CALENDAR_START
from playmart.functions import decade, match_key, primary_artist, release_day, surrogate_key
from playmart.operators.dedup import desc_nulls_first, desc_nulls_last, first_row_per_key

# Chart metrics attached to a matched track, as (staged column, output name).
CHART_METRICS = (
    ("main_streams", "main_streams"),
    ("main_popularity", "streams_2024_popularity"),
    ("youtube_views", "youtube_views"),
    ("tiktok_views", "tiktok_views"),
    ("shazam_counts", "shazam_counts"),
    ("apple_music_playlist_count", "apple_music_playlist_count"),
    ("deezer_playlist_count", "deezer_playlist_count"),
)


def artist_credits(enriched: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per track and comma-separated piece of its `artists` text.

    Pieces are trimmed of spaces; empty pieces and NULL credits give no row.
    Brackets and quotes are kept, so `['A', 'B']` gives `['A'` and `'B']`.
    `position` is the piece's 1-based place in the text. Extra columns named
    in `keep` are carried along.
    """
    pieces = enriched.select(
        "track_id", *keep, F.posexplode(F.split(F.col("artists"), ",")).alias("_pos", "_piece")
    )
    return (
        pieces.withColumn("artist_name", F.trim("_piece"))
        .filter(F.col("artist_name") != "")
        .select("track_id", (F.col("_pos") + 1).cast("int").alias("position"), "artist_name", *keep)
    )


def distinct_artist_names(enriched: DataFrame) -> DataFrame:
    """Every distinct credited name, compared exactly (case and accents matter)."""
    return artist_credits(enriched).select("artist_name").distinct()


def artist_stats(enriched: DataFrame) -> DataFrame:
    """Per exact credited name: mean popularity over its credit rows and the
    number of distinct non-NULL tracks.

    Two steps instead of `count(distinct)`: credit rows are first reduced to
    one row per (name, track) — spread by both keys — and only those partial
    sums are grouped by name, with a partial aggregate before that shuffle.
    A name credited on a large share of all tracks therefore never gathers
    its track ids in one task.
    """
    credits = artist_credits(enriched, keep=("popularity",))
    pairs = credits.groupBy("artist_name", "track_id").agg(
        F.sum("popularity").alias("_sum"), F.count("popularity").alias("_n")
    )
    return pairs.groupBy("artist_name").agg(
        (F.sum("_sum") / F.sum("_n")).alias("avg_popularity"),
        F.count("track_id").alias("track_count"),
    )


def best_genre_per_track(genre_tracks: DataFrame) -> DataFrame:
    """The genre text of each track's most popular genre row.

    NULL popularity ranks above every number; ties go to the smaller genre
    text, NULL first. The text is kept whole. NULL track ids are dropped.
    """
    rows = genre_tracks.select("track_id", "track_popularity", "artist_genres").filter(
        F.col("track_id").isNotNull()
    )
    best = first_row_per_key(
        rows,
        ["track_id"],
        order=[*desc_nulls_first("track_popularity"), F.col("artist_genres")],
    )
    return best.select("track_id", F.col("artist_genres").alias("genre"))


def best_chart_entry_per_key(staged_chart: DataFrame) -> DataFrame:
    """One chart entry per (title, artist) match key.

    The entry with most `main_streams` wins (NULL lowest); ties go by the
    remaining columns ascending in table order, NULLs first. Entries whose key
    has a NULL part can never match and are dropped first.
    """
    keyed = staged_chart.withColumns(
        {"_title_key": match_key("track_name"), "_artist_key": match_key("artist_name")}
    ).filter(F.col("_title_key").isNotNull() & F.col("_artist_key").isNotNull())
    others = [F.col(c) for c in staged_chart.columns if c != "main_streams"]
    return first_row_per_key(
        keyed, ["_title_key", "_artist_key"], order=[*desc_nulls_last("main_streams"), *others]
    )


def chart_matched(enriched: DataFrame, staged_chart: DataFrame) -> DataFrame:
    """Enriched tracks with their best chart entry's metrics and `is_charting`.

    A left join on the normalised title and primary artist; the chart side is
    reduced to one entry per key first, so tracks are never multiplied. The
    join is planned by Spark: a broadcast when the reduced chart side is under
    the broadcast threshold (estimated, then re-checked at run time by adaptive
    execution on its measured size), a sort-merge join otherwise.
    """
    chart = best_chart_entry_per_key(staged_chart).select(
        F.lit(False).alias("_nokey"), "_title_key", "_artist_key",
        *[F.col(src).alias(dst) for src, dst in CHART_METRICS],
        F.lit(True).alias("_matched"),
    )
    title, artist = match_key("track_name"), match_key(primary_artist("artists"))
    # Tracks without a full match key can never match. Instead of NULL keys,
    # which would all hash to one task, they get a flag no chart row carries
    # and their own track id, so they spread like any other key.
    nokey = title.isNull() | artist.isNull()
    tracks = enriched.withColumns(
        {
            "_nokey": nokey,
            "_title_key": F.when(nokey, F.coalesce(F.col("track_id"), F.lit(""))).otherwise(title),
            "_artist_key": F.when(nokey, F.lit("")).otherwise(artist),
        }
    )
    joined = tracks.join(chart, on=["_nokey", "_title_key", "_artist_key"], how="left")
    return joined.withColumn("is_charting", F.coalesce(F.col("_matched"), F.lit(False))).drop(
        "_nokey", "_title_key", "_artist_key", "_matched"
    )


def tracks_with_chart_match(matched: DataFrame) -> DataFrame:
    """The intermediate model: one row per enriched track with chart metrics."""
    return matched.select(
        "track_id", "track_name", "popularity", *[dst for _, dst in CHART_METRICS], "is_charting"
    )


DIM_TRACK_COLUMNS = (
    "track_id", "track_name", "genre", "explicit", "is_charting", *AUDIO_FEATURES,
    "duration_ms", "time_signature", "decade", "popularity", "energy_dance_ratio",
)


def dim_track(matched: DataFrame, best_genre: DataFrame) -> DataFrame:
    """Track dimension: one row per enriched track (the NULL id included).

    Genre from the winning genre row (NULL without one); popularity is the
    historical popularity defaulted to 0.
    """
    return (
        matched.join(best_genre, on="track_id", how="left")
        .withColumn("popularity", F.coalesce(F.col("popularity"), F.lit(0)))
        .select(*DIM_TRACK_COLUMNS)
    )


def fact_streams(matched: DataFrame) -> DataFrame:
    """Stream fact: one row per identified track.

    `date_id` is the release date read as a partial date; popularity prefers
    the chart's, then the historical one, then 0.
    """
    rows = matched.filter(F.col("track_id").isNotNull()).withColumn(
        "date_id", release_day("release_date")
    )
    return rows.select(
        surrogate_key("track_id", "date_id").alias("stream_id"),
        "track_id",
        F.col("artists").alias("artist_name"),
        "date_id",
        F.lit(1).cast("int").alias("play_count"),
        F.coalesce("streams_2024_popularity", "popularity", F.lit(0)).cast("int").alias("popularity"),
        F.lit(0).cast("int").alias("chart_position"),
        F.coalesce("main_streams", F.lit(0)).cast("bigint").alias("total_streams"),
        "is_charting",
    )


def best_artist_meta_per_name(artist_meta: DataFrame) -> DataFrame:
    """One metadata row per normalised name: most followers (NULL lowest),
    then lowest id (NULL last)."""
    keyed = artist_meta.withColumn("_name_key", match_key("name")).filter(
        F.col("_name_key").isNotNull()
    )
    best = first_row_per_key(
        keyed.select("_name_key", "id", "followers", "genres", "popularity"),
        ["_name_key"],
        order=[*desc_nulls_last("followers"), F.col("id").isNull(), F.col("id")],
    )
    return best.select(
        "_name_key",
        F.col("genres").alias("_meta_genres"),
        F.col("followers").alias("_meta_followers"),
        F.col("popularity").alias("_meta_popularity"),
    )


def dim_artist(enriched: DataFrame, artist_meta: DataFrame) -> DataFrame:
    """Artist dimension: one row per exact credited name.

    Metadata comes from the namesake (case-insensitive, trimmed) with most
    followers; case variants such as `Abba` and `ABBA` stay two rows sharing
    one match. `avg_popularity` is the tracks' mean, else the metadata
    popularity, else 0.
    """
    stats = artist_stats(enriched).withColumn("_name_key", match_key("artist_name"))
    meta = best_artist_meta_per_name(artist_meta)
    joined = stats.join(meta, on="_name_key", how="left")
    return joined.select(
        surrogate_key("artist_name").alias("artist_id"),
        "artist_name",
        F.col("_meta_genres").alias("artist_genres"),
        F.coalesce("_meta_followers", F.lit(0)).cast("bigint").alias("follower_count"),
        F.col("track_count").cast("bigint").alias("track_count"),
        F.coalesce(
            F.col("avg_popularity"), F.col("_meta_popularity").cast("double"), F.lit(0.0)
        ).alias("avg_popularity"),
    )


# English month names, January first.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


def dim_date(
    spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END
) -> DataFrame:
    """Calendar dimension: one row per day from `start` to `end`, both included."""
    first = _dt.date.fromisoformat(start)
    days = (_dt.date.fromisoformat(end) - first).days + 1
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    cal = spark.range(0, days).select(d.alias("date_id"))
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    return cal.select(
        "date_id",
        F.col("date_id").alias("full_date"),
        F.dayofmonth("date_id").alias("day"),
        F.month("date_id").alias("month"),
        F.element_at(names, F.month("date_id")).alias("month_name"),
        F.quarter("date_id").alias("quarter"),
        F.year("date_id").alias("year"),
        decade(F.year("date_id")).alias("decade"),
        F.dayofweek("date_id").isin(1, 7).alias("is_weekend"),
    )


def dim_platform(staged_chart: DataFrame) -> DataFrame:
    """Cross-platform dimension: one row per chart entry, repeats kept."""
    return staged_chart.select(
        surrogate_key("track_name", "artist_name").alias("platform_id"),
        "track_name",
        "artist_name",
        F.col("main_playlist_count").alias("in_main_playlists"),
        F.col("apple_music_playlist_count").alias("in_apple_playlists"),
        F.col("deezer_playlist_count").alias("in_deezer_playlists"),
        "tidal_popularity",
        "main_streams",
        F.col("shazam_counts").alias("in_shazam_charts"),
        "tiktok_views",
        "tiktok_posts",
        "youtube_views",
        "youtube_likes",
        "pandora_streams",
        "soundcloud_streams",
    )
