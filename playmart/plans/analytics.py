"""Catalogue and trend questions answered from the marts and window counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import utc_date
from playmart.operators.quantiles import approx_quantiles, exact_quantiles
from playmart.operators.sampling import hashed_sample
from playmart.operators.topk import top_k

QUARTILES = (0.25, 0.5, 0.75)


def platform_kpis(tracks: DataFrame, windows: DataFrame, enriched: DataFrame) -> DataFrame:
    """Headline counts: track dimension rows, window-track rows, enriched rows."""
    def count_of(name, df):
        return df.agg(F.count(F.lit(1)).alias("value")).select(F.lit(name).alias("metric"), "value")

    return (
        count_of("track_catalog", tracks)
        .unionByName(count_of("live_stream_volume", windows))
        .unionByName(count_of("enriched_records", enriched))
    )


def decade_profile(tracks: DataFrame) -> DataFrame:
    """Per decade (NULL its own row): track count and mean popularity."""
    return (
        tracks.groupBy("decade")
        .agg(F.avg("popularity").alias("pop"), F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.col("decade").asc_nulls_last())
    )


def _valid_tempo(tracks: DataFrame) -> DataFrame:
    return tracks.select("tempo").filter(F.col("tempo").isNotNull() & ~F.isnan("tempo"))


def tempo_histogram(tracks: DataFrame, width: float = 10.0) -> DataFrame:
    """Rows per fixed-width tempo bin; only bins holding a value appear."""
    bin_start = (F.floor(F.col("tempo") / width) * width).cast("double")
    return _valid_tempo(tracks).groupBy(bin_start.alias("bin_start")).agg(
        F.count(F.lit(1)).alias("tracks")
    )


def tempo_quartiles(tracks: DataFrame) -> DataFrame:
    """Exact tempo quartiles (linear interpolation at p*(n-1)), min, max, n.

    The one column needed is kept while the ranks are searched, so the tracks
    are computed once.
    """
    tempos = _valid_tempo(tracks).persist()
    try:
        low, q1, median, q3, high = exact_quantiles(tempos, "tempo", [0.0, *QUARTILES, 1.0])
        n = tempos.count()
    finally:
        tempos.unpersist()
    return tracks.sparkSession.createDataFrame(
        [(q1, median, q3, low, high, n)],
        "q1 double, median double, q3 double, min_tempo double, max_tempo double, n bigint",
    )


def tempo_quartiles_approx(tracks: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Tempo quartiles from a mergeable quantile sketch (rank error <= n/accuracy)."""
    valid = _valid_tempo(tracks)
    stats = valid.agg(
        approx_quantiles("tempo", QUARTILES, accuracy).alias("_q"),
        F.min("tempo").alias("min_tempo"), F.max("tempo").alias("max_tempo"),
        F.count(F.lit(1)).alias("n"),
    )
    return stats.select(
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
        "min_tempo", "max_tempo", "n",
    )


def top_genres(tracks: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent non-empty genre texts, ties by genre ascending."""
    counts = (
        tracks.filter(F.col("genre").isNotNull() & (F.col("genre") != ""))
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("volume"))
    )
    return top_k(counts, k, [F.col("volume").desc(), F.col("genre").asc()])


def recent_window_volume(windows: DataFrame, k: int = 50) -> DataFrame:
    """Total plays per window for the latest k windows (zero-play windows kept)."""
    per_window = windows.groupBy("window_start").agg(F.sum("play_count").alias("volume"))
    return per_window.orderBy(F.col("window_start").desc()).limit(k)


def track_play_scores(windows: DataFrame) -> DataFrame:
    """All-time plays per track (NULL track its own group)."""
    return windows.groupBy("track_id").agg(F.sum("play_count").alias("score"))


def trending_tracks(windows: DataFrame, k: int = 8) -> DataFrame:
    """The k tracks with most plays, ties by track id ascending, NULL last."""
    return top_k(
        track_play_scores(windows), k, [F.col("score").desc(), F.col("track_id").asc_nulls_last()]
    )


def trending_tracks_named(windows: DataFrame, enriched: DataFrame, k: int = 8) -> DataFrame:
    """Trending tracks with catalogue name and credit (NULL when unknown).

    The top k rows (a proven bound) are computed first; their ids then
    filter the catalogue with `isin`, which Catalyst pushes through the
    deduplication and the history join down to both Parquet scans, so only
    the row groups that can hold those ids are read and nothing else of the
    catalogue is shuffled.
    """
    top = trending_tracks(windows, k)
    rows = top.collect()
    ids = [r["track_id"] for r in rows if r["track_id"] is not None]
    spark = windows.sparkSession
    names = enriched.filter(F.col("track_id").isin(ids)).select("track_id", "track_name", "artists")
    joined = spark.createDataFrame(rows, top.schema).join(names, on="track_id", how="left")
    return joined.select("rank", "track_id", "score", "track_name", "artists").orderBy("rank")


def audio_sample(tracks: DataFrame, n: int = 3000, seed: int = 42) -> DataFrame:
    """A repeatable uniform sample of n tracks with positive popularity."""
    eligible = tracks.filter(F.col("popularity") > 0).select(
        "track_id", "danceability", "energy", "loudness", "valence", "tempo", "popularity"
    )
    return hashed_sample(eligible, n, "track_id", seed)


def artist_play_totals(windows: DataFrame, credits: DataFrame) -> DataFrame:
    """Plays, skips and likes per credited artist name.

    Window counts are summed per track first, so a hot track is one row; each
    track's counts then go once to every distinct name it credits.
    """
    per_track = (
        windows.filter(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(F.sum("play_count").alias("plays"), F.sum("skip_count").alias("skips"), F.sum("like_count").alias("likes"))
    )
    names = credits.filter(F.col("track_id").isNotNull()).select("track_id", "artist_name").distinct()
    return (
        names.join(per_track, on="track_id", how="inner")
        .groupBy("artist_name")
        .agg(F.sum("plays").alias("plays"), F.sum("skips").alias("skips"), F.sum("likes").alias("likes"))
    )


def genre_daily_plays(daily: DataFrame, tracks: DataFrame) -> DataFrame:
    """Daily plays per genre text (NULL genre its own group)."""
    return (
        daily.join(tracks.select("track_id", "genre"), on="track_id", how="inner")
        .groupBy("genre", "date_id")
        .agg(F.sum("play_count").alias("plays"))
    )


def track_skip_rate(windows: DataFrame) -> DataFrame:
    """Skip share of plays plus skips per track, for tracks with either."""
    per_track = windows.groupBy("track_id").agg(
        F.sum("play_count").alias("plays"), F.sum("skip_count").alias("skips")
    )
    total = F.col("plays") + F.col("skips")
    return per_track.filter(total > 0).withColumn("skip_rate", F.col("skips") / total)


def device_daily_plays(landed: DataFrame) -> DataFrame:
    """Plays, skips and likes per device type and UTC day of landed events
    (NULL device its own group); exact event types only."""
    et = F.col("event_type")
    return (
        landed.withColumn("date_id", utc_date("event_ts"))
        .groupBy("device_type", "date_id")
        .agg(
            F.count_if(et == "play").alias("plays"),
            F.count_if(et == "skip").alias("skips"),
            F.count_if(et == "like").alias("likes"),
        )
    )


def country_top_tracks(landed: DataFrame, k: int = 5) -> DataFrame:
    """The k most played tracks per country (ties by track id), from landed
    events with a known country and track.

    Plays are summed per (country, track) first; the per-country ranking
    then runs over one row per pair, and Spark limits each window group to
    its first k rows before the sort completes.
    """
    plays = (
        landed.filter((F.col("event_type") == "play") & F.col("country").isNotNull() & F.col("track_id").isNotNull())
        .groupBy("country", "track_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    order = Window.partitionBy("country").orderBy(F.col("plays").desc(), F.col("track_id").asc())
    return (
        plays.withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= k)
        .select("country", "rank", "track_id", "plays")
    )


def artist_daily_listeners(landed: DataFrame, credits: DataFrame) -> DataFrame:
    """Distinct listeners per credited artist name and UTC day, exactly.

    Events are first reduced to distinct (track, day, user) rows with a
    partial aggregate, so a hot track meets the credit join as one row per
    listener and day rather than one per play; the credits are reduced to
    distinct (track, name) pairs. The join result is reduced again to
    distinct (name, day, user) before counting, each step pre-aggregated
    within tasks.
    """
    listens = (
        landed.filter(F.col("track_id").isNotNull() & F.col("user_id").isNotNull())
        .select("track_id", utc_date("event_ts").alias("day"), "user_id")
        .distinct()
    )
    names = credits.filter(F.col("track_id").isNotNull()).select("track_id", "artist_name").distinct()
    return (
        listens.join(names, on="track_id", how="inner")
        .select("artist_name", "day", "user_id")
        .distinct()
        .groupBy("artist_name", "day")
        .agg(F.count(F.lit(1)).alias("listeners"))
    )
