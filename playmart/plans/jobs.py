"""Runnable jobs: each takes a Spark session and the folder of the raw tables.

These are the entry points a scheduler or a notebook calls. They read the
sources with declared schemas, compose the lazy models of this package and
return the result as a DataFrame; jobs that publish a table also write it
under the session's shared warehouse folder (see `playmart.workspace`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.plans import analytics, events, features, marts, staging
from playmart.sources.tables import Sources


class Models:
    """The chain of batch models over one source folder, built lazily once.

    Attributes are lazy DataFrames; reading one twice returns the same plan,
    so a job that needs two marts shares their common inputs.
    """

    def __init__(self, spark: SparkSession, source_root: str):
        self.spark = spark
        self.root = source_root
        self.src = Sources(spark, source_root)
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def enriched(self) -> DataFrame:
        return self._get("enriched", lambda: staging.enrich_tracks(self.src.catalog_tracks, self.src.history_tracks))

    @property
    def staged_chart(self) -> DataFrame:
        return self._get("staged_chart", lambda: staging.staged_chart_entries(self.src.chart_entries))

    @property
    def matched(self) -> DataFrame:
        return self._get("matched", lambda: marts.chart_matched(self.enriched, self.staged_chart))

    @property
    def best_genre(self) -> DataFrame:
        return self._get("best_genre", lambda: marts.best_genre_per_track(self.src.genre_tracks))

    @property
    def dim_track(self) -> DataFrame:
        return self._get("dim_track", lambda: marts.dim_track(self.matched, self.best_genre))

    @property
    def fact_streams(self) -> DataFrame:
        return self._get("fact_streams", lambda: marts.fact_streams(self.matched))

    @property
    def feature_store(self) -> DataFrame:
        return self._get("feature_store", lambda: features.feature_store(self.dim_track, self.fact_streams))

    @property
    def credits(self) -> DataFrame:
        return self._get("credits", lambda: marts.artist_credits(self.enriched))

    @property
    def parsed_events(self) -> DataFrame:
        return self._get("parsed_events", lambda: events.parse_play_messages(self.src.play_messages))

    @property
    def windows(self) -> DataFrame:
        """Final window counts: equal to the stream's table when the whole input
        arrives in one trigger (nothing is late), recomputed here in batch."""
        return self._get("windows", lambda: events.backfill_window_counts(self.src.play_messages))

    @property
    def daily(self) -> DataFrame:
        return self._get("daily", lambda: events.daily_event_facts(self.windows))


# Staging ---------------------------------------------------------------------

def clean_main_catalog(spark: SparkSession, source_root: str) -> DataFrame:
    """Deduplicated, typed main catalogue with ratio and decade."""
    return staging.clean_main_catalog(Sources(spark, source_root).catalog_tracks)


def clean_history_catalog(spark: SparkSession, source_root: str) -> DataFrame:
    """Deduplicated, typed historical catalogue with release year."""
    return staging.clean_history_catalog(Sources(spark, source_root).history_tracks)


def merged_catalogues(spark: SparkSession, source_root: str) -> DataFrame:
    """Tracks of both catalogues with where each was found."""
    src = Sources(spark, source_root)
    return staging.merged_catalogues(src.catalog_tracks, src.history_tracks)


def staged_chart_entries(spark: SparkSession, source_root: str) -> DataFrame:
    """The typed chart table."""
    return staging.staged_chart_entries(Sources(spark, source_root).chart_entries)


def staged_genre_tracks(spark: SparkSession, source_root: str) -> DataFrame:
    """The staged genre table."""
    return staging.staged_genre_tracks(Sources(spark, source_root).genre_tracks)


def parsed_release_dates(spark: SparkSession, source_root: str) -> DataFrame:
    """Every distinct release-date text with its year and calendar date."""
    src = Sources(spark, source_root)
    return staging.parsed_release_dates(src.catalog_tracks, src.history_tracks)


def enriched_tracks(spark: SparkSession, source_root: str) -> DataFrame:
    """The enriched tracks, computed (not written); see `publish.enrich_tracks`."""
    return Models(spark, source_root).enriched


# Marts -----------------------------------------------------------------------

def artist_credits(spark: SparkSession, source_root: str) -> DataFrame:
    """One row per enriched track and credited name."""
    return Models(spark, source_root).credits


def distinct_artist_names(spark: SparkSession, source_root: str) -> DataFrame:
    """Distinct credited names, case-sensitive."""
    return marts.distinct_artist_names(Models(spark, source_root).enriched)


def artist_stats(spark: SparkSession, source_root: str) -> DataFrame:
    """Mean popularity and distinct track count per credited name."""
    return marts.artist_stats(Models(spark, source_root).enriched)


def best_genre_per_track(spark: SparkSession, source_root: str) -> DataFrame:
    """The winning genre text per track."""
    return Models(spark, source_root).best_genre


def tracks_with_chart_match(spark: SparkSession, source_root: str) -> DataFrame:
    """Enriched tracks with their best chart entry."""
    return marts.tracks_with_chart_match(Models(spark, source_root).matched)


def dim_track(spark: SparkSession, source_root: str) -> DataFrame:
    """The track dimension."""
    return Models(spark, source_root).dim_track


def dim_artist(spark: SparkSession, source_root: str) -> DataFrame:
    """The artist dimension."""
    m = Models(spark, source_root)
    return marts.dim_artist(m.enriched, m.src.artist_meta)


def dim_date(spark: SparkSession, source_root: str) -> DataFrame:
    """The calendar dimension, 1921-01-01 to 2025-12-31."""
    return marts.dim_date(spark)


def dim_platform(spark: SparkSession, source_root: str) -> DataFrame:
    """The cross-platform chart dimension."""
    return marts.dim_platform(Models(spark, source_root).staged_chart)


def fact_streams(spark: SparkSession, source_root: str) -> DataFrame:
    """The stream fact."""
    return Models(spark, source_root).fact_streams


def total_plays_per_track(spark: SparkSession, source_root: str) -> DataFrame:
    """All-time fact plays per track of the dimension, zero-filled."""
    m = Models(spark, source_root)
    return features.total_plays_per_track(m.dim_track, m.fact_streams)


def feature_rows(spark: SparkSession, source_root: str) -> DataFrame:
    """The feature store rows, computed (not written); see `publish.feature_store`."""
    return Models(spark, source_root).feature_store


def feature_vectors(spark: SparkSession, source_root: str) -> DataFrame:
    """Model input vectors of complete feature rows."""
    return features.feature_vectors(Models(spark, source_root).feature_store)


def train_test_split(spark: SparkSession, source_root: str) -> DataFrame:
    """Repeatable 80/20 split of complete feature rows."""
    return features.train_test_split(Models(spark, source_root).feature_store)


# Play events -----------------------------------------------------------------

def parse_play_messages(spark: SparkSession, source_root: str) -> DataFrame:
    """Parsed play events, one per distinct message."""
    return Models(spark, source_root).parsed_events


def backfill_window_counts(spark: SparkSession, source_root: str) -> DataFrame:
    """Batch recount of window counts, late events included."""
    return Models(spark, source_root).windows


def daily_event_facts(spark: SparkSession, source_root: str) -> DataFrame:
    """Window counts per track and UTC day."""
    return Models(spark, source_root).daily


def rolling_30d_plays(spark: SparkSession, source_root: str) -> DataFrame:
    """Trailing 30-day plays per track and day."""
    return events.rolling_30d_plays(Models(spark, source_root).daily)


def late_event_drops(spark: SparkSession, source_root: str) -> DataFrame:
    """Events the 10-minute watermark would drop with 1-minute triggers."""
    return events.late_event_drops(events.parse_distinct_messages(Sources(spark, source_root).play_messages))


# Analytics -------------------------------------------------------------------

def platform_kpis(spark: SparkSession, source_root: str) -> DataFrame:
    """Headline row counts."""
    m = Models(spark, source_root)
    return analytics.platform_kpis(m.dim_track, m.windows, m.enriched)


def decade_profile(spark: SparkSession, source_root: str) -> DataFrame:
    """Tracks and mean popularity per decade."""
    return analytics.decade_profile(Models(spark, source_root).dim_track)


def tempo_histogram(spark: SparkSession, source_root: str) -> DataFrame:
    """Tempo histogram in 10-BPM bins."""
    return analytics.tempo_histogram(Models(spark, source_root).dim_track)


def tempo_quartiles(spark: SparkSession, source_root: str) -> DataFrame:
    """Exact tempo box summary."""
    return analytics.tempo_quartiles(Models(spark, source_root).dim_track)


def tempo_quartiles_approx(spark: SparkSession, source_root: str) -> DataFrame:
    """Sketch-based tempo box summary."""
    return analytics.tempo_quartiles_approx(Models(spark, source_root).dim_track)


def top_genres(spark: SparkSession, source_root: str) -> DataFrame:
    """Ten most frequent genre texts."""
    return analytics.top_genres(Models(spark, source_root).dim_track)


def recent_window_volume(spark: SparkSession, source_root: str) -> DataFrame:
    """Plays in the latest 50 windows."""
    return analytics.recent_window_volume(Models(spark, source_root).windows)


def trending_tracks(spark: SparkSession, source_root: str) -> DataFrame:
    """Eight most played tracks."""
    return analytics.trending_tracks(Models(spark, source_root).windows)


def trending_tracks_named(spark: SparkSession, source_root: str) -> DataFrame:
    """Eight most played tracks with names and credits."""
    m = Models(spark, source_root)
    return analytics.trending_tracks_named(m.windows, m.enriched)


def audio_sample(spark: SparkSession, source_root: str) -> DataFrame:
    """Repeatable sample of 3,000 tracks with positive popularity."""
    return analytics.audio_sample(Models(spark, source_root).dim_track)


def artist_play_totals(spark: SparkSession, source_root: str) -> DataFrame:
    """Plays, skips and likes per credited artist."""
    m = Models(spark, source_root)
    return analytics.artist_play_totals(m.windows, m.credits)


def genre_daily_plays(spark: SparkSession, source_root: str) -> DataFrame:
    """Daily plays per genre text."""
    m = Models(spark, source_root)
    return analytics.genre_daily_plays(m.daily, m.dim_track)


def track_skip_rate(spark: SparkSession, source_root: str) -> DataFrame:
    """Skip rate per track."""
    return analytics.track_skip_rate(Models(spark, source_root).windows)


def daily_listeners_approx(spark: SparkSession, source_root: str) -> DataFrame:
    """Approximate distinct listeners per track and day, over landed events."""
    from playmart.streaming.landing import merge_retries

    src = Sources(spark, source_root)
    landed = merge_retries(events.parse_events(src.play_messages), ("event_id", "track_id", "user_id", "event_ts"))
    return events.daily_listeners_approx(landed)


def device_daily_plays(spark: SparkSession, source_root: str) -> DataFrame:
    """Plays, skips and likes per device type and day, over landed events."""
    from playmart.streaming.landing import merge_retries

    parsed = events.parse_events(Sources(spark, source_root).play_messages)
    return analytics.device_daily_plays(merge_retries(parsed, ("event_id", "device_type", "event_type", "event_ts")))


def country_top_tracks(spark: SparkSession, source_root: str) -> DataFrame:
    """Five most played tracks per country, over landed events."""
    from playmart.streaming.landing import merge_retries

    parsed = events.parse_events(Sources(spark, source_root).play_messages)
    return analytics.country_top_tracks(merge_retries(parsed, ("event_id", "country", "track_id", "event_type")))


def artist_daily_listeners(spark: SparkSession, source_root: str) -> DataFrame:
    """Distinct listeners per credited artist and day, over landed events."""
    from playmart.streaming.landing import merge_retries

    m = Models(spark, source_root)
    landed = merge_retries(events.parse_events(m.src.play_messages), ("event_id", "track_id", "user_id", "event_ts"))
    return analytics.artist_daily_listeners(landed, m.credits)
