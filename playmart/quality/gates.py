"""Quality gates and key tests as runnable jobs over a source folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from playmart.plans import marts
from playmart.plans.jobs import Models
from playmart.quality.rules import key_tests_for, validate
from playmart.quality.suites import marts_fact_suite, raw_tracks_suite, staging_tracks_suite


def quality_gate_raw(spark: SparkSession, source_root: str, min_rows: int = 100_000) -> DataFrame:
    """Rule results of the raw main catalogue; the batch stops if any fails."""
    return validate(Models(spark, source_root).src.catalog_tracks, raw_tracks_suite(min_rows))


def quality_gate_staging(spark: SparkSession, source_root: str, min_rows: int = 100_000) -> DataFrame:
    """Rule results of the enriched tracks."""
    return validate(Models(spark, source_root).enriched, staging_tracks_suite(min_rows))


def quality_gate_marts(spark: SparkSession, source_root: str, min_rows: int = 1_000) -> DataFrame:
    """Rule results of the stream fact."""
    return validate(Models(spark, source_root).fact_streams, marts_fact_suite(min_rows))


def key_tests(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL and repeated keys of the staged and mart tables."""
    plan = [
        ("dim_track", "track_id", ("not_null", "unique")),
        ("fact_streams", "stream_id", ("not_null", "unique")),
        ("dim_artist", "artist_id", ("not_null", "unique")),
        ("dim_platform", "platform_id", ("not_null", "unique")),
        ("dim_date", "date_id", ("not_null", "unique")),
        ("enrich_tracks", "track_id", ("not_null", "unique")),
        ("tracks_with_chart_match", "track_id", ("not_null",)),
    ]
    parts = [key_tests_for(tables[table].select(column), table, column, tests) for table, column, tests in plan]
    return reduce(DataFrame.unionByName, parts)


def model_key_tests(spark: SparkSession, source_root: str) -> DataFrame:
    """Key tests of the models built from one source folder."""
    m = Models(spark, source_root)
    return key_tests(
        {
            "dim_track": m.dim_track,
            "fact_streams": m.fact_streams,
            "dim_artist": marts.dim_artist(m.enriched, m.src.artist_meta),
            "dim_platform": marts.dim_platform(m.staged_chart),
            "dim_date": marts.dim_date(spark),
            "enrich_tracks": m.enriched,
            "tracks_with_chart_match": marts.tracks_with_chart_match(m.matched),
        }
    )
