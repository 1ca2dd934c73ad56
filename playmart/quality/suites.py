"""The three quality suites of the batch, one per warehouse layer.

The minimum row counts are parameters: small test folders scale them down.
"""

from playmart.quality.rules import between, exists, not_null, of_type, row_count, unique


def raw_tracks_suite(min_rows: int = 100_000) -> list[dict]:
    """Raw main catalogue."""
    return [
        exists("id"), exists("name"), exists("danceability"), exists("energy"), exists("tempo"),
        not_null("id"), not_null("name"),
        between("danceability", 0, 1, mostly=0.95),
        between("energy", 0, 1, mostly=0.95),
        between("tempo", 40, 250, mostly=0.90),
        between("loudness", -60, 5, mostly=0.95),
        row_count(min_value=min_rows),
    ]


def staging_tracks_suite(min_rows: int = 100_000) -> list[dict]:
    """Enriched tracks."""
    return [
        not_null("track_id"),
        unique("track_id"),
        not_null("energy_dance_ratio", mostly=0.90),
        of_type("danceability", "DOUBLE_PRECISION"),
        of_type("energy", "DOUBLE_PRECISION"),
        of_type("loudness", "DOUBLE_PRECISION"),
        of_type("valence", "DOUBLE_PRECISION"),
        row_count(min_value=min_rows),
    ]


def marts_fact_suite(min_rows: int = 1_000) -> list[dict]:
    """Stream fact."""
    return [
        not_null("stream_id"),
        not_null("track_id"),
        between("play_count", 0, 10_000_000),
        row_count(min_value=min_rows),
    ]
