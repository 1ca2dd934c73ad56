"""Edge rows of the column helpers."""

import datetime as dt

from pyspark.sql import functions as F

from playmart.functions import (
    event_instant,
    parse_count,
    parse_rounded_int,
    release_day,
    release_year,
    safe_ratio,
    surrogate_key,
    threshold_label,
)
from playmart.plans.marts import artist_credits
from playmart.sources.loader import normalize_header


def col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_safe_ratio(spark):
    df = spark.createDataFrame(
        [(0.8, 0.4), (0.8, 0.0), (0.8, -1.0), (0.8, None), (0.8, float("nan")), (float("nan"), 0.5)],
        "e double, d double",
    )
    got = [r[0] for r in df.select(safe_ratio("e", "d")).collect()]
    assert got[:5] == [2.0, None, None, None, None]
    assert got[5] != got[5]  # NaN energy gives NaN


def test_release_year_and_day(spark):
    texts = ["1999", "1999-07", "1999-07-04", "1999-02-30", "junk", "0000", "2020-13-01", "unknown", None]
    years = col(spark, texts, "string", release_year)
    days = col(spark, texts, "string", release_day)
    assert years == [1999, 1999, 1999, 1999, None, None, 2020, None, None]
    assert days == [
        dt.date(1999, 1, 1), dt.date(1999, 7, 1), dt.date(1999, 7, 4), None, None, None, None, None, None,
    ]


def test_parse_count(spark):
    got = col(spark, ["3,000,000,000", "", "n/a", "47.5", "12", None], "string", parse_count)
    assert got == [3000000000, None, None, None, 12, None]


def test_parse_rounded_int_is_half_even(spark):
    got = col(spark, ["2.5", "3.5", "2.7", "1,000", "", "x"], "string", parse_rounded_int)
    assert got == [2, 4, 3, 1000, None, None]


def test_surrogate_key_matches_md5_text(spark):
    df = spark.createDataFrame([("t1", dt.date(1999, 1, 1)), (None, None)], "a string, d date")
    got = [r[0] for r in df.select(surrogate_key("a", "d")).collect()]
    assert got[0] == "6fb49960aa28f26c15d6ade3f640f324"
    import hashlib

    sentinel = "_dbt_utils_surrogate_key_null_"
    assert got[1] == hashlib.md5(f"{sentinel}-{sentinel}".encode()).hexdigest()


def test_threshold_label(spark):
    assert col(spark, [69, 70, None], "int", threshold_label) == [0, 1, 0]


def test_event_instant_spellings(spark):
    texts = [
        "2026-01-01T00:01:28.5+00:00", "2026-01-01T00:01:28.5Z", "2026-01-01 00:01:28.5",
        "2026-01-01T02:01:28.5+02:00", "junk", "", None,
    ]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "x string")
               .select(F.unix_micros(event_instant("x"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = int(dt.datetime(2026, 1, 1, 0, 1, 28, 500000, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert got == [want, want, want, want, None, None, None]


def test_artist_credits_split(spark):
    enriched = spark.createDataFrame(
        [("t1", "A, B"), ("t2", ""), ("t3", None), ("t4", "['X', 'Y']"), (None, "Solo"), ("t5", "A,,B ")],
        "track_id string, artists string",
    )
    got = sorted(
        (r.track_id or "", r.position, r.artist_name) for r in artist_credits(enriched).collect()
    )
    assert got == [
        ("", 1, "Solo"), ("t1", 1, "A"), ("t1", 2, "B"), ("t4", 1, "['X'"), ("t4", 2, "'Y']"),
        ("t5", 1, "A"), ("t5", 3, "B"),
    ]


def test_header_normalisation():
    assert normalize_header("Track Name") == "track_name"
    assert normalize_header("Artist ID") == "artist_id"
    assert normalize_header("LOUDNESS") == "loudness"
    assert normalize_header("danceability_%") == "danceability"
    assert normalize_header("energy (norm)") == "energy_norm"
    assert normalize_header("key#") == "key"
    assert normalize_header("track___name") == "track_name"
    assert normalize_header("artist---id") == "artist_id"
    assert normalize_header("_track_") == "track"
    assert normalize_header("__artist__") == "artist"


def test_only_plain_numbers_and_full_times_are_read(spark):
    from playmart.functions.parse import parse_double

    assert col(spark, ["12d", "1f", "NaN", "1e2", " 7 ", "-.5"], "string", parse_double) == [None, None, None, 100.0, 7.0, -0.5]
    assert col(spark, ["12d", "3.0f"], "string", parse_rounded_int) == [None, None]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert col(spark, ["12:30:00", "2026-01-01", "2026-01", "T12:30"], "string", event_instant) == [None] * 4
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_uri_has_one_workspace_from_every_folder(spark, tmp_path, monkeypatch):
    from playmart.workspace import workspace

    before = workspace(spark, "hdfs://nn/data")
    monkeypatch.chdir(tmp_path)
    assert workspace(spark, "hdfs://nn/data") == before
