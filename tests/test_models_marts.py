"""Hand-built cases for the staging and mart decisions."""

import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from playmart.operators.dedup import first_row_per_key
from playmart.plans import events, marts, staging
from playmart.sources.schemas import CATALOG_TRACKS, HISTORY_TRACKS


def catalog_row(**kw):
    base = {f.name: None for f in CATALOG_TRACKS.fields}
    base.update(kw)
    return tuple(base[f.name] for f in CATALOG_TRACKS.fields)


def history_row(**kw):
    base = {f.name: None for f in HISTORY_TRACKS.fields}
    base.update(kw)
    return tuple(base[f.name] for f in HISTORY_TRACKS.fields)


def test_first_row_per_key_orders_nulls_first_and_nan_last(spark):
    df = spark.createDataFrame(
        [("k", 1.0, "b"), ("k", float("nan"), "a"), ("k", None, "c"), ("j", float("nan"), "x"), ("j", 5.0, "y"),
         (None, 1.0, "n1"), (None, 0.5, "n2")],
        "id string, v double, s string",
    )
    got = {r.id: (r.v, r.s) for r in first_row_per_key(df, ["id"]).collect()}
    assert got["k"] == (None, "c")
    assert got["j"] == (5.0, "y")
    assert got[None] == (0.5, "n2")


def test_join_popularity_flags(spark):
    main = spark.createDataFrame([catalog_row(id="t1", name="one"), catalog_row(id="t2", name="two")], CATALOG_TRACKS)
    hist = spark.createDataFrame([history_row(id="t1", popularity=None), history_row(id="t3", popularity=50)], HISTORY_TRACKS)
    got = {r.track_id: (r.popularity, r.in_both_sources) for r in staging.enrich_tracks(main, hist).collect()}
    assert got == {"t1": (None, True), "t2": (None, False)}
    merged = {r.track_id: (r.in_main, r.in_history) for r in staging.merged_catalogues(main, hist).collect()}
    assert merged == {"t1": (True, True), "t2": (True, False), "t3": (False, True)}


def test_chart_match_keeps_one_entry_per_key(spark):
    enriched = spark.createDataFrame(
        [Row(track_id="t1", track_name="Song", artists="A, B", popularity=10)]
    )
    chart = spark.createDataFrame(
        [("SONG ", " a", 5, 1), ("song", "A", 9, 2), ("song", "A", None, 3), ("Other", "Z", 1, 4)],
        "track_name string, artist_name string, main_streams bigint, main_popularity int",
    ).withColumns({c: F.lit(None).cast("bigint") for c in ("youtube_views", "tiktok_views", "shazam_counts")}) \
     .withColumns({c: F.lit(None).cast("int") for c in ("apple_music_playlist_count", "deezer_playlist_count")})
    rows = marts.tracks_with_chart_match(marts.chart_matched(enriched, chart)).collect()
    assert len(rows) == 1
    assert rows[0].is_charting and rows[0].main_streams == 9 and rows[0].streams_2024_popularity == 2


def test_best_genre_null_popularity_wins(spark):
    genre = spark.createDataFrame(
        [("t1", 90, "pop"), ("t1", None, "jazz"), ("t2", 5, "b"), ("t2", 5, "a"), (None, 99, "x")],
        "track_id string, track_popularity int, artist_genres string",
    )
    got = {r.track_id: r.genre for r in marts.best_genre_per_track(genre).collect()}
    assert got == {"t1": "jazz", "t2": "a"}


def test_rolling_window_is_31_days(spark):
    daily = spark.createDataFrame(
        [("t", dt.date(2026, 1, 1), 1), ("t", dt.date(2026, 1, 31), 1), ("t", dt.date(2026, 2, 1), 1)],
        "track_id string, date_id date, play_count bigint",
    )
    got = sorted((r.date_id, r.rolling_30d_plays) for r in events.rolling_30d_plays(daily).collect())
    assert [v for _, v in got] == [1, 2, 2]


def test_dim_artist_case_variants_share_metadata(spark):
    enriched = spark.createDataFrame(
        [("t1", "Abba", 10), ("t2", "ABBA", None), ("t3", "Solo", None)],
        "track_id string, artists string, popularity int",
    )
    meta = spark.createDataFrame(
        [("id2", 100, "pop", "abba", 40), ("id1", 500, "disco", " ABBA", 60), ("id9", None, "x", "solo", 7)],
        "id string, followers bigint, genres string, name string, popularity int",
    )
    got = {r.artist_name: r for r in marts.dim_artist(enriched, meta).collect()}
    assert set(got) == {"Abba", "ABBA", "Solo"}
    assert got["Abba"].follower_count == got["ABBA"].follower_count == 500
    assert got["Abba"].avg_popularity == 10.0 and got["ABBA"].avg_popularity == 60.0
    assert got["Solo"].follower_count == 0 and got["Solo"].avg_popularity == 7.0


def test_dim_date_span(spark):
    df = marts.dim_date(spark)
    assert df.count() == 38351
    first = df.orderBy("date_id").first()
    assert first.date_id == dt.date(1921, 1, 1) and first.month_name == "January" and first.is_weekend is True


def test_window_counts_boundaries_and_other_types(spark):
    ev = spark.createDataFrame(
        [("t", "play", dt.datetime(2026, 1, 1, 0, 4, 59)), ("t", "play", dt.datetime(2026, 1, 1, 0, 5, 0)),
         ("u", "share", dt.datetime(2026, 1, 1, 0, 10, 0)), (None, "PLAY", dt.datetime(2026, 1, 1, 0, 10, 0))],
        "track_id string, event_type string, event_ts timestamp",
    )
    got = sorted(
        (str(r.window_start), r.track_id or "", r.play_count, r.skip_count, r.like_count)
        for r in events.window_counts(ev).collect()
    )
    assert got == [
        ("2026-01-01 00:00:00", "t", 1, 0, 0),
        ("2026-01-01 00:05:00", "t", 1, 0, 0),
        ("2026-01-01 00:10:00", "", 0, 0, 0),
        ("2026-01-01 00:10:00", "u", 0, 0, 0),
    ]


def test_listener_sketch_within_five_percent(spark):
    # Made-up listening events: a few hundred users per track and day.
    rows = [
        (f"t{t}", f"user_{u}", dt.datetime(2026, 1, 1 + d, 12, 0))
        for t in range(3) for d in range(2) for u in range(0, 300 + 150 * t, 1 + d)
    ]
    df = spark.createDataFrame(rows, "track_id string, user_id string, event_ts timestamp")
    exact = {(r.track_id, r.day): r.listeners for r in events.daily_listeners_approx(df).collect()}
    sketch = {(r.track_id, r.day): r.listeners for r in events.daily_listeners_approx(df, 0.01).collect()}
    assert exact.keys() == sketch.keys()
    for key, n in exact.items():
        assert sketch[key] >= 1 and abs(sketch[key] - n) <= 0.05 * n
