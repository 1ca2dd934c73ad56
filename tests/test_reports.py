"""Report jobs equal their reference SQL; small made-up rows cover the edges."""

import datetime as dt

import pytest

from conftest import data_dir, multiset
from playmart.plans import events, features, listening, report_jobs, report_sql
from playmart.sources.schemas import PLAY_MESSAGES
from test_reference_sql import duck

REPORTS = [
    "weekly_track_chart", "listener_retention", "listening_sessions", "ingestion_latency", "rejected_play_messages",
    "event_feature_store", "song_versions", "artist_collaborations", "catalogue_disagreements",
]
T0 = dt.datetime(2026, 1, 5)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    got = getattr(report_jobs, name)(spark, folder)
    want = duck(folder).execute(getattr(report_sql, name.upper()))
    assert got.columns == [d[0] for d in want.description]
    # Percentiles interpolate in floating point: six digits are compared.
    rounded = [[tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in rows]
               for rows in (got.collect(), want.fetchall())]
    assert multiset(rounded[0]) == multiset(rounded[1])


def test_session_ends_only_after_more_than_the_gap(spark):
    # Made-up events: 30 minutes of silence keep the session, a microsecond more ends it.
    times = [T0, T0 + dt.timedelta(minutes=30), T0 + dt.timedelta(minutes=60, microseconds=1)]
    events = spark.createDataFrame(
        [("u", t, track, "play", None) for t, track in zip(times, ("a", "a", None))],
        "user_id string, event_ts timestamp, track_id string, event_type string, duration_played int")
    got = listening.listening_sessions(events).orderBy("session_start").collect()
    assert [(r.events, r.tracks, r.duration_played) for r in got] == [(2, 1, 0), (1, 0, 0)]


def test_rejection_reasons(spark):
    # Made-up message texts.
    texts = {None: "malformed", "": "malformed", "[1]": "malformed", "7": "malformed", '{"ts": "2026-01-01T00:0': "malformed",
             "{}": "missing_ts", '{"ts": null}': "missing_ts", '{"ts": ""}': "missing_ts", '{"ts": "junk"}': "unreadable_ts",
             '{"ts": "2026-01-01T00:00:00Z", "duration_played": "x"}': None}
    rows = [(i, 0, T0, None, text, "plays") for i, text in enumerate(texts)]
    got = listening.rejected_play_messages(spark.createDataFrame(rows + rows, PLAY_MESSAGES)).collect()
    assert {r.value: r.reason for r in got} == {k: v for k, v in texts.items() if v} and len(got) == 9


def test_event_features_ignore_days_outside_the_month(spark):
    day = dt.date(2026, 2, 1)
    rows = [("a", day - dt.timedelta(days=31), 1), ("a", day - dt.timedelta(days=30), 2), ("a", day, 4), ("a", day + dt.timedelta(days=1), 8)]
    daily = spark.createDataFrame(rows, "track_id string, date_id date, play_count bigint")
    audio = ", ".join(f"{c} double" for c in features.AUDIO_FEATURES)
    tracks = spark.createDataFrame(
        [("a", None, *[0.5] * 9, 1, 70), (None, None, *[0.5] * 9, 1, 0)], f"track_id string, genre string, {audio}, duration_ms int, popularity int")
    got = {r.track_id: (r.rolling_30d_plays, r.popularity_label) for r in features.event_feature_store(tracks, daily, day).collect()}
    assert got == {"a": (6, 1), None: (0, 0)}


def test_a_message_is_exactly_one_json_object(spark):
    """Made-up texts: every message is either parsed or set aside with its reason."""
    good = '{"event_id":"a","ts":"2026-01-01T00:00:00Z","duration_played":"5","more":[1]}'
    texts = {good: None, f"  {good}\n": None, good + " junk": "malformed", good + good: "malformed", f"{good},{good}": "malformed",
             good + "]": "malformed", good.replace('"', "'"): "malformed", f"[{good}]": "malformed", good[:-1]: "malformed", "": "malformed",
             "null": "malformed", "5": "malformed", None: "malformed", "{}": "missing_ts", '{"ts":""}': "missing_ts", '{"ts":"junk"}': "unreadable_ts",
             '{"ts":""} x': "malformed"}
    rows = [(i, 0, T0, None, text, "plays") for i, text in enumerate(texts)]
    messages = spark.createDataFrame(rows, PLAY_MESSAGES)
    parsed = {r["kafka_offset"]: r for r in events.parse_play_messages(messages).collect()}
    aside = {r["kafka_offset"]: (r["value"], r["reason"]) for r in listening.rejected_play_messages(messages).collect()}
    assert set(parsed) == {0, 1} and parsed[0]["event_id"] == "a" and parsed[0]["duration_played"] is None
    assert aside == {i: (text, reason) for i, (text, reason) in enumerate(texts.items()) if reason}
