"""The event store: merges, restarts, runs that died halfway, file sizes and statistics. All messages are made up."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, multiset
from playmart.plans.events import parse_events
from playmart.sources.messages import message_stream
from playmart.sources.schemas import PLAY_MESSAGES
from playmart.streaming import event_store, jobs, monitor
from playmart.streaming.event_store import EventStore, merge_backlog, start_merging
from playmart.streaming.landing import smallest_positions

START = dt.datetime(2026, 1, 1, 12)


def message(offset, day, event_id, user="u1"):
    body = {"event_id": event_id, "user_id": user, "track_id": "t", "event_type": "play", "duration_played": 40,
            "ts": (START + dt.timedelta(days=day, minutes=offset % 600)).isoformat() + "Z"}
    return offset, 0, START, "t", json.dumps(body), "plays"


def add_file(spark, folder, name, rows):
    df = spark.createDataFrame(rows, PLAY_MESSAGES).coalesce(1)
    df.write.parquet(f"{folder}/{name}.tmp")
    [part] = [f for f in os.listdir(f"{folder}/{name}.tmp") if f.endswith(".parquet")]
    os.makedirs(f"{folder}/in", exist_ok=True)
    os.rename(f"{folder}/{name}.tmp/{part}", f"{folder}/in/{name}.parquet")


def catch_up(spark, folder, store=None):
    store = store or EventStore(spark, f"{folder}/store")
    start_merging(message_stream(spark, f"{folder}/in", max_files_per_trigger=1), store, f"{folder}/checkpoint").awaitTermination()
    return store


def data_files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(f"{folder}/store/events") for f in names if f.endswith(".parquet")}


def test_retries_of_other_batches_and_dates(spark, tmp_path):
    add_file(spark, tmp_path, "a", [message(5, 0, "x"), message(6, 1, "y", None), message(7, 2, "z")])
    store = catch_up(spark, tmp_path)
    before = data_files(tmp_path)
    # x was first sent for another date, which now holds it alone; z is sent again later and stays.
    add_file(spark, tmp_path, "b", [message(1, 3, "x", "u2"), message(9, 2, "z")])
    catch_up(spark, tmp_path)
    assert {(r["event_id"], r["event_ts"].day) for r in store.events().collect()} == {("x", 4), ("y", 2), ("z", 3)}
    assert [tuple(r)[:3] for r in store.days().orderBy("event_date").collect()] == [
        (dt.date(2026, 1, 2), 1, 0), (dt.date(2026, 1, 3), 1, 1), (dt.date(2026, 1, 4), 1, 1)]
    kept = {f for f in before if "event_date=2026-01-02" in f}
    assert kept < data_files(tmp_path) and not (before - kept) & data_files(tmp_path)
    after = data_files(tmp_path)
    catch_up(spark, tmp_path)
    assert data_files(tmp_path) == after  # nothing new, nothing rewritten
    assert [r["files"] for r in store.files().collect()] == [1, 1, 1]


@pytest.mark.parametrize("after", ["staged", "events", "days"])
def test_a_run_that_dies_halfway_is_completed(spark, tmp_path, after, monkeypatch):
    add_file(spark, tmp_path, "a", [message(i, i % 3, f"e{i}") for i in range(30)])
    catch_up(spark, tmp_path)
    add_file(spark, tmp_path, "b", [message(i, i % 2, f"e{i}") for i in range(30, 50)])
    store = EventStore(spark, f"{tmp_path}/store")
    overwrite = store._overwrite

    def dying(df, name):
        if after != "staged":
            overwrite(df, name)
        if after in ("staged", name):
            raise RuntimeError("made-up loss of the run")

    monkeypatch.setattr(store, "_overwrite", dying)
    with pytest.raises(Exception, match="made-up loss"):
        catch_up(spark, tmp_path, store)
    # Readers see the whole batch as soon as it is staged.
    reader = EventStore(spark, f"{tmp_path}/store")
    assert reader.events().count() == 50
    catch_up(spark, tmp_path)
    assert reader.events().count() == 50 and reader.days().agg(F.sum("events")).first()[0] == 50
    assert reader._read("events").where("event_id is not null").count() == 50


def test_a_backlog_of_many_batches_rewrites_each_date_once(spark, tmp_path):
    for i, name in enumerate("abc"):
        add_file(spark, tmp_path, name, [message(10 * i + k, k % 2, f"e{8 * i + k}") for k in range(10)])
    store = EventStore(spark, f"{tmp_path}/store")
    for _ in range(2):  # the second run finds nothing new and writes nothing
        merge_backlog(message_stream(spark, f"{tmp_path}/in", max_files_per_trigger=1), store, f"{tmp_path}/checkpoint")
        assert spark.read.json(f"{tmp_path}/store/journal").count() == 2
        assert {(r["event_id"], r["event_ts"].day) for r in store.events().collect()} == {(f"e{i}", 1 + i % 2) for i in range(26)}
        assert spark.read.parquet(f"{tmp_path}/store/waiting").count() == 0
    # Batches that a lost run left behind are merged by the next one.
    store.set_aside(parse_events(spark.createDataFrame([message(99, 1, "late")], PLAY_MESSAGES)), 7)
    EventStore(spark, f"{tmp_path}/store").merge_waiting()
    assert store.events().count() == 27


def test_a_first_load_compares_its_messages_once(spark, tmp_path, monkeypatch):
    compared = []
    monkeypatch.setattr(event_store, "smallest_positions", lambda rows: compared.append(1) or smallest_positions(rows))
    store = EventStore(spark, f"{tmp_path}/store")
    store.merge(parse_events(spark.createDataFrame([], PLAY_MESSAGES)))
    assert store.events().count() == 0 and store.days().count() == 0
    compared.clear()
    store.merge(parse_events(spark.createDataFrame([message(3, 0, "x"), message(1, 1, "x"), message(2, 2, "y")], PLAY_MESSAGES)))
    assert len(compared) == 1
    assert {(r["event_id"], r["event_ts"].day) for r in store.events().collect()} == {("x", 2), ("y", 3)}
    assert [r["events"] for r in store.days().collect()] == [1, 1]


def test_large_dates_get_several_files(spark, tmp_path):
    rows = [message(i, i // 30_000, f"{i * 7919 % 10**9:032d}{i}") for i in range(31_000)]
    add_file(spark, tmp_path, "a", rows)
    store = EventStore(spark, f"{tmp_path}/store")
    store.target_bytes = 100_000
    catch_up(spark, tmp_path, store)
    sizes = {r["event_date"].day: (r["events"], r["files"]) for r in store.files().collect()}
    date = sum(os.path.getsize(f) for f in data_files(tmp_path) if "2026-01-01" in f)
    assert sizes[2] == (1000, 1) and 1 < sizes[1][1] <= 2 * date / 100_000 + 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_store_equals_the_landed_table(spark, scale):
    landed = jobs.land_play_events(spark, data_dir(scale))
    store = jobs._merged_events(spark, data_dir(scale))
    assert multiset(store.events().collect()) == multiset(landed.collect())
    days = landed.groupBy(F.to_date("event_ts")).agg(F.count("*"), F.count_distinct("user_id"), F.min("event_ts"), F.max("event_ts"))
    assert multiset(store.days().collect()) == multiset(days.collect())
    now = landed.agg(F.max("event_ts")).first()[0] + dt.timedelta(minutes=3)
    assert monitor.store_monitor(store, now).collect() == monitor.stream_monitor(landed, now).collect()
    assert monitor.store_freshness(store, now).collect() == monitor.source_freshness(landed, now).collect()
