"""The play-event streams: late data, update emissions, restart and replay."""

import datetime as dt
import json
import os
import tempfile
import time

from pyspark.sql import functions as F

from playmart.sources.messages import encode_events, message_stream
from playmart.sources.schemas import PLAY_EVENT, PLAY_MESSAGES
from playmart.streaming import compaction, landing, windowed
from playmart.streaming.late_rows import LateRowCounter, late_rows
from playmart.streaming.monitor import source_freshness, stream_monitor

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def message(offset, minute, track="t1", kind="play", event_id=None, partition=0):
    # Made-up play event for the test.
    ts = (T0 + dt.timedelta(minutes=minute)).isoformat()
    body = {"event_id": event_id or f"e{partition}-{offset}", "user_id": "user_1000", "track_id": track,
            "event_type": kind, "duration_played": 60, "device_type": "mobile", "country": "DE", "ts": ts}
    return (offset, partition, T0 + dt.timedelta(minutes=minute), track, json.dumps(body), "plays")


def add_batch(spark, folder, n, rows):
    """Write one message file; increasing modification times fix the order."""
    path = os.path.join(folder, f"part-{n:03d}")
    spark.createDataFrame(rows, PLAY_MESSAGES).coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        os.utime(os.path.join(path, name), (1_000_000 + n, 1_000_000 + n))
    return path


def run_counts(spark, source, sink, checkpoint):
    stream = spark.readStream.schema(PLAY_MESSAGES).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(source)
    query = windowed.start_window_counts(stream, sink, checkpoint, available_now=True)
    query.awaitTermination()
    return query


def test_late_event_dropped_and_updates_emitted(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    src, sink, ckpt = (os.path.join(base, p) for p in ("src", "sink", "ckpt"))
    os.makedirs(src)
    # Five micro-batches at event minutes 1; 2; 30; 31; 3 and 32.
    batches = [[message(0, 1)], [message(1, 2)], [message(2, 30)], [message(3, 31)], [message(4, 3), message(5, 32)]]
    for n, rows in enumerate(batches):
        add_batch(spark, src, n, rows)
    query = run_counts(spark, src, sink, ckpt)
    assert windowed.rows_dropped_by_watermark(query) >= 1
    changes = windowed.window_changes(spark, sink).orderBy("batch_id").collect()
    by_window = {}
    for r in changes:
        by_window.setdefault(r.window_start.minute, []).append(r.play_count)
    assert by_window == {0: [1, 2], 30: [1, 2, 3]}
    final = {r.window_start.minute: r.play_count for r in windowed.current_window_counts(spark, sink).collect()}
    assert final == {0: 2, 30: 3}


def test_restart_from_checkpoint_keeps_counts(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    one = [os.path.join(base, "a", p) for p in ("src", "sink", "ckpt")]
    two = [os.path.join(base, "b", p) for p in ("src", "sink", "ckpt")]
    rows = [[message(i, i % 7, track=f"t{i % 3}")] for i in range(6)]
    os.makedirs(one[0])
    os.makedirs(two[0])
    for n, r in enumerate(rows):
        add_batch(spark, one[0], n, r)
    run_counts(spark, *one)
    for n, r in enumerate(rows[:3]):
        add_batch(spark, two[0], n, r)
    run_counts(spark, *two)
    run_counts(spark, *two)  # a restart with nothing new changes nothing
    for n, r in enumerate(rows[3:], start=3):
        add_batch(spark, two[0], n, r)
    run_counts(spark, *two)
    a = sorted(windowed.current_window_counts(spark, one[1]).collect())
    b = sorted(windowed.current_window_counts(spark, two[1]).collect())
    assert a == b


def test_replayed_batch_overwrites_itself(spark):
    sink = os.path.join(tempfile.mkdtemp(prefix="sink-"), "t")
    write = windowed.replay_safe_writer(sink)
    batch = spark.createDataFrame(
        [(T0, T0 + dt.timedelta(minutes=5), "t1", 1, 0, 0)],
        "window_start timestamp, window_end timestamp, track_id string, play_count bigint, skip_count bigint, like_count bigint",
    )
    write(batch, 0)
    write(batch, 0)
    assert spark.read.parquet(sink).count() == 1


def test_landing_merges_retries_and_survives_replay(spark):
    base = tempfile.mkdtemp(prefix="land-")
    src, store, ckpt = (os.path.join(base, p) for p in ("src", "store", "ckpt"))
    os.makedirs(src)
    add_batch(spark, src, 0, [message(0, 1, event_id="e1"), message(1, 2, event_id="e2"), message(2, 2, event_id="e2")])
    # A retry of e1 at a later offset, a copy stored twice, and an unreadable message.
    broken = (9, 0, T0, "t1", '{"event_id": "e9", "ts": "junk"}', "plays")
    add_batch(spark, src, 1, [message(5, 1, event_id="e1"), message(6, 3, event_id="e3"), message(6, 3, event_id="e3"), broken])

    def run():
        stream = spark.readStream.schema(PLAY_MESSAGES).option("maxFilesPerTrigger", 1) \
            .option("recursiveFileLookup", "true").parquet(src)
        landing.start_landing(stream, store, ckpt, available_now=True).awaitTermination()

    run()
    run()
    got = landing.landed_events(spark, store)
    assert sorted(r.event_id for r in got.collect()) == ["e1", "e2", "e3"]
    # Each batch stores an event once; the retry of e1 in the second one gives way to the first message.
    stored = spark.read.parquet(store)
    assert sorted((r.event_id, r.kafka_offset) for r in stored.collect()) == [("e1", 0), ("e1", 5), ("e2", 1), ("e3", 6)]
    assert landing.smallest_positions(stored).filter("event_id = 'e1'").first().kafka_offset == 0
    monitor = stream_monitor(got, as_of=dt.datetime(2026, 1, 1, 0, 12)).first()
    assert (monitor.total_events, monitor.recent_events, monitor.is_stale) == (3, 2, False)
    fresh = source_freshness(got, as_of=dt.datetime(2026, 1, 1, 3, 3)).first()
    assert (fresh.age_minutes, fresh.status) == (180, "warn")


def test_monitor_on_empty_input(spark):
    empty = spark.createDataFrame([], PLAY_EVENT).withColumn("event_ts", F.lit(None).cast("timestamp"))
    r = stream_monitor(empty).first()
    assert (r.total_events, r.recent_events, r.is_stale) == (0, 0, True)
    assert source_freshness(empty).first().status == "error"


def test_encoded_messages_round_trip(spark):
    rows = [("e1", "u", "t1", "play", 12, "mobile", "DE", "2026-01-01T00:00:00Z"),
            ("e2", None, None, "skip", None, "tablet", None, "2026-01-01 00:01:00")]
    landed = spark.createDataFrame(rows, PLAY_EVENT)
    enc = encode_events(landed)
    assert enc.filter(F.col("event_id") == "e2").first().msg_key is None
    back = enc.select(F.from_json("value", PLAY_EVENT).alias("e")).select("e.*")
    assert sorted(back.collect()) == sorted(landed.collect())
    assert '"user_id"' not in enc.filter(F.col("event_id") == "e2").first().value


def test_message_stream_reads_a_single_file(spark, tmp_path):
    path = add_batch(spark, str(tmp_path), 0, [message(0, 1)])
    file = [os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")][0]
    q = message_stream(spark, file).writeStream.format("memory").queryName("single_file") \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.table("single_file").count() == 1


def test_late_drop_replay_matches_a_real_stream(spark):
    """Messages fed one arrival day per micro-batch: the replayed drop report
    names as many events as the stream's operators dropped."""
    from conftest import data_dir
    from playmart.plans.events import late_event_drops, parse_distinct_messages
    from playmart.sources.tables import read_table

    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "1000")
    raw = read_table(spark, data_dir("sf0.001"), "play_messages")
    days = sorted(r[0] for r in raw.select(F.to_date("kafka_ts").alias("d")).distinct().collect())
    base = tempfile.mkdtemp(prefix="late-")
    src, sink, ckpt = (os.path.join(base, p) for p in ("src", "sink", "ckpt"))
    os.makedirs(src)
    for n, day in enumerate(days):
        path = os.path.join(src, f"part-{n:03d}")
        raw.filter(F.to_date("kafka_ts") == F.lit(day)).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_000_000 + n, 1_000_000 + n))
    query = run_counts(spark, src, sink, ckpt)
    dropped = windowed.rows_dropped_by_watermark(query)
    replay = late_event_drops(parse_distinct_messages(raw), trigger="1 day").count()
    assert dropped > 0 and replay == dropped


def test_snapshots_keep_results_and_prune_old_batches(spark):
    base = tempfile.mkdtemp(prefix="snap-")
    src, sink, ckpt, snap = (os.path.join(base, p) for p in ("src", "sink", "ckpt", "snap"))
    land, lckpt, lsnap = (os.path.join(base, p) for p in ("land", "lckpt", "lsnap"))
    os.makedirs(src)
    rows = [[message(i, i % 9, track=f"t{i % 2}", event_id=f"e{i % 4}")] for i in range(8)]

    def run_all():
        run_counts(spark, src, sink, ckpt)
        stream = spark.readStream.schema(PLAY_MESSAGES).option("maxFilesPerTrigger", 1) \
            .option("recursiveFileLookup", "true").parquet(src)
        landing.start_landing(stream, land, lckpt, available_now=True).awaitTermination()

    for n, r in enumerate(rows[:4]):
        add_batch(spark, src, n, r)
    run_all()
    assert windowed.compact_window_counts(spark, sink, snap) is not None
    assert landing.compact_landed_events(spark, land, lsnap) is not None
    for n, r in enumerate(rows[4:], start=4):
        add_batch(spark, src, n, r)
    run_all()
    assert sorted(windowed.current_window_counts(spark, sink, snap).collect()) == \
        sorted(windowed.current_window_counts(spark, sink).collect())
    assert sorted(landing.landed_events(spark, land, lsnap).collect()) == \
        sorted(landing.landed_events(spark, land).collect())
    plan = windowed.current_window_counts(spark, sink, snap)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "batch_id" in plan


def test_batch_failing_after_its_write_is_replayed_without_double_counts(spark):
    """A micro-batch writes its rows, then the job dies before the commit;
    the restarted query replays that batch over its own partition."""
    base = tempfile.mkdtemp(prefix="fail-")
    src, sink, ckpt = (os.path.join(base, p) for p in ("src", "sink", "ckpt"))
    os.makedirs(src)
    for n in range(3):
        add_batch(spark, src, n, [message(n, 1 + n, track="t1")])
    write = windowed.replay_safe_writer(sink)
    failed = []

    def flaky(batch, batch_id):
        write(batch, batch_id)
        if batch_id == 1 and not failed:
            failed.append(batch_id)
            raise RuntimeError("simulated executor loss after the write")

    def run():
        stream = spark.readStream.schema(PLAY_MESSAGES).option("maxFilesPerTrigger", 1) \
            .option("recursiveFileLookup", "true").parquet(src)
        return (windowed.windowed_counts_stream(stream).writeStream.outputMode("update")
                .foreachBatch(flaky).option("checkpointLocation", ckpt).trigger(availableNow=True).start())

    q = run()
    try:
        q.awaitTermination()
    except Exception:
        pass
    assert failed == [1]
    run().awaitTermination()
    final = [(r.track_id, r.play_count) for r in windowed.current_window_counts(spark, sink).collect()]
    assert final == [("t1", 3)]
    assert spark.read.parquet(sink).filter(F.col("batch_id") == 1).count() == 1


def test_processing_time_trigger(spark):
    base = tempfile.mkdtemp(prefix="trigger-")
    src, sink, ckpt = (os.path.join(base, p) for p in ("src", "sink", "ckpt"))
    os.makedirs(src)
    add_batch(spark, src, 0, [message(0, 1), message(1, 2, kind="skip")])
    stream = spark.readStream.schema(PLAY_MESSAGES).option("recursiveFileLookup", "true").parquet(src)
    q = windowed.start_window_counts(stream, sink, ckpt, trigger_interval="1 second")
    try:
        q.processAllAvailable()
        add_batch(spark, src, 1, [message(2, 3)])
        q.processAllAvailable()
    finally:
        q.stop()
    row = windowed.current_window_counts(spark, sink).first()
    assert (row.play_count, row.skip_count) == (2, 1)


def test_landing_batch_failing_after_its_write_is_replayed(spark):
    base = tempfile.mkdtemp(prefix="landfail-")
    src, store, ckpt = (os.path.join(base, p) for p in ("src", "store", "ckpt"))
    os.makedirs(src)
    add_batch(spark, src, 0, [message(0, 1, event_id="a"), message(1, 2, event_id="b")])
    add_batch(spark, src, 1, [message(2, 3, event_id="c"), message(3, 1, event_id="a")])
    write = landing.landing_writer(store)
    failed = []

    def flaky(batch, batch_id):
        write(batch, batch_id)
        if batch_id == 1 and not failed:
            failed.append(batch_id)
            raise RuntimeError("simulated executor loss after the write")

    def run():
        from playmart.plans.events import parse_events

        stream = spark.readStream.schema(PLAY_MESSAGES).option("maxFilesPerTrigger", 1) \
            .option("recursiveFileLookup", "true").parquet(src)
        return (parse_events(stream).writeStream.foreachBatch(flaky).option("checkpointLocation", ckpt)
                .trigger(availableNow=True).start())

    q = run()
    try:
        q.awaitTermination()
    except Exception:
        pass
    assert failed == [1]
    run().awaitTermination()
    stored = spark.read.parquet(store)
    # The second batch was written twice and is there once.
    assert sorted((r.event_id, r.kafka_offset) for r in stored.collect()) == [("a", 0), ("a", 3), ("b", 1), ("c", 2)]
    assert sorted(r.event_id for r in landing.landed_events(spark, store).collect()) == ["a", "b", "c"]


def test_event_counts_while_its_window_is_open(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    src, sink, ckpt = (os.path.join(base, p) for p in ("src", "sink", "ckpt"))
    os.makedirs(src)
    # After minute 13 the watermark is at 3: minute 1 is older, but its window ends at 5.
    # After minute 40 that window is closed. Each stored copy counts once.
    batches = [[message(0, 13)], [message(1, 1), message(1, 1)], [message(2, 40)], [message(3, 41)], [message(4, 2)]]
    for n, rows in enumerate(batches):
        add_batch(spark, src, n, rows)
    run_counts(spark, src, sink, ckpt)
    final = {r.window_start.minute: r.play_count for r in windowed.current_window_counts(spark, sink).collect()}
    assert final == {10: 1, 0: 1, 40: 2}


def test_snapshot_without_index_entry_is_written_again(spark):
    base = tempfile.mkdtemp(prefix="snapshot-")
    rows = spark.createDataFrame([(1, 0), (2, 0)], "n int, batch_id bigint")
    rows.write.partitionBy("batch_id").parquet(f"{base}/log")
    rows.write.parquet(f"{base}/snapshots/upto=0")  # left by a run that ended too early
    assert compaction.compact(spark, f"{base}/log", f"{base}/snapshots", lambda df: df) == 0
    assert compaction.read_resolved(spark, f"{base}/log", f"{base}/snapshots", lambda df: df).count() == 2


def test_a_date_is_written_by_several_tasks(spark):
    base = tempfile.mkdtemp(prefix="landtasks-")
    src, store, ckpt = (os.path.join(base, p) for p in ("src", "store", "ckpt"))
    os.makedirs(src)
    add_batch(spark, src, 0, [message(i, i % 60) for i in range(200)])
    stream = spark.readStream.schema(PLAY_MESSAGES).option("recursiveFileLookup", "true").parquet(src)
    # So few rows would be merged into one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        landing.start_landing(stream, store, ckpt, available_now=True).awaitTermination()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = [f for _, _, names in os.walk(store) for f in names if f.endswith(".parquet")]
    assert 1 < len(files) <= 4 and landing.landed_events(spark, store).count() == 200


def test_late_rows_are_counted_over_restarts(spark, tmp_path):
    """More batches than the query remembers, in two runs; every odd message is late."""
    src, counts = str(tmp_path / "src"), str(tmp_path / "late")
    os.makedirs(src)
    listener = LateRowCounter(spark, "window_counts", counts)
    spark.streams.addListener(listener)
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        for run in range(2):
            for n in range(run * 8, run * 8 + 8):
                add_batch(spark, src, n, [message(n, 100 + n if n % 2 == 0 else 1)])
            run_counts(spark, src, str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
        wait_until = time.time() + 30
        while late_rows(spark, counts).count() < 7 and time.time() < wait_until:
            time.sleep(1)
    finally:
        spark.streams.removeListener(listener)
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "1000")
    assert late_rows(spark, counts).agg(F.count("*"), F.sum("dropped")).first()[:] == (7, 7)
