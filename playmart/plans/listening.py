"""Listener and delivery reports over play events: charts, sessions, retention,
latency, and the messages that could not be read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import event_instant, utc_date
from playmart.plans.events import MESSAGE_KEY, message_objects, parse_distinct_messages


def monday(date: Column) -> Column:
    """The Monday of a date's week."""
    return F.next_day(F.date_sub(date, 7), "Mon")


def weekly_track_chart(daily: DataFrame, size: int = 100) -> DataFrame:
    """The `size` most played tracks of each week with their chart history.

    Ties go to the smaller track id. `previous_rank` is the rank a week
    earlier, `peak_rank` the best rank so far, `weeks_on_chart` the charts so
    far that hold the track. Only chart rows, `size` a week, reach the windows
    per track.
    """
    weekly = (
        daily.groupBy(monday(F.col("date_id")).alias("week_start"), "track_id")
        .agg(F.sum("play_count").alias("plays")).filter("plays > 0")
    )
    by_plays = Window.partitionBy("week_start").orderBy(F.desc("plays"), "track_id")
    chart = weekly.withColumn("rank", F.row_number().over(by_plays)).filter(F.col("rank") <= size)
    history = Window.partitionBy("track_id").orderBy("week_start")
    a_week_ago = F.lag("week_start").over(history) == F.date_sub("week_start", 7)
    return chart.select(
        "week_start", "rank", "track_id", "plays",
        F.when(a_week_ago, F.lag("rank").over(history)).alias("previous_rank"),
        F.min("rank").over(history.rowsBetween(Window.unboundedPreceding, 0)).alias("peak_rank"),
        F.row_number().over(history).alias("weeks_on_chart"),
    )


def listener_retention(events: DataFrame) -> DataFrame:
    """Listeners of each starting week who are active 0, 1, 2, ... weeks later.

    Events shrink to one row per listener and week first, so the window per
    listener holds at most one row a week however active they are.
    """
    active = (
        events.filter(F.col("user_id").isNotNull())
        .select("user_id", monday(utc_date("event_ts")).alias("week")).distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    after = (F.datediff("week", "cohort_week") / 7).cast("int")
    counts = active.groupBy("cohort_week", after.alias("weeks_after")).agg(F.count(F.lit(1)).alias("listeners"))
    started = F.max(F.when(F.col("weeks_after") == 0, F.col("listeners"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", started).withColumn("retention", F.col("listeners") / F.col("cohort_size"))


def listening_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per listener: runs of events at most `gap_minutes` apart.

    Time is cut into slots as long as the gap. Events of one slot are less
    than the gap apart, so they share a session, and only slots have to be
    put in order: their number per listener depends on the time span, not on
    the number of events.
    """
    gap = gap_minutes * 60_000_000
    at = F.unix_micros("event_ts")
    slots = (
        events.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", F.floor(at / F.lit(gap)).alias("slot"), "track_id")
        .agg(
            F.min("event_ts").alias("first"), F.max("event_ts").alias("last"), F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("event_type") == "play").alias("plays"), F.count_if(F.col("event_type") == "skip").alias("skips"),
            F.sum(F.coalesce("duration_played", F.lit(0))).alias("duration_played"),
        )
    )
    in_order = Window.partitionBy("user_id").orderBy("slot")
    silence = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = (
        slots.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("opens", F.when(silence.isNull() | (silence > gap), F.col("first")))
        .select("user_id", "slot", F.last("opens", ignorenulls=True).over(in_order).alias("session_start"))
    )
    sums = [F.sum(c).alias(c) for c in ("events", "plays", "skips", "duration_played")]
    per_track = slots.join(starts, ["user_id", "slot"]).groupBy("user_id", "session_start", "track_id").agg(F.max("last").alias("last"), *sums)
    return per_track.groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"), *sums, F.count("track_id").alias("tracks")
    ).select("user_id", "session_start", "session_end", "events", "plays", "skips", "tracks", "duration_played")


def ingestion_latency(messages: DataFrame, late_minutes: int = 10) -> DataFrame:
    """Delay from event to arrival per UTC arrival day, with exact percentiles.

    Delays are counted by whole second first. Those counts tell in which
    seconds the wanted ranks lie, and only delays of these seconds are looked
    at one by one, so no task sorts a whole day.
    """
    micros = F.unix_micros("kafka_ts") - F.unix_micros("event_ts")
    delays = parse_distinct_messages(messages).select(utc_date("kafka_ts").alias("day"), micros.alias("delay"))
    delays = delays.withColumn("second", F.floor(F.col("delay") / 1_000_000))

    day = Window.partitionBy("day")
    seconds = (
        delays.groupBy("day", "second")
        .agg(F.count(F.lit(1)).alias("n"), F.max("delay").alias("longest"), F.count_if(F.col("delay") > late_minutes * 60_000_000).alias("late"))
        .withColumn("before", F.sum("n").over(day.orderBy("second")) - F.col("n"))
        .withColumn("messages", F.sum("n").over(day))
    )
    places = {"median_ms": F.lit(0.5) * (F.col("messages") - 1), "p95_ms": F.lit(0.95) * (F.col("messages") - 1)}
    ranks = [end(place) for place in places.values() for end in (F.floor, F.ceil)]

    def holds(rank: Column) -> Column:
        return (rank >= F.col("before")) & (rank < F.col("before") + F.col("n"))

    wanted = seconds.filter(holds(ranks[0]) | holds(ranks[1]) | holds(ranks[2]) | holds(ranks[3]))
    one_second = Window.partitionBy("day", "second").orderBy("delay")
    single = (
        delays.join(wanted.select("day", "second", "before", "messages"), ["day", "second"])
        .groupBy("day", "second", "before", "messages", "delay").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("before", F.col("before") + F.sum("n").over(one_second) - F.col("n"))
    )

    def value(place: Column) -> Column:
        low, high = (F.max(F.when(holds(end(place)), F.col("delay"))) for end in (F.floor, F.ceil))
        return (low + (high - low) * F.max(place - F.floor(place))) / 1000

    percentiles = single.groupBy("day").agg(*[value(place).alias(name) for name, place in places.items()])
    totals = seconds.groupBy("day").agg(
        F.sum("n").alias("messages"), (F.max("longest") / 1000).alias("max_ms"), F.sum("late").alias("late_messages"))
    return totals.join(percentiles, "day").select("day", "messages", "median_ms", "p95_ms", "max_ms", "late_messages")


def rejected_play_messages(messages: DataFrame) -> DataFrame:
    """Messages that parsing drops, once each, with the first reason that applies:
    'malformed' (no complete JSON object), 'missing_ts' or 'unreadable_ts'."""
    ts = F.col("event.ts")
    reason = (
        F.when(F.col("event").isNull(), "malformed")
        .when(ts.isNull() | (ts == ""), "missing_ts")
        .otherwise("unreadable_ts")
    )
    rejected = message_objects(messages).filter(event_instant(ts).isNull())
    return rejected.select(*MESSAGE_KEY, "value", reason.alias("reason")).dropDuplicates(list(MESSAGE_KEY))
