"""Play events in batch: parsing, window counts and their daily roll-ups.

The same functions serve the stream (`playmart.streaming`) and the batch
recount, so the two cannot drift apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from playmart.config import LIKE, PLAY, SKIP, WINDOW_DURATION
from playmart.functions import event_instant, utc_date
from playmart.sources.schemas import EVENT_FIELDS, PLAY_EVENT

MESSAGE_KEY = ("topic", "kafka_partition", "kafka_offset")

PARSED_EVENT_COLUMNS = ("kafka_partition", "kafka_offset", *EVENT_FIELDS, "event_ts")

WINDOW_COUNT_COLUMNS = (
    "window_start", "window_end", "track_id", "play_count", "skip_count", "like_count",
)


def message_objects(messages: DataFrame) -> DataFrame:
    """The messages with `event`: the typed fields of `value`, NULL unless it is exactly one JSON object.

    Spark's JSON reader stops after the first value and ignores what follows,
    so the text is read inside an object that must be complete to its end.
    """
    wrapped = F.concat(F.lit('{"held":['), "value", F.lit('],"end":1}'))
    schema = StructType([StructField("held", ArrayType(PLAY_EVENT)), StructField("end", IntegerType())])
    # As a generator the text is parsed once, however often its fields are used.
    read = messages.select("*", F.inline(F.array(F.from_json(wrapped, schema, {"allowSingleQuotes": "false"}))))
    return read.withColumn("event", F.when((F.col("end") == 1) & (F.size("held") == 1), F.col("held")[0])).drop("held", "end")


def parse_events(messages: DataFrame) -> DataFrame:
    """Typed event rows from raw messages; works on batch and streaming input.

    The JSON body is read with the declared event schema: fields by name,
    extra fields ignored, a wrong-typed field NULL. Messages that aren't one
    complete JSON object, or whose `ts` is not a readable instant (missing, ''
    or junk), are dropped.
    """
    parsed = message_objects(messages).select(*[c for c in messages.columns if c != "value"], "event.*")
    return parsed.withColumn("event_ts", event_instant("ts")).filter(F.col("event_ts").isNotNull())


def parse_play_messages(messages: DataFrame) -> DataFrame:
    """One parsed event per distinct message (topic, partition, offset).

    Rows stored twice under one offset are exact copies. Messages are parsed
    and unreadable ones dropped before the copies are collapsed, so the
    shuffle carries only readable, typed rows. Producer retries (same
    event_id at a new offset) stay separate rows.
    """
    return parse_distinct_messages(messages).select(*PARSED_EVENT_COLUMNS)


def parse_distinct_messages(messages: DataFrame) -> DataFrame:
    """`parse_events` over distinct messages, keeping the message columns."""
    return parse_events(messages).dropDuplicates(list(MESSAGE_KEY))


def window_counts(events: DataFrame, duration: str = WINDOW_DURATION) -> DataFrame:
    """Play, skip and like counts per track and event-time window.

    Event types match exactly (case and blanks matter); other types still
    make a row of zeros, and a NULL track is its own group. The grouping has
    a partial aggregate, so one very hot track costs one row per task and
    window before the shuffle.
    """
    return counts_by_window(events.withColumn("w", F.window("event_ts", duration)))


def counts_by_window(events: DataFrame) -> DataFrame:
    """The counts of `window_counts` for events that already carry their window `w`."""
    et = F.col("event_type")
    agg = events.groupBy("w", "track_id").agg(
        F.count_if(et == PLAY).alias("play_count"),
        F.count_if(et == SKIP).alias("skip_count"),
        F.count_if(et == LIKE).alias("like_count"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "track_id", "play_count", "skip_count", "like_count",
    )


def backfill_window_counts(messages: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Window counts over all messages at once, late events included.

    Messages are parsed and narrowed to the columns the count needs before
    any shuffle. Copies of a message (same topic, partition and offset) are
    collapsed by a grouping on the message key, which is unique apart from
    copies, so that shuffle is uniform whatever the traffic of one track or
    window; a partial aggregate already drops copies within each task. The
    count per (window start, track) then runs with a partial aggregate, so
    a hot track-window sends one row per task.
    """
    start = F.timestamp_seconds(
        F.floor(F.unix_seconds(F.col("event_ts")) / window_seconds) * window_seconds
    ).alias("window_start")
    et = F.col("event_type")
    flags = [F.when(et == kind, 1).otherwise(0).cast("tinyint").alias(kind) for kind in (PLAY, SKIP, LIKE)]
    rows = parse_events(messages).select(start, "track_id", *MESSAGE_KEY, *flags)
    # Fixed-width flags keep both aggregates hash-based; copies agree on them.
    distinct = rows.groupBy(*MESSAGE_KEY, "window_start", "track_id").agg(
        *[F.max(kind).alias(kind) for kind in (PLAY, SKIP, LIKE)]
    )
    return distinct.groupBy("window_start", "track_id").agg(
        F.sum(PLAY).cast("bigint").alias("play_count"),
        F.sum(SKIP).cast("bigint").alias("skip_count"),
        F.sum(LIKE).cast("bigint").alias("like_count"),
    ).select(
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {window_seconds} SECONDS")).alias("window_end"),
        "track_id", "play_count", "skip_count", "like_count",
    )


def daily_event_facts(windows: DataFrame) -> DataFrame:
    """Window counts summed per track and UTC day of the window start."""
    return (
        windows.filter(F.col("track_id").isNotNull())
        .withColumn("date_id", utc_date("window_start"))
        .groupBy("track_id", "date_id")
        .agg(
            F.sum("play_count").alias("play_count"),
            F.sum("skip_count").alias("skip_count"),
            F.sum("like_count").alias("like_count"),
        )
    )


def rolling_30d_plays(daily: DataFrame, days: int = 30) -> DataFrame:
    """Trailing play sum per track and day over [day - days, day], both ends in.

    The window is partitioned by track and ranges over day numbers, so each
    track's frame holds at most one row per calendar day however many events
    the track has.
    """
    frame = (
        Window.partitionBy("track_id")
        .orderBy(F.unix_date("date_id"))
        .rangeBetween(-days, 0)
    )
    return daily.select(
        "track_id", "date_id", F.sum("play_count").over(frame).cast("bigint").alias("rolling_30d_plays")
    )


def daily_listeners_approx(events: DataFrame, relative_error: float | None = None) -> DataFrame:
    """Distinct listeners per track and UTC day, within a stated relative error.

    By default the count is exact (error 0): listeners are first reduced to
    distinct (track, day, user) rows by a partial aggregate, then counted.
    That costs one small row per distinct listener, where a dense sketch
    costs a fixed, large buffer for every (track, day) group in every task,
    which dominates when groups are many and small. Pass `relative_error`
    to use Spark's HyperLogLog++ sketch instead (for example 0.01, under
    which an estimate more than 5% off is a five-sigma event).
    """
    rows = (
        events.filter(F.col("track_id").isNotNull() & F.col("user_id").isNotNull())
        .withColumn("day", utc_date("event_ts"))
    )
    if relative_error is None:
        return (
            rows.select("track_id", "day", "user_id").distinct()
            .groupBy("track_id", "day")
            .agg(F.count(F.lit(1)).alias("listeners"))
        )
    return rows.groupBy("track_id", "day").agg(
        F.approx_count_distinct("user_id", relative_error).cast("bigint").alias("listeners")
    )


def late_event_drops(
    events: DataFrame,
    arrival_col: str = "kafka_ts",
    trigger: str = "1 minute",
    delay_minutes: int = 10,
    duration: str = WINDOW_DURATION,
) -> DataFrame:
    """Events the windowed stream drops as late, replayed from arrival times.

    Each event belongs to the trigger (micro-batch) of its arrival time. A
    batch's watermark is the latest event time of all earlier batches minus
    `delay_minutes`, and Spark filters late input with the watermark of the
    batch before it: the previous data batch when the previous trigger had
    data, else the no-data batch that advanced the watermark to cover every
    earlier batch. An event is dropped when its window ends at or before
    that watermark. The running maxima are taken over one row per trigger
    (bounded by the stream's time span, not by its volume).
    """
    w = F.window("event_ts", duration)
    with_batch = events.withColumn("trigger_start", F.window(arrival_col, trigger).start)
    per_trigger = with_batch.groupBy("trigger_start").agg(F.max("event_ts").alias("_max_ts"))
    # One row per trigger with data, ordered in time: the span bounds its size.
    order = Window.orderBy("trigger_start")
    step = F.expr(f"INTERVAL {trigger}")
    delay = F.expr(f"INTERVAL {delay_minutes} MINUTES")
    running = per_trigger.select(
        "trigger_start",
        F.lag("trigger_start").over(order).alias("_prev_trigger"),
        F.max("_max_ts").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("_upto_prev"),
        F.max("_max_ts").over(order.rowsBetween(Window.unboundedPreceding, -2)).alias("_upto_prev2"),
    ).select(
        "trigger_start",
        (
            F.when(F.col("_prev_trigger") == F.col("trigger_start") - step, F.col("_upto_prev2"))
            .otherwise(F.col("_upto_prev"))
            - delay
        ).alias("watermark"),
    )
    flagged = with_batch.join(running, on="trigger_start", how="inner").withColumn(
        "window_end", w.end
    )
    return flagged.filter(F.col("window_end") <= F.col("watermark")).select(
        "kafka_partition", "kafka_offset", "event_id", "track_id", "event_type",
        "event_ts", F.col(arrival_col).alias("arrival_ts"), "trigger_start", "watermark", "window_end",
    )
