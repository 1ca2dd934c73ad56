"""Health of the landed play events: volume, staleness and freshness."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.config import FRESHNESS_ERROR_MINUTES, FRESHNESS_WARN_MINUTES, STALENESS_LIMIT_MINUTES

from playmart.functions import utc_date
from playmart.streaming.event_store import EventStore


def _as_of(as_of: _dt.datetime | None):
    return F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")


def stream_monitor(events: DataFrame, as_of: _dt.datetime | None = None, limit_minutes: int = STALENESS_LIMIT_MINUTES) -> DataFrame:
    """Total events, events in the last `limit_minutes` before `as_of` (later
    ones count too) and whether that recent count is zero. One aggregate."""
    since = _as_of(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(limit_minutes))
    return events.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.col("event_ts") >= since).alias("recent_events"),
    ).withColumn("is_stale", F.col("recent_events") == 0)


def source_freshness(
    events: DataFrame,
    as_of: _dt.datetime | None = None,
    warn_minutes: int = FRESHNESS_WARN_MINUTES,
    error_minutes: int = FRESHNESS_ERROR_MINUTES,
) -> DataFrame:
    """Latest event time, its age in whole minutes at `as_of`, and a status:
    'error' when empty or older than `error_minutes`, 'warn' past
    `warn_minutes`, else 'pass'."""
    now = _as_of(as_of)
    latest = events.agg(F.max("event_ts").alias("latest"))
    age = F.floor((F.unix_micros(now) - F.unix_micros(F.col("latest"))) / F.lit(60_000_000)).cast("bigint")
    return latest.select(
        "latest",
        age.alias("age_minutes"),
        F.when(F.col("latest").isNull() | (age >= error_minutes), "error")
        .when(age >= warn_minutes, "warn")
        .otherwise("pass")
        .alias("status"),
    )


def store_monitor(store: EventStore, as_of: _dt.datetime | None = None, limit_minutes: int = STALENESS_LIMIT_MINUTES) -> DataFrame:
    """stream_monitor() of a store: the total comes from its daily statistics, and only dates with recent events are read."""
    since = _as_of(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(limit_minutes))
    recent = store.events(from_date=utc_date(since)).agg(F.count_if(F.col("event_ts") >= since).alias("recent_events"))
    total = store.days().agg(F.coalesce(F.sum("events"), F.lit(0)).alias("total_events"))
    # One row each.
    return total.join(recent, F.lit(True)).select("total_events", "recent_events", (F.col("recent_events") == 0).alias("is_stale"))


def store_freshness(store: EventStore, as_of: _dt.datetime | None = None) -> DataFrame:
    """source_freshness() of a store, from its daily statistics alone."""
    return source_freshness(store.days().select(F.col("last_event").alias("event_ts")), as_of)
