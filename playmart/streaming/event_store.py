"""The landed event table: few files per day, merged and kept up batch by batch.

    events/   the table, partitioned by event_date, one row per event_id
    days/     statistics of every date, one row each
    staged/   the new content of the dates that changed last
    journal/  which dates are to be read from `staged`, one line per step
    waiting/  batches of a backlog, set aside until all of it is merged at once
    merged/   number of the last of these batches that is in the table

A batch is merged with the dates it touches only. Their new content goes to
`staged`; one journal line, a single file, then makes it valid at once.
Readers take these dates from there until they have been copied into the
table, where they replace the old files. A run that died halfway is completed
from `staged` by the next one. One run at a time may write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StructField, StructType, TimestampType

from playmart.functions import utc_date
from playmart.plans.events import parse_events
from playmart.sources.schemas import PLAY_EVENT
from playmart.streaming.landing import LANDED_COLUMNS, smallest_positions

POSITION = ("event_id", "kafka_partition", "kafka_offset")
STORED = StructType([
    *PLAY_EVENT.fields, StructField("kafka_partition", IntegerType()), StructField("kafka_offset", LongType()),
    StructField("event_ts", TimestampType()), StructField("event_date", DateType())])
DAYS = "events long, listeners long, first_event timestamp, last_event timestamp, event_date date"
JOURNAL = "step long, dates array<string>"
WAITING = StructType([f for f in STORED.fields if f.name != "event_date"])


class EventStore:
    """The event table under `path`, a folder that the cluster shares."""

    def __init__(self, spark: SparkSession, path: str, target_mb: int = 128):
        self.spark = spark
        self.path = path.rstrip("/")
        self.target_bytes = target_mb << 20
        self._set_aside: list[int] = []

    def _read(self, name: str, schema: StructType | str = STORED) -> DataFrame:
        """The files in one folder of the store; no rows while it doesn't exist."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return self.spark.createDataFrame([], schema)
            raise

    def _last_step(self) -> tuple[int, list[str]]:
        """Number of the last journal line and the dates that are valid in `staged` since."""
        try:
            lines = self.spark.read.schema(JOURNAL).json(f"{self.path}/journal")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return 0, []
            raise
        last = lines.agg(F.max(F.struct("step", "dates"))).first()[0]
        return (last["step"], last["dates"] or []) if last else (0, [])

    def _note(self, dates: list[str]) -> None:
        """Make `dates` valid in `staged`, or in the table again when there are none."""
        line = self.spark.createDataFrame([(self._last_step()[0] + 1, dates)], JOURNAL)
        line.coalesce(1).write.mode("append").json(f"{self.path}/journal")

    def _rows(self) -> DataFrame:
        """All events with their place in the topic, each date from where it is valid."""
        dates = self._last_step()[1]
        table = self._read("events")
        if dates:
            table = table.where(~_on(dates)).unionByName(self._read("staged").where(_on(dates)))
        # A date that lost all its events holds one row without an id.
        return table.where("event_id is not null")

    def events(self, from_date: Column | None = None) -> DataFrame:
        """The event table: one row per event_id, of the dates from `from_date` on if given."""
        rows = self._rows()
        return (rows if from_date is None else rows.where(F.col("event_date") >= from_date)).select(*LANDED_COLUMNS)

    def merge(self, parsed: DataFrame) -> None:
        """Add parsed messages: per event_id the smallest (partition, offset) stays, whichever batch it came in.

        Merging the same messages again changes nothing. A message can replace
        one that was landed under another date; both dates are then rewritten.
        """
        self.recover()
        # Dealt by id first, so that the rows are sorted in small parts.
        new = smallest_positions(parsed.where("event_id is not null").select(WAITING.names).repartition("event_id"))
        new = new.withColumn("event_date", utc_date("event_ts"))
        stored = self._rows()
        if stored.isEmpty():
            # Nothing to compare with: the new rows are the whole table.
            self._stage(new)
            staged = self._read("staged").select("event_date").distinct().collect()
            if staged:
                self._note(sorted(str(r[0]) for r in staged))
                self.recover()
            return
        new.persist()
        elsewhere = (stored.select("event_id", "event_date").join(new.select("event_id", F.col("event_date").alias("new_date")), "event_id")
                     .where("event_date != new_date").select("event_date"))
        # One row per calendar date at most.
        dates = sorted(str(r[0]) for r in new.select("event_date").union(elsewhere).distinct().collect())
        if dates:
            self._replace(dates, smallest_positions(stored.where(_on(dates)).unionByName(new)))
        new.unpersist()

    def set_aside(self, parsed: DataFrame, batch: int) -> None:
        """Keep a batch of parsed messages for merge_waiting(); the same batch again replaces itself."""
        parsed.select(WAITING.names).write.mode("overwrite").parquet(f"{self.path}/waiting/batch={batch}")
        self._set_aside.append(batch)

    def merge_waiting(self) -> None:
        """Merge the batches set aside, also by a run that died since: each date is rewritten once, however many they are."""
        self.recover()
        try:
            merged = self.spark.read.schema("batch long").json(f"{self.path}/merged").agg(F.max("batch")).first()[0]
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            merged = None
        waiting = self._read("waiting", StructType([*WAITING.fields, StructField("batch", LongType())]))
        waiting = waiting if merged is None else waiting.where(F.col("batch") > merged)
        last = waiting.agg(F.max("batch")).first()[0]
        if last is not None:
            self.merge(waiting)
            self.spark.createDataFrame([(last,)], "batch long").coalesce(1).write.mode("append").json(f"{self.path}/merged")
        for batch in self._set_aside:  # their rows are in the table now
            self.spark.createDataFrame([], WAITING).write.mode("overwrite").parquet(f"{self.path}/waiting/batch={batch}")
        self._set_aside = []

    def _replace(self, dates: list[str], rows: DataFrame) -> None:
        """Make `rows` the whole content of `dates`."""
        every = self.spark.createDataFrame([(d,) for d in dates], "event_date string").select(F.col("event_date").cast("date"))
        self._stage(rows.unionByName(every.select("event_date"), allowMissingColumns=True))
        self._note(dates)
        self.recover()

    def _stage(self, rows: DataFrame) -> None:
        """Write `rows` to `staged`; they are not valid until they are noted."""
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("event_date").parquet(f"{self.path}/staged")

    def recover(self) -> None:
        """Copy staged dates into the table and renew their statistics; nothing to do after a complete run."""
        dates = self._last_step()[1]
        if not dates:
            return
        staged = self._read("staged").where(_on(dates))
        sizes = staged.select("event_date", "_metadata.file_path", "_metadata.file_size").distinct().groupBy("event_date").agg(
            F.greatest(F.lit(1), F.floor(F.sum("file_size") / self.target_bytes)).alias("files")).collect()
        files = F.create_map(*(F.lit(x) for r in sizes for x in (str(r["event_date"]), r["files"])))
        share = F.pmod(F.xxhash64("event_id"), files[F.col("event_date").cast("string")])
        # More parts than files, so that few dates share one; a file is never split.
        table = staged.repartition(4 * sum(r["files"] for r in sizes), "event_date", share)
        self._overwrite(table.sortWithinPartitions("event_date", "event_ts", "event_id"), "events")
        days = staged.groupBy("event_date").agg(
            F.count("event_id").alias("events"), F.count_distinct("user_id").alias("listeners"),
            F.min("event_ts").alias("first_event"), F.max("event_ts").alias("last_event"))
        self._overwrite(days.repartition(1), "days")
        self._note([])

    def _overwrite(self, df: DataFrame, name: str) -> None:
        """Replace the dates that df has, and no others."""
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(f"{self.path}/{name}")

    def days(self) -> DataFrame:
        """(event_date, events, listeners, first_event, last_event) of every date, without reading any event."""
        return self._read("days", DAYS).where("events > 0").select("event_date", "events", "listeners", "first_event", "last_event")

    def files(self) -> DataFrame:
        """(event_date, events, files): the number of events and data files of every date."""
        return (self._read("events").select("event_date", "event_id", F.col("_metadata.file_path").alias("file"))
                .groupBy("event_date", "file").agg(F.count("event_id").alias("events"))
                .groupBy("event_date").agg(F.sum("events").alias("events"), F.count("*").cast("int").alias("files")).where("events > 0"))


def _on(dates: list[str]):
    return F.col("event_date").isin([F.to_date(F.lit(d)) for d in dates])


def start_merging(messages: DataFrame, store: EventStore, checkpoint: str, trigger_interval: str | None = None):
    """Merge a message stream into the store; by default what is there now, then stop.

    The size of a batch is set on the stream's source. `checkpoint` lets a
    later run go on where this one stopped.
    """
    writer = (parse_events(messages).writeStream.foreachBatch(lambda batch, _: store.merge(batch))
              .option("checkpointLocation", checkpoint).queryName("merge_play_events"))
    writer = writer.trigger(processingTime=trigger_interval) if trigger_interval else writer.trigger(availableNow=True)
    return writer.start()


def merge_backlog(messages: DataFrame, store: EventStore, checkpoint: str) -> None:
    """Take the messages that are there now in batches of the source's size, then merge them all at once.

    `checkpoint` lets a later run go on where this one stopped.
    """
    writer = (parse_events(messages).writeStream.foreachBatch(store.set_aside)
              .option("checkpointLocation", checkpoint).queryName("set_play_events_aside"))
    writer.trigger(availableNow=True).start().awaitTermination()
    store.merge_waiting()
