"""The play-event topic as a stream source, and the message encoder.

Production reads the topic from Kafka; offline runs read the same message
columns from Parquet files. Both give the `PLAY_MESSAGES` columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.sources.schemas import EVENT_FIELDS, PLAY_MESSAGES


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                   max_mb_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of raw messages stored as Parquet at `path`.

    `path` is a folder of message files, or a single file (read through its
    folder with a name filter, as the file source needs a folder). The limits
    bound what one trigger takes, one file at least.
    """
    reader = spark.readStream.schema(PLAY_MESSAGES)
    if max_mb_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_mb_per_trigger << 20)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def kafka_message_stream(spark: SparkSession, servers: str, topic: str, starting: str = "latest") -> DataFrame:
    """Streaming DataFrame of the topic read from Kafka, in the same columns.

    Needs the Spark Kafka connector on the classpath. Lost offsets (retention)
    do not fail the query.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("failOnDataLoss", "false")
        .load()
    )
    return raw.select(
        F.col("offset").alias("kafka_offset"),
        F.col("partition").alias("kafka_partition"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        "topic",
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Events as topic messages: key = track_id, value = the event JSON.

    The JSON object holds the eight event fields in producer order; NULL
    fields are omitted. Parsing `value` with the event schema gives the
    fields back.
    """
    body = F.to_json(F.struct(*[F.col(c) for c in EVENT_FIELDS]))
    return events.select("event_id", F.col("track_id").alias("msg_key"), body.alias("value"))


def write_messages(messages: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write encoded messages to a folder (JSON lines of key and value).

    An existing folder is an error unless `mode` says otherwise.
    """
    messages.write.mode(mode).json(path)


def write_messages_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish encoded messages to a Kafka topic (needs the Kafka connector)."""
    (
        messages.select(F.col("msg_key").alias("key"), "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
