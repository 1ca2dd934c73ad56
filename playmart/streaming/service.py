"""Long-running stream deployments.

    python -m playmart.streaming.service window_counts --kafka HOST:9092 --topic plays --warehouse DIR
    python -m playmart.streaming.service land_events --files /landing/plays --warehouse DIR

Reads the play-event topic from Kafka (needs the Spark Kafka connector) or
from a folder of message files, runs the query with a processing-time
trigger (1 minute by default) and keeps its sink and checkpoint under
`--warehouse`, a folder shared by the cluster. Restarting the command
resumes from the checkpoint.
"""

from __future__ import annotations

import argparse
import sys

from playmart.config import STREAM_LAYOUT_VERSION, TRIGGER_INTERVAL
from playmart.session import build_session
from playmart.sources.messages import kafka_message_stream, message_stream
from playmart.streaming import landing, windowed


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="playmart.streaming.service")
    parser.add_argument("query", choices=["window_counts", "land_events"])
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", help="bootstrap servers")
    source.add_argument("--files", help="folder of Parquet message files")
    parser.add_argument("--topic", default="music_play_events")
    parser.add_argument("--warehouse", required=True, help="shared folder for sinks and checkpoints")
    parser.add_argument("--trigger", default=TRIGGER_INTERVAL)
    parser.add_argument("--rocksdb", action="store_true", help="keep streaming state in RocksDB")
    args = parser.parse_args(argv)
    spark = build_session(f"playmart-{args.query}", rocksdb_state=args.rocksdb)
    if args.kafka:
        messages = kafka_message_stream(spark, args.kafka, args.topic)
    else:
        messages = message_stream(spark, args.files)
    base = args.warehouse.rstrip("/")
    v = STREAM_LAYOUT_VERSION
    if args.query == "window_counts":
        name = f"play_events_windowed_v{v}"
        query = windowed.start_window_counts(
            messages, f"{base}/raw/{name}", f"{base}/checkpoints/{name}", args.trigger,
            drop_copies=not args.kafka,
        )
    else:
        name = f"play_events_v{v}"
        query = landing.start_landing(messages, f"{base}/raw/{name}", f"{base}/checkpoints/{name}", args.trigger)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
