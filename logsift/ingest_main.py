"""The ingest job as a program for spark-submit.

    spark-submit --py-files logsift.zip logsift/ingest_main.py --servers broker:9092 \
        --store /data/store --quarantine /data/quarantine --checkpoint /data/checkpoint

Arguments are checked before a session starts.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from logsift.session import use_utc
from logsift.sources.streams import folder_stream, kafka_stream
from logsift.streaming.ingest import IngestSettings, run_with_retries, start_ingest


def arguments(given: list[str] | None = None) -> tuple[argparse.Namespace, IngestSettings]:
    """The checked arguments; ends the program with a message if they are wrong."""
    parser = argparse.ArgumentParser(description="Parse syslog records into a daily store, continuously.")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--servers", help="brokers to read the topic from, host:port with commas between")
    source.add_argument("--records", help="folder of Parquet record files to read instead of a topic")
    for name in ("store", "quarantine", "checkpoint"):
        parser.add_argument(f"--{name}", required=True)
    parser.add_argument("--positions", help="folder for the positions committed after each batch")
    parser.add_argument("--group", default="syslog-ingest", help="consumer group that positions are committed for")
    parser.add_argument("--topic", default="syslog")
    parser.add_argument("--prefix", default="syslog", help="what daily index names begin with")
    parser.add_argument("--start", type=dt.datetime.fromisoformat, help="skip records that arrived before this time (UTC unless it says otherwise)")
    parser.add_argument("--once", action="store_true", help="stop when all records present are processed")
    args = parser.parse_args(given)
    if args.start and args.records:
        parser.error("--start needs --servers")
    if args.servers and not all(host and port.isdigit() for host, _, port in (s.rpartition(":") for s in args.servers.split(","))):
        parser.error("--servers takes host:port, with commas between")
    try:
        settings = IngestSettings(args.store, args.quarantine, args.checkpoint, args.prefix, args.topic, args.positions, args.group).validate()
    except ValueError as wrong:
        parser.error(str(wrong))
    return args, settings


def main(given: list[str] | None = None) -> None:
    args, settings = arguments(given)
    spark = SparkSession.builder.appName("logsift-ingest").getOrCreate()
    use_utc(spark)

    def start():
        if args.records:
            records = folder_stream(spark, args.records)
        else:
            records = kafka_stream(spark, servers=args.servers, topic=args.topic, start=args.start)
        return start_ingest(records, settings, {"availableNow": True} if args.once else None)

    run_with_retries(start)


if __name__ == "__main__":
    main()
