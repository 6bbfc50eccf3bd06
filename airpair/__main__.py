"""Command line for the three jobs: the streaming ETL, the run report, and publishing feed files.

    python -m airpair etl --bootstrap-server broker:9092 --output-path OUT --checkpoint-path CK
    python -m airpair etl --envelope-path ENVELOPES --output-path OUT --checkpoint-path CK --available-now
    python -m airpair report --run single_node=OUT1:412.5 --run distributed=OUT2:198.25 --output-csv summary_csv
    python -m airpair publish --input incoming/ --topic weather-sensors --envelope-path ENVELOPES
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from airpair.config import DEFAULT_PARTITIONS, DEFAULT_TRIGGER, DEFAULT_WINDOW_SECONDS, TOPICS, Profile, use_utc


def _etl(spark: SparkSession, args) -> None:
    from airpair.sources.topics import envelope_file_stream, topic_stream
    from airpair.streaming.etl import start_etl

    if args.bootstrap_server:
        source = topic_stream(spark, args.bootstrap_server, starting_offsets=args.starting_offsets)
        batch_column = None
    else:
        source = envelope_file_stream(spark, args.envelope_path, args.files_per_trigger)
        batch_column = "batch_id" if args.batch_column else None
    profile = Profile.distributed(args.partitions) if args.profile == "distributed" else Profile.single_node()
    if profile.partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(profile.partitions))
    query = start_etl(source, args.output_path, args.checkpoint_path, profile, trigger=args.trigger_interval,
                      available_now=args.available_now, window_seconds=args.window_seconds, batch_column=batch_column)
    query.awaitTermination()


def _report(spark: SparkSession, args) -> None:
    from datetime import datetime, timezone

    from airpair.operators import report
    from airpair.sources.results import qualify, scan_result_files
    from airpair.sources.sinks import write_summary_csv

    rows = []
    for order, spec in enumerate(args.run, start=1):
        name, _, rest = spec.partition("=")
        root, _, elapsed = rest.rpartition(":") if rest.rsplit(":", 1)[-1].replace(".", "", 1).isdigit() else (rest, "", "")
        rows.append((name, None, qualify(spark, root), float(elapsed) if elapsed else None, None, "", order, datetime.now(timezone.utc)))
    runs = spark.createDataFrame(rows, "run_name string, execution_mode string, output_root string, elapsed_seconds double, "
                                       "spark_partitions int, trigger_interval string, run_order int, started_at timestamp")
    lines = scan_result_files(spark, [r[2] for r in rows])
    summary = report.run_summary(report.scan_result_records(lines, runs), runs)
    if args.output_csv:
        write_summary_csv(summary, args.output_csv, report.SUMMARY_COLUMNS)
    summary.select(*report.SUMMARY_COLUMNS).show(truncate=False)
    speedup = report.run_speedup(summary, runs)
    speedup.show(truncate=False)


def _publish(spark: SparkSession, args) -> None:
    from airpair.sources import feeds
    from airpair.sources.topics import publish_to_files, publish_to_topic

    envelopes = feeds.encode_messages(feeds.scan_feed_files(spark, args.input), args.topic)
    if args.bootstrap_server:
        publish_to_topic(envelopes, args.bootstrap_server)
    else:
        publish_to_files(envelopes, args.envelope_path)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="airpair")
    sub = parser.add_subparsers(dest="command", required=True)

    etl = sub.add_parser("etl", help="run the streaming job")
    src = etl.add_mutually_exclusive_group(required=True)
    src.add_argument("--bootstrap-server")
    src.add_argument("--envelope-path")
    etl.add_argument("--output-path", required=True)
    etl.add_argument("--checkpoint-path", required=True)
    etl.add_argument("--trigger-interval", default=DEFAULT_TRIGGER)
    etl.add_argument("--starting-offsets", default="latest")
    etl.add_argument("--profile", choices=("single", "distributed"), default="single")
    etl.add_argument("--partitions", type=int, default=DEFAULT_PARTITIONS)
    etl.add_argument("--window-seconds", type=int, default=DEFAULT_WINDOW_SECONDS)
    etl.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    etl.add_argument("--batch-column", action="store_true", help="take batch ids from the envelopes' batch_id column")
    etl.add_argument("--files-per-trigger", type=int, default=1, help="envelope files per micro-batch")

    rep = sub.add_parser("report", help="summarize and compare runs' output folders")
    rep.add_argument("--run", action="append", required=True, help="NAME=OUTPUT_ROOT[:ELAPSED_SECONDS], baseline first")
    rep.add_argument("--output-csv")

    pub = sub.add_parser("publish", help="publish feed files to a topic or to envelope files")
    pub.add_argument("--input", required=True)
    pub.add_argument("--topic", choices=TOPICS, required=True)
    dst = pub.add_mutually_exclusive_group(required=True)
    dst.add_argument("--bootstrap-server")
    dst.add_argument("--envelope-path")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"airpair-{args.command}").getOrCreate()
    use_utc(spark)
    {"etl": _etl, "report": _report, "publish": _publish}[args.command](spark, args)


if __name__ == "__main__":
    main()
