"""Run one job from the command line.

    python -m clickstar list
    python -m clickstar run JOB FOLDER OUTPUT [--param name=value ...]
    python -m clickstar stream-load --warehouse DIR --checkpoint DIR --rules PATH \\
        [--seed FOLDER] [--trigger "30 seconds"|available-now] --kafka name=value ...
    python -m clickstar tap raw|parsed --checkpoint DIR [--keep DIR] (--kafka name=value ... | --files FOLDER)
    python -m clickstar relay --checkpoint DIR --rejects DIR (--to-files DIR | --to-topic NAME --to name=value ...) \\
        (--kafka name=value ... | --files FOLDER)
    python -m clickstar archive DIR (--kafka name=value ... | --files FOLDER)

``run`` writes the job's result as Parquet to OUTPUT.  The other commands start a
stream and block until it stops: the warehouse load, a viewer that prints records to
the console, the relay to another topic, and the archive of raw records.  They read Kafka
or, with ``--files``, the Parquet topic table of a folder.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession


def _pairs(items: list[str]) -> dict[str, str]:
    out = {}
    for item in items or []:
        key, _, value = item.partition("=")
        out[key] = value
    return out


def _typed(fn, params: dict[str, str]) -> dict:
    sig = inspect.signature(fn)
    out = {}
    for name, value in params.items():
        default = sig.parameters[name].default
        if isinstance(default, bool):
            out[name] = value.lower() in ("1", "true", "yes")
        elif isinstance(default, int):
            out[name] = int(value)
        elif isinstance(default, float):
            out[name] = float(value)
        else:
            out[name] = value
    return out


def _source(spark: SparkSession, args: argparse.Namespace):
    from clickstar.sources.topic import stream_kafka, stream_records

    return stream_records(spark, args.files) if args.files else stream_kafka(spark, _pairs(args.kafka))


def _start_stream(spark: SparkSession, args: argparse.Namespace):
    """The viewer, relay or archive that the command line asks for."""
    from clickstar.streaming import archive, relay, taps

    records = _source(spark, args)
    if args.command == "tap":
        rows = taps.raw_payloads(records) if args.rows == "raw" else taps.parsed_payloads(records)
        return taps.start_tap(rows, args.checkpoint, args.trigger, keep=args.keep)
    if args.command == "archive":
        return archive.start_archive(records, args.folder, args.trigger)
    target = relay.FileTarget(args.to_files) if args.to_files else relay.KafkaTarget(args.to_topic, _pairs(args.to))
    return relay.start_relay(records, target, relay.FileTarget(args.rejects), args.checkpoint, args.trigger)


def _add_streams(sub) -> None:
    tap, relay, archive = (sub.add_parser(name) for name in ("tap", "relay", "archive"))
    tap.add_argument("rows", choices=["raw", "parsed"])
    tap.add_argument("--keep")
    archive.add_argument("folder")
    relay.add_argument("--rejects", required=True)
    target = relay.add_mutually_exclusive_group(required=True)
    target.add_argument("--to-files")
    target.add_argument("--to-topic")
    relay.add_argument("--to", action="append")
    for command in (tap, relay, archive):
        if command is not archive:
            command.add_argument("--checkpoint", required=True)
        command.add_argument("--trigger")
        source = command.add_mutually_exclusive_group(required=True)
        source.add_argument("--kafka", action="append")
        source.add_argument("--files")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clickstar")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("output")
    run.add_argument("--param", action="append")
    stream = sub.add_parser("stream-load")
    stream.add_argument("--warehouse", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--rules", required=True)
    stream.add_argument("--seed")
    stream.add_argument("--trigger", default="30 seconds")
    stream.add_argument("--first-batch-id", type=int, default=0)
    stream.add_argument("--kafka", action="append", required=True)
    _add_streams(sub)
    args = parser.parse_args(argv)

    from clickstar.jobs import catalogue

    if args.command == "list":
        for name in sorted(catalogue()):
            print(name)
        return
    spark = SparkSession.builder.appName(f"clickstar-{args.command}").getOrCreate()
    if args.command == "run":
        fn = catalogue()[args.job]
        fn(spark, args.folder, **_typed(fn, _pairs(args.param))).write.mode("overwrite").parquet(args.output)
        return
    if args.command != "stream-load":
        _start_stream(spark, args).awaitTermination()
        return
    from clickstar.functions.user_agents import load_rules
    from clickstar.sinks.warehouse import Seed, Warehouse
    from clickstar.sources.topic import stream_kafka
    from clickstar.streaming.load import start_star_load

    warehouse = Warehouse(spark, args.warehouse, Seed(args.seed) if args.seed else None)
    query = start_star_load(
        stream_kafka(spark, _pairs(args.kafka)), warehouse, load_rules(spark.read.parquet(args.rules)),
        args.checkpoint, args.trigger, args.first_batch_id,
    )
    query.awaitTermination()


if __name__ == "__main__":
    main()
