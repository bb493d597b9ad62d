"""Command line: run a trip-flow job in the current Spark application.

    python -m tripflow query hourly_flows --folder /data/trips --out /data/out/hourly
    python -m tripflow state-batch --folder /data/trips --index /data/index
    python -m tripflow stream --folder /data/trips --segments /data/feed \\
        --index /data/index --checkpoint /data/ckpt/dual --window-hours 4 --threshold 5000

``--folder`` holds the input tables as ``<name>.parquet``.  The checkpoint
folder comes from ``spark.checkpoint.dir`` (or ``--checkpoint-dir`` when
the session has none).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tripflow.params import DEFAULT
from tripflow.plans import archive, feed, index, partials, publish, trips
from tripflow.session import use_utc
from tripflow.sinks.index import FolderIndex
from tripflow.sinks.topic import SegmentTopic

PLAN_MODULES = (trips, feed, archive, partials, index)


def _plan(name: str):
    for module in PLAN_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown query {name!r}")


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m tripflow")
    p.add_argument("--checkpoint-dir", help="checkpoint folder when the session names none")
    sub = p.add_subparsers(dest="command", required=True)

    def job(name: str, *extra: str):
        sp = sub.add_parser(name)
        sp.add_argument("--folder", required=True)
        sp.add_argument("--window-hours", type=int, default=DEFAULT.window_hours)
        sp.add_argument("--threshold", type=int, default=DEFAULT.threshold)
        for option in extra:
            sp.add_argument(f"--{option}", required=True)
        return sp

    q = job("query", "out")
    q.add_argument("name")
    job("state-batch", "index")
    job("anomaly-batch", "index")
    job("backfill", "index")
    job("late-repair", "index")
    job("land-feed", "events", "quarantine")
    job("upsert-flows", "table")
    job("replay-archive", "topic")
    s = job("stream", "segments", "index", "checkpoint")
    s.add_argument("--once", action="store_true", help="process what is available, then stop")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    use_utc(spark)
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    params = DEFAULT.with_(window_hours=args.window_hours, threshold=args.threshold)
    if args.command == "query":
        _plan(args.name)(spark, args.folder, *([params] if _takes_params(args.name) else [])).write.mode(
            "overwrite"
        ).parquet(args.out)
    elif args.command == "state-batch":
        publish.publish_borough_state(spark, args.folder, FolderIndex(args.index), params)
    elif args.command == "anomaly-batch":
        publish.publish_outflow_anomalies(spark, args.folder, FolderIndex(args.index), params)
    elif args.command == "backfill":
        publish.backfill_history(spark, args.folder, FolderIndex(args.index), params)
    elif args.command == "late-repair":
        publish.publish_late_repairs(spark, args.folder, FolderIndex(args.index), params)
    elif args.command == "land-feed":
        publish.land_feed(spark, args.folder, args.events, args.quarantine, params)
    elif args.command == "upsert-flows":
        publish.upsert_flow_table(spark, args.folder, args.table)
    elif args.command == "replay-archive":
        publish.replay_archive(spark, args.folder, SegmentTopic(args.topic))
    elif args.command == "stream":
        from tripflow.sources.feed import read_feed_segments
        from tripflow.streaming import jobs

        trigger = {"availableNow": True} if args.once else {"processingTime": "10 seconds"}
        queries = jobs.start_dual_output(
            read_feed_segments(spark, args.segments),
            trips.zones(spark, args.folder),
            FolderIndex(args.index),
            args.checkpoint,
            args.window_hours,
            args.threshold,
            trigger=trigger,
        )
        for query in queries:
            query.awaitTermination()


def _takes_params(name: str) -> bool:
    return "params" in inspect.signature(_plan(name)).parameters


if __name__ == "__main__":
    main()
