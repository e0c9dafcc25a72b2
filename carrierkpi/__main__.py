"""Command line: run one job, or the monthly refresh, against a folder of Parquet tables.

    python -m carrierkpi run long_report /data/snapshot --as-of 2024-06-15 --output /data/out/long
    python -m carrierkpi refresh /data/snapshot --as-of 2024-06-15 \\
        --wide-table /warehouse/wide_kpi --long-table /warehouse/prefix_kpi --publish-root /exports
    python -m carrierkpi stream /data/snapshot /landing/subscriptions --as-of 2024-06-15 \\
        --sink /streams/long --checkpoint /checkpoints/long --every "1 minute"

``run`` writes the job's result as Parquet (or CSV) at ``--output``, replacing
it. ``refresh`` runs the wide and then the long monthly refresh, each
publishing its CSV file and replacing its month in its KPI table, and prints
one status line per report. ``stream`` keeps the per-prefix report current
from subscription files arriving in a landing folder, with accounts and users
read from the snapshot; ``--once`` processes what has landed and stops.
"""

from __future__ import annotations

import argparse
from datetime import date

from pyspark.sql import SparkSession

from . import jobs
from .functions.period import month_period
from .plans import pipeline
from .sources.tables import load_sources
from .streaming import subscriptions as streams


def _session(as_of: str | None) -> SparkSession:
    spark = SparkSession.builder.appName("carrierkpi").getOrCreate()
    if as_of:
        spark.conf.set("carrierkpi.as_of", as_of)
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="carrierkpi")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("root")
    run.add_argument("--as-of")
    run.add_argument("--output", required=True)
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    refresh = sub.add_parser("refresh", help="the monthly wide and long refresh")
    refresh.add_argument("root")
    refresh.add_argument("--as-of", required=True)
    refresh.add_argument("--wide-table", required=True)
    refresh.add_argument("--long-table", required=True)
    refresh.add_argument("--publish-root", required=True)
    refresh.add_argument("--staging-root", help="defaults to <publish-root>/_staging")
    stream = sub.add_parser("stream", help="keep the per-prefix report current from landing files")
    stream.add_argument("root")
    stream.add_argument("landing")
    stream.add_argument("--as-of", required=True)
    stream.add_argument("--sink", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--every", default="1 minute")
    stream.add_argument("--once", action="store_true")
    args = parser.parse_args(argv)

    spark = _session(args.as_of)
    if args.command == "run":
        df = getattr(jobs, args.job)(spark, args.root)
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", "true").csv(args.output)
        else:
            writer.parquet(args.output)
        return 0

    if args.command == "stream":
        src = load_sources(spark, args.root)
        period = month_period(date.fromisoformat(args.as_of))
        tuples = streams.metric_tuples(streams.subscription_stream(spark, args.landing), src.accounts, src.users, period)
        query = streams.start_counting(
            tuples, args.sink, args.checkpoint, available_now=args.once, processing_time=args.every
        )
        query.awaitTermination()
        return 0

    as_of = date.fromisoformat(args.as_of)
    staging = args.staging_root or f"{args.publish_root.rstrip('/')}/_staging"
    wide = pipeline.Target(args.publish_root, pipeline.WIDE_PROFILE.partner, args.wide_table, f"{staging}/wide")
    long = pipeline.Target(args.publish_root, pipeline.LONG_PROFILE.partner, args.long_table, f"{staging}/long")
    status = pipeline.monthly_refresh_all(spark, load_sources(spark, args.root), as_of, wide, long).collect()
    month = month_period(as_of).start
    for row in status:
        print(f"{row.report} {month.isoformat()} {'ok' if row.succeeded else 'failed'}")
    return 0 if all(r.succeeded for r in status) else 1


if __name__ == "__main__":
    raise SystemExit(main())
