"""Command line: run any job, a batch load, a merge or the stream load.

    python -m tillstar run supplier_sales_rollup --root /data/warehouse --out /data/reports/q1
    python -m tillstar batch-load --inputs /data/incoming --out /data/warehouse
    python -m tillstar merge --warehouse /data/warehouse --inputs /data/incoming
    python -m tillstar stream-load --landing /data/landing --master /data/master.parquet \\
        --out /data/stream_warehouse --checkpoint /data/checkpoints/load

With spark-submit, pass the module's file and the same arguments; the
session comes from spark-submit's settings.
"""

from __future__ import annotations

import argparse
import inspect

from tillstar.plans import etl, jobs
from tillstar.session import build_session
from tillstar.sources.files import read_inputs, read_master
from tillstar.streaming.feed import feed_stream
from tillstar.streaming.load import load_stream


def job_names() -> list[str]:
    """Every job of ``tillstar.plans.jobs`` taking (spark, root)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_"):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillstar")
    sub = parser.add_subparsers(dest="command", required=True)

    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=job_names())
    run.add_argument("--root", required=True, help="folder holding the input or warehouse tables")
    run.add_argument("--out", required=True)
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])

    batch = sub.add_parser("batch-load", help="build a new warehouse from the feed and master data")
    batch.add_argument("--inputs", required=True)
    batch.add_argument("--out", required=True)

    merge = sub.add_parser("merge", help="merge the feed into an existing warehouse")
    merge.add_argument("--warehouse", required=True)
    merge.add_argument("--inputs", required=True)
    merge.add_argument("--out", help="defaults to merging in place")
    merge.add_argument("--load-id", help="defaults to the feed's content fingerprint")

    stream = sub.add_parser("stream-load", help="load landing files into a warehouse as they arrive")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--master", required=True)
    stream.add_argument("--out", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--files-per-trigger", type=int, default=1)
    stream.add_argument("--once", action="store_true", help="process what has landed, then stop")

    args = parser.parse_args(argv)
    spark = build_session()
    if args.command == "run":
        result = getattr(jobs, args.job)(spark, args.root)
        result.write.mode("overwrite").format(args.format).save(args.out)
    elif args.command == "batch-load":
        tx, master = read_inputs(spark, args.inputs)
        etl.batch_load(spark, tx, master, args.out)
    elif args.command == "merge":
        tx, master = read_inputs(spark, args.inputs)
        etl.incremental_merge(spark, args.warehouse, tx, master, args.out or args.warehouse, args.load_id)
    elif args.command == "stream-load":
        query = load_stream(
            spark,
            feed_stream(spark, args.landing, args.files_per_trigger),
            read_master(spark, args.master),
            args.out,
            args.checkpoint,
            available_now=args.once,
        )
        query.awaitTermination()


if __name__ == "__main__":
    main()
