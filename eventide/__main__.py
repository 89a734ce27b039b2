"""Command line: list the jobs, or run one and write its result as Parquet.

    python -m eventide list
    python -m eventide run sliding_word_count --data /data/tables --out /data/results/swc

The Spark session comes from the environment (``spark-submit`` settings or a local
master); outputs of the job itself go below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from eventide.plans.catalog import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eventide", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs with a one-line description")
    run = commands.add_parser("run", help="run a job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", required=True, help="folder to write the result to (Parquet)")
    run.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in JOBS.items():
            summary = (job.__doc__ or "").strip().splitlines()[0] if job.__doc__ else ""
            print(f"{name:36s} {summary}")
        return 0

    spark = SparkSession.builder.appName(f"eventide-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.data).write.mode(args.mode).parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
