"""Run a job by name: ``python -m tessera run NAME TABLE_ROOT OUTPUT [--format parquet]``.

``python -m tessera list`` prints every job with its one-line purpose. Under
spark-submit the cluster's session settings apply; otherwise a local session
is started.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tessera.plans.catalog import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tessera")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("name", choices=sorted(JOBS))
    run.add_argument("root", help="folder holding <table>.parquet inputs")
    run.add_argument("output", help="where to write the result")
    run.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)
    if args.cmd == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    spark = SparkSession.getActiveSession()
    if spark is None:
        from tessera.session import local_session
        spark = local_session()
    JOBS[args.name](spark, args.root).write.mode("overwrite").format(args.format) \
        .save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
