"""Command line: ``python -m strata list`` or ``python -m strata run JOB TABLES_ROOT --out PATH``.

``run`` executes one batch job over the tables stored under TABLES_ROOT and writes its result
as Parquet to PATH (or prints a few rows with ``--show``). Landing-file loads and the streaming
jobs take folders rather than tables; use them from Python (see README).
"""

from __future__ import annotations

import argparse
import sys

from strata.jobs import JOBS
from strata.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m strata")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run one batch job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_root")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None,
                     help="Spark master such as local[8]; omit under spark-submit, which sets it")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in sorted(JOBS.items()):
            summary = (job.__doc__ or "").strip().splitlines()[0] if job.__doc__ else ""
            print(f"{name:40s} {summary}")
        return 0

    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.tables_root)
    if args.out:
        result.write.parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
