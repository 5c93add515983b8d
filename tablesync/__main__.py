"""Run one job over a folder of feeds and write its result as Parquet.

    python -m tablesync JOB BASE_DIR OUTPUT [--master local[*]] [--mode errorifexists]
    python -m tablesync --list
"""

from __future__ import annotations

import argparse
import sys

from tablesync.plans import JOBS
from tablesync.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tablesync", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("base_dir", nargs="?", help="folder holding the feeds as <name>.parquet")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--master", default=None, help="Spark master; default: the cluster's")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in sorted(JOBS.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if not (args.job and args.base_dir and args.output):
        parser.error("JOB, BASE_DIR and OUTPUT are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(args.master)
    JOBS[args.job](spark, args.base_dir).write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
