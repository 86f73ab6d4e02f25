"""Run one job and store its result: ``python -m stratum JOB FOLDER OUTPUT``.

Submit with ``spark-submit`` on a cluster; ``FOLDER`` holds the stored tables
and ``OUTPUT`` receives the result as Parquet.  ``--list`` prints job names.

The job ``refresh`` keeps a warehouse up to date instead: ``OUTPUT`` is its
folder, new or left by an earlier call, and only runs that it has not seen are
run, up to the load time given with ``--through``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from stratum.jobs import JOBS
from stratum.plans.runs import continue_refresh
from stratum.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stratum", description="Run a stratum job and write its result as Parquet.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding the stored tables")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    parser.add_argument("--through", type=dt.datetime.fromisoformat, help="refresh: load time of the last run to run")
    parser.add_argument("--buckets", type=int, help="refresh: buckets of each merged table of a new warehouse (default: by size)")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted([*JOBS, "refresh"])))
        return 0
    if not (args.job and args.folder and args.output):
        parser.error("job, folder and output are required")
    if args.job == "refresh":
        continue_refresh(build_session(app_name="stratum-refresh"), args.folder, args.output, args.through, args.buckets)
        return 0
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; use --list")
    spark = build_session(app_name=f"stratum-{args.job}")
    JOBS[args.job](spark, args.folder).write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
