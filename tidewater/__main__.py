"""Command line: run one report job over a folder of source tables.

    python -m tidewater sales_by_category /data/tables --out /data/out/sales_by_category
    python -m tidewater --list

Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tidewater.plans import jobs
from tidewater.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidewater", description="Run a lake report job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder holding one Parquet dataset per source table")
    parser.add_argument("--out", help="write the result here as Parquet (overwriting)")
    parser.add_argument("--lake", help="folder of a lasting lake that the job reads and writes")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list:
        for name, fn in sorted(known.items()):
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in known or not args.tables_dir:
        parser.error("give a job name from --list and the folder of source tables")
    options = {"lake_root": args.lake} if args.lake else {}
    if args.lake and "lake_root" not in inspect.signature(known[args.job]).parameters:
        parser.error(f"{args.job} stores nothing, so it takes no --lake")
    spark = build_session(args.master, app_name=f"tidewater-{args.job}")
    result = known[args.job](spark, args.tables_dir, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
