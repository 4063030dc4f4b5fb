"""Run one job from the command line.

    python -m plantpulse oee_scorecard /data/plant --show 20
    python -m plantpulse kpis_by_grain /data/plant --output /warehouse/kpis
    python -m plantpulse --list

The folder holds the plant tables as ``<table>.parquet``.  With ``--output``
the result is written as Parquet to a new folder; otherwise it is shown.
"""

from __future__ import annotations

import argparse
import inspect

from plantpulse.plans import jobs
from plantpulse.session import build_session


def available_jobs() -> dict[str, object]:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="plantpulse", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding the plant tables")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.folder:
        parser.error("give the folder holding the plant tables")
    spark = build_session(args.master) if args.master else build_session()
    result = registry[args.job](spark, args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
