"""Run a packaged job over a folder of tables and write its result as Parquet.

    python -m tripwise <job> <table folder> <output folder>
    python -m tripwise --list
"""

from __future__ import annotations

import argparse
import inspect

from tripwise import jobs
from tripwise.session import local_session


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main() -> None:
    parser = argparse.ArgumentParser(prog="tripwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the packaged jobs")
    parser.add_argument("--cores", default="*")
    args = parser.parse_args()
    if args.list or not args.job:
        for name in _job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    if args.job not in _job_names() or not (args.tables and args.output):
        parser.error("give a packaged job, a table folder and an output folder")
    spark = local_session(args.cores)
    getattr(jobs, args.job)(spark, args.tables).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
