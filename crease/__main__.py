"""Run one job from the command line.

    python -m crease <job> <raw-folder> [--out <folder>] [--show N] [--master local[*]]

Without ``--out`` the first rows are printed; with it the result is written as
Parquet (replacing the folder). ``python -m crease --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from crease import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters)[:3] in (["spark", "root"], ["spark", "root", "store"]))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crease", description="Run a crease job over a folder of raw tables.")
    parser.add_argument("job", nargs="?", help="job name, e.g. batting_scorecard")
    parser.add_argument("root", nargs="?", help="folder holding the raw Parquet tables")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--store", help="lasting folder of a job that writes tables, streams or merges")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master (default: the environment's)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.root:
        parser.error(f"unknown job or missing folder: {args.job}")
    from crease.session import build_session

    spark = build_session(args.master, f"crease-{args.job}")
    result = getattr(jobs, args.job)(spark, args.root, **({"store": args.store} if args.store else {}))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
