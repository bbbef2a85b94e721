"""Run one job from the command line (for ``spark-submit`` or ``python -m feedgate``).

    python -m feedgate reconciliation_report /data/retail --show 20
    python -m feedgate classify_feed /data/retail --output /data/out/classified

With ``--output`` the result is written as Parquet to a path that must not
exist yet; otherwise its first rows are printed. ``python -m feedgate --list``
names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from feedgate.plans import jobs


def available_jobs() -> dict:
    """Public functions of ``feedgate.plans.jobs`` taking (spark, base_dir) and returning a DataFrame."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        signature = inspect.signature(fn)
        returns = signature.return_annotation
        if list(signature.parameters)[:2] == ["spark", "base_dir"] and returns in ("DataFrame", DataFrame):
            found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="feedgate", description="Run one feedgate job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name, e.g. reconciliation_report")
    parser.add_argument("base_dir", nargs="?", help="folder holding source_panel.parquet, feed_landing.parquet, ...")
    parser.add_argument("--output", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing (default 20)")
    parser.add_argument("--root", help="folder of stored tables or progress to read, replace or go on with")
    parser.add_argument("--run-id", help="validation_run: the run to start or go on with")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(known)))
        return 0
    if args.job not in known or not args.base_dir:
        parser.error(f"unknown job {args.job!r} or missing base_dir; use --list")
    state = {name: value for name, value in (("root", args.root), ("run_id", args.run_id)) if value}
    unknown = set(state) - set(inspect.signature(known[args.job]).parameters)
    if unknown:
        parser.error(f"{args.job} takes no {' or '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"feedgate-{args.job}").getOrCreate()
    result = known[args.job](spark, args.base_dir, **state)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
