"""Command line: run one churnwise job and write its result.

    python -m churnwise account_features /data/exports /data/out/account_features
    python -m churnwise --list

The result is written as Parquet to the output path (replacing earlier output), or shown
on the console when no output path is given. Training-style jobs also write their
models and reports under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from churnwise.plans import data_jobs, feature_jobs, model_jobs, profiling_jobs, report_jobs
from churnwise.session import build_session
from churnwise.sources.sinks import write_table
from churnwise.streaming import jobs as streaming_jobs

JOB_MODULES = (feature_jobs, profiling_jobs, model_jobs, report_jobs, data_jobs, streaming_jobs)
NOT_JOBS = {"load_typed_tables", "write_typed_table", "write_account_features", "account_features_frame",
            "materialised_features", "run_training", "rank_top_features", "summarise_drivers", "test_only",
            "load_tables", "table_stream", "run_keyed_aggregation"}


def available_jobs() -> dict:
    """Functions of (spark, tables_dir) -> DataFrame exposed as jobs."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or name in NOT_JOBS or not callable(fn):
                continue
            if getattr(fn, "__module__", None) != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            if code is not None and code.co_varnames[:2] == ("spark", "tables_dir"):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="churnwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the raw export tables")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    parser.add_argument("--master", default=None, help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error("give a job from --list and the tables folder")
    spark = build_session(master=args.master)
    result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        write_table(result, args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
