"""Command-line runner: ``python -m ladle list`` and
``python -m ladle run JOB DATA_DIR [--output PATH] [--show N]``.

Under spark-submit, pass this module's ``__main__`` as the application;
the session then takes its master and settings from spark-submit.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ladle.plans import (case_studies, delivery_jobs, loyalty_jobs, model_jobs, order_jobs,
                         quality_jobs, stream_jobs)
from ladle.session import build_session

JOB_MODULES = (loyalty_jobs, order_jobs, delivery_jobs, quality_jobs, stream_jobs, model_jobs,
               case_studies)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job function ``(spark, data_dir)`` of the plan modules."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            takes_folder = [p.name for p in params[:2]] == ["spark", "data_dir"]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and takes_folder and rest_optional:
                found[name] = fn
    return found


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Parse ``argv`` and list or run a job; returns the exit status."""
    parser = argparse.ArgumentParser(prog="ladle", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding the source tables")
    run.add_argument("--out-dir", help="folder a load or stream keeps its tables in, to resume there")
    run.add_argument("--output", help="write the result here as Parquet (replacing it)")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    options = {"out_dir": args.out_dir} if args.out_dir else {}
    if options and "out_dir" not in inspect.signature(registry[args.job]).parameters:
        parser.error(f"job {args.job!r} keeps no tables of its own")
    spark = spark or build_session(app_name=f"ladle-{args.job}")
    result = registry[args.job](spark, args.data_dir, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0
