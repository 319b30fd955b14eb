"""Command-line runner for scheduled use.

    python -m civicflow list
    python -m civicflow run case_inspection_monthly --tables /data/municipal \\
        --out /shared/reports/case_inspection_monthly --as-of "2025-07-01 06:00:00"

``run`` executes one job over the tables location (a folder or
``catalog:<database>``) and, with ``--out``, replaces that Parquet folder
with the result. Streaming jobs given ``--every "1 minute"`` keep running. Jobs that maintain their own tables (snapshots, streams,
the productivity refresh) write them as part of running.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from civicflow.plans import (
    analytics, caseload, census, enforcement, history, models, permits, productivity, publishing, reviews,
)
from civicflow.streaming import jobs as streams

_MODULES = (
    enforcement, permits, productivity, census, analytics, caseload, reviews, models, publishing, history, streams,
)


def jobs() -> dict:
    """Every public job of the plan and streaming modules, by name."""
    out = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                out[name] = fn
    return out


def _job_params(fn, pairs: list[str]) -> dict:
    """Turn NAME=VALUE pairs into keyword arguments of ``fn``: integers for
    int parameters, comma-split lists for sequence parameters, else text."""
    params = inspect.signature(fn).parameters
    out = {}
    for pair in pairs:
        name, _, value = pair.partition("=")
        if name not in params:
            raise SystemExit(f"{fn.__name__} has no parameter {name!r}")
        annotation = str(params[name].annotation)
        if "Sequence" in annotation or "list" in annotation:
            out[name] = [v for v in value.split(",") if v]
        elif annotation in ("int", "int | None") or isinstance(params[name].default, int):
            out[name] = int(value)
        else:
            out[name] = value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="civicflow")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="tables folder or catalog:<database>")
    run.add_argument("--out", help="Parquet folder to replace with the result")
    run.add_argument("--as-of", help="report time, e.g. '2025-07-01 06:00:00'")
    run.add_argument("--every", help="streaming jobs: keep running on this trigger, e.g. '1 minute'")
    run.add_argument(
        "--param",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="job parameter; lists are comma-separated, e.g. parcel_ids=111111111111111,222222222222222",
    )
    args = parser.parse_args(argv)

    registry = jobs()
    if args.cmd == "list":
        for name in sorted(registry):
            print(name)
        return 0
    fn = registry[args.job]
    spark = SparkSession.builder.appName(f"civicflow-{args.job}").getOrCreate()
    kwargs = _job_params(fn, args.param)
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    if args.every and "every" in inspect.signature(fn).parameters:
        fn(spark, args.tables, every=args.every, **kwargs).awaitTermination()
        return 0
    result = fn(spark, args.tables, **kwargs)
    if not isinstance(result, DataFrame):
        print(result)
    elif args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
