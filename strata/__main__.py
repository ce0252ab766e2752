"""Command line: list the jobs, or run one and store its result as Parquet.

    python -m strata list
    python -m strata run hires_by_quarter --input /data/raw --output /data/out/q2021 --year 2021

``--input`` is the folder holding ``<table>.parquet``.  On a cluster submit
with ``spark-submit -m strata ...`` or set ``--master``; the session settings
of :func:`strata.session.build_session` apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable
from datetime import datetime

from strata.plans import deliveries, gold_sql, hiring, history, labels, layout, pipeline, quality, reports, summaries
from strata.session import build_session

_MODULES = (hiring, reports, quality, pipeline, gold_sql, history, deliveries, labels, summaries, layout)


def jobs() -> dict[str, Callable]:
    """Every public function of the plans taking (spark, base_dir, ...)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def _parse(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="python -m strata", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("--input", required=True, help="folder holding <table>.parquet")
    run.add_argument("--output", help="Parquet folder for the result (default: print 20 rows)")
    run.add_argument("--year", type=int)
    run.add_argument("--as-of", help="ISO instant after which hire times count as future")
    run.add_argument("--master", help="Spark master, for example local[8]")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = _parse(sys.argv[1:] if argv is None else argv)
    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            summary = (inspect.getdoc(fn) or "").splitlines()[0] if inspect.getdoc(fn) else ""
            print(f"{name:40s} {summary}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; see 'python -m strata list'", file=sys.stderr)
        return 2
    fn = available[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.year is not None and "year" in params:
        kwargs["year"] = args.year
    if args.as_of and "as_of" in params:
        kwargs["as_of"] = datetime.fromisoformat(args.as_of.replace("Z", "+00:00"))
    spark = build_session(args.master)
    result = fn(spark, args.input, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
