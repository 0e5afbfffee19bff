"""Run one report as a Spark job.

    python -m tessera REPORT DATA_DIR [--out PATH] [--set name=value ...] [--show N]

``REPORT`` is a report function name from ``tessera.plans`` (for example
``largest_daily_range``); ``--set`` passes parameters as JSON values
(``--set k=5 --set state='"TX"' --set years=[1990,2016]``). With ``--out`` the
result is written as Parquet (replacing the target); otherwise the first rows
are printed. Under ``spark-submit`` the session comes from the submit
configuration; run directly, a local session is created.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import lyrics, quiz, ratings, regional, survey, topics, wages, weather
from tessera.sources.tables import write_table
from tessera.streaming import observations as stream_observations

_MODULES = (weather, regional, quiz, ratings, topics, survey, lyrics, wages, stream_observations)


def reports() -> dict:
    """Every report: public functions of (spark, data_dir, ...) that return a DataFrame."""
    found = {}
    for mod in _MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_") or name.startswith("write_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def _parse_settings(pairs: list[str]) -> dict:
    out = {}
    for pair in pairs:
        key, _, raw = pair.partition("=")
        try:
            value = json.loads(raw)
        except json.JSONDecodeError:
            value = raw
        out[key] = tuple(value) if isinstance(value, list) else value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tessera", description="Run one tessera report.")
    parser.add_argument("report", help="report name, or 'list' to print the names")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="report parameter (JSON value)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    known = reports()
    if args.report == "list":
        print("\n".join(sorted(known)))
        return 0
    if args.report not in known or not args.data_dir:
        parser.error(f"unknown report {args.report!r} or missing data_dir; try 'list'")
    spark = SparkSession.getActiveSession() or SparkSession.builder.appName(f"tessera-{args.report}").getOrCreate()
    result = known[args.report](spark, args.data_dir, **_parse_settings(args.set))
    if args.out:
        write_table(result, args.out)
        print(f"wrote {args.out}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
