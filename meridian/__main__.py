"""Run one job from the command line.

    python -m meridian list
    python -m meridian <job> <tables_folder> [--out PATH] [--rows N]

``<job>`` is a job name from ``meridian.plans`` (for example ``route_summary`` or
``pagerank_highest``).  The result is shown, or written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from .plans import flights, graph, ingest, places, players

MODULES = [flights, places, graph, players, ingest]


def jobs() -> dict:
    """Every public ``job(spark, tables)`` function of the plans modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            names = [p.name for p in params[:2]]
            extra_defaults = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names == ["spark", "tables"] and extra_defaults and str(sig.return_annotation) == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m meridian")
    parser.add_argument("job")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.tables:
        parser.error(f"unknown job or missing tables folder; try: {parser.prog} list")
    spark = SparkSession.builder.appName(f"meridian-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
