"""Run any query over a folder of feed tables and write its result.

    python -m eventide.cli QUERY --tables DIR --out PATH [--format parquet|csv|json]
    python -m eventide.cli --list

The session comes from ``spark-submit`` (or a local one); the checkpoint
folder comes from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from eventide.plans import cards, clicks, extend, fares, fleet, grid, payments, quarantine, rides, text, transactions

MODULES = [cards, clicks, extend, fares, fleet, grid, payments, quarantine, rides, text, transactions]


def registry() -> dict:
    """Every public query function of the plans: name -> function(spark, tables)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("--tables")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    queries = registry()
    if args.list or not args.query:
        print("\n".join(sorted(queries)))
        return
    from eventide.session import build_session

    spark = build_session()
    result = queries[args.query](spark, args.tables)
    result.write.format(args.format).save(args.out)


if __name__ == "__main__":
    main()
