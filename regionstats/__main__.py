"""Run one job over a folder of tables and write its result.

    python -m regionstats JOB TABLES_DIR OUTPUT [--format parquet|csv]
    python -m regionstats --list
"""

from __future__ import annotations

import argparse
import inspect

from regionstats import plans
from regionstats.plans import (audits, classes, exports, ingest, population, rates, shapes,
                               state_map, world_map)
from regionstats.session import get_session
from regionstats.sources.csv import write_csv

MODULES = (rates, audits, ingest, population, shapes, state_map, world_map, classes, exports)


def jobs() -> dict:
    """Every ``*_from_tables`` job of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_from_tables") and fn.__module__ == module.__name__:
                found[name.removesuffix("_from_tables")] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="regionstats", description=plans.__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    spark = get_session()
    df = available[args.job](spark, args.tables_dir)
    if args.format == "csv":
        write_csv(df, args.output)
    else:
        df.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
