"""Run one job from the command line.

    python -m curbside JOB DATA_DIR [--show N | --write PATH]
    python -m curbside --list

A job is any public function of a ``curbside.plans`` module that takes
``(spark, data_dir)`` and returns a DataFrame; a ``_job`` at the end of its
name is left out. The session comes from ``SparkSession.builder``, so
``spark-submit`` settings apply.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from curbside import plans


def jobs() -> dict[str, object]:
    """Every job function by name."""
    found = {}
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            if list(signature.parameters) == ["spark", "data_dir"] and signature.return_annotation == "DataFrame":
                found[name.removesuffix("_job")] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m curbside", description="Run one curbside job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the summons_<extract>.parquet tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--write", help="write the result as Parquet here instead of showing it")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(available))
        return
    if args.job not in available or not args.data_dir:
        parser.error(f"give a job name and a data folder; jobs: {', '.join(available)}")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"curbside {args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
