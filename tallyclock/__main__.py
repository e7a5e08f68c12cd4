"""Run one named result from the command line and write it as Parquet.

    python -m tallyclock daily_attendance_report /data/attendance /out/daily_report
    python -m tallyclock monthly_attendance_grid /data/attendance /out/grid --param start=2025-05-01 --param end=2025-05-31
    python -m tallyclock --list

The session comes from ``SparkSession.builder.getOrCreate()``, so
``spark-submit`` settings apply.
"""

from __future__ import annotations

import argparse

from . import runs


def _run_names() -> list[str]:
    names = []
    for attr in dir(runs):
        if attr.endswith("_run") and callable(getattr(runs, attr)):
            names.append(attr[: -len("_run")])
    return sorted(names)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tallyclock", description=__doc__.splitlines()[0])
    parser.add_argument("name", nargs="?", help="named result, e.g. daily_attendance_report")
    parser.add_argument("base_dir", nargs="?", help="folder holding the six input tables")
    parser.add_argument("out", nargs="?", help="where to write the result (Parquet, replaced)")
    parser.add_argument("--param", action="append", default=[], help="keyword parameter, key=value")
    parser.add_argument("--list", action="store_true", help="list the named results")
    args = parser.parse_args(argv)
    if args.list or not args.name:
        print("\n".join(_run_names()))
        return
    if not (args.base_dir and args.out):
        parser.error("name, base_dir and out are required")
    fn = getattr(runs, f"{args.name}_run", None)
    if fn is None:
        parser.error(f"unknown result {args.name!r}; see --list")
    params = dict(p.split("=", 1) for p in args.param)
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tallyclock {args.name}").getOrCreate()
    fn(spark, args.base_dir, **params).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
