"""Run one job from the command line and write its result as Parquet.

    python -m starmart --list
    spark-submit --py-files starmart.zip --conf spark.checkpoint.dir=<shared folder> \
        starmart/__main__.py monthly_kpis <tables_dir> <out_dir>
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from starmart import jobs


def available_jobs() -> dict:
    """Public functions of ``starmart.jobs`` taking (spark, tables_dir)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starmart", description="Run a starmart job and write its result.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the stored tables as <name>.parquet")
    parser.add_argument("out_dir", nargs="?", help="new folder for the result (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--append-csv", nargs=2, metavar=("CSV", "FACTS"), help="load CSV files into a stored fact table")
    args = parser.parse_args(argv)
    if args.append_csv:
        spark = SparkSession.builder.appName("starmart-append-csv").getOrCreate()
        jobs.append_csv_files(spark, *args.append_csv).show(truncate=False)
        return
    available = available_jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    if args.job not in available or not args.tables_dir or not args.out_dir:
        parser.error("give a known job, a tables folder and an output folder")
    spark = SparkSession.builder.appName(f"starmart-{args.job}").getOrCreate()
    available[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.out_dir)


if __name__ == "__main__":
    main()
