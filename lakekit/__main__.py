"""Run one job from the command line.

    python -m lakekit sales.segment_type_totals /data/lake --out /data/out/totals --format parquet
    python -m lakekit cdc.change_op_counts /data/lake --show 20

The job is ``<module>.<function>`` under ``lakekit.plans``; it receives the
session and the data folder.  The result is written to ``--out`` (Parquet by
default, or CSV with header) and/or shown.  Without ``--master`` the session
comes from ``spark-submit`` / the environment.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession

from lakekit.session import BASE_CONF


def resolve_job(name: str):
    module_name, _, func_name = name.rpartition(".")
    if not module_name:
        raise SystemExit(f"job must be <module>.<function>, got {name!r}")
    module = importlib.import_module(f"lakekit.plans.{module_name}")
    job = getattr(module, func_name, None)
    if not callable(job):
        raise SystemExit(f"no job {func_name!r} in lakekit.plans.{module_name}")
    return job


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lakekit", description="Run a lakekit job over a folder of Parquet tables.")
    parser.add_argument("job", help="<module>.<function> under lakekit.plans, e.g. cdc.cdc_upsert")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)

    job = resolve_job(args.job)
    builder = SparkSession.builder.appName(f"lakekit {args.job}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", "true").csv(args.out)
        else:
            writer.parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
