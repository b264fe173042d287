"""Run one job from the command line.

    python -m quiver recording_jobs.ingest_recordings /data/tables --show 20
    python -m quiver cell_jobs.apply_cell_mutations /data/tables --out /data/cells-now

The job is ``<module>.<function>`` of ``quiver.plans``; ``--param name=value``
sets one of its keyword arguments (integers are passed as numbers). The result
is either written as Parquet to ``--out`` or its first ``--show`` rows are
printed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quiver", description="Run a quiver job over a folder of input tables.")
    parser.add_argument("job", help="<module>.<function> in quiver.plans, e.g. record_jobs.sample_range")
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--param", action="append", default=[], help="keyword argument of the job, name=value")
    args = parser.parse_args(argv)
    params = {}
    for item in args.param:
        name, _, value = item.partition("=")
        params[name] = int(value) if value.lstrip("-").isdigit() else value

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"quiver.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"quiver {args.job}").getOrCreate()
    result = job(spark, args.data_dir, **params)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
