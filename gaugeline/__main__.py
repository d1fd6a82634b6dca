"""Run one batch job and write its result as Parquet.

    python -m gaugeline live.live_rollup_job /data/telemetry /data/out/rollups
    spark-submit --py-files gaugeline.zip -m gaugeline table.table_ingest_job /data/telemetry /data/out/docs

The job is named as ``<plans module>.<function>``; it reads the tables
under the given folder and its result is written to the output folder.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gaugeline", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="plans module and function, such as live.live_rollup_job")
    parser.add_argument("base", help="folder holding the tables as <name>.parquet")
    parser.add_argument("out", help="folder to write the result to")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"gaugeline.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"gaugeline {args.job}").getOrCreate()
    job(spark, args.base).write.parquet(args.out)


if __name__ == "__main__":
    main()
