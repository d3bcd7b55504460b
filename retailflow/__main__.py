"""Run one job from the command line and save its result as Parquet.

    python -m retailflow plans.sales:sales_gold_totals /data/retail /data/out/gold

The job is ``<module>:<function>`` under ``retailflow``, a function of
(spark, folder of the source tables) returning a DataFrame.  The session
comes from ``SparkSession.builder`` (so ``spark-submit`` settings apply);
without a master setting it runs locally.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark import SparkConf
from pyspark.sql import SparkSession

from .session import configure


def resolve(job: str):
    module, _, name = job.partition(":")
    if not name:
        raise SystemExit("job must look like <module>:<function>, e.g. plans.sales:sales_gold_totals")
    return getattr(importlib.import_module(f"retailflow.{module}"), name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m retailflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>:<function>, e.g. plans.sales:sales_gold_totals")
    parser.add_argument("tables", help="folder holding <table>.parquet source tables")
    parser.add_argument("output", help="folder to write the result to (must not exist)")
    args = parser.parse_args(argv)
    fn = resolve(args.job)
    spark = SparkSession.getActiveSession()
    if spark is None:
        builder = SparkSession.builder.appName(f"retailflow {args.job}")
        if not SparkConf().contains("spark.master"):
            builder = builder.master("local[*]").config("spark.ui.enabled", "false")
        spark = builder.getOrCreate()
    configure(spark)
    fn(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
