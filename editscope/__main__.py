"""Command-line runner: ``python -m editscope JOB SOURCE_DIR [--out PATH] [--show N]``."""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from editscope.config import RECOMMENDED_CONF
from editscope.plans import batch_layer, dump_jobs, feed_jobs, history_jobs, incremental, serving_jobs, table_jobs
from editscope.sources.textfiles import read_text_splits
from editscope.streaming import feed_streams, serving_stream

MODULES = [dump_jobs, table_jobs, feed_jobs, serving_jobs, history_jobs, incremental, batch_layer, feed_streams, serving_stream]


def jobs() -> dict:
    """Public functions of the job modules that take ``(spark, source_dir)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "source_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="editscope", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--out", help="also write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--raw-dumps", action="store_true",
                        help="SOURCE_DIR holds XML dumps (plain, gzip or bzip2): write all batch outputs below --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    builder = SparkSession.builder.appName(f"editscope-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        if not key.startswith("spark.sql."):
            builder = builder.config(key, value)  # core settings apply when Spark starts here
    spark = builder.getOrCreate()
    given = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql.") and not given.contains(key) and spark.conf.isModifiable(key):
            spark.conf.set(key, value)
    if args.raw_dumps:
        if args.job != "batch_layer_outputs" or not args.out:
            parser.error("--raw-dumps goes with the job batch_layer_outputs and --out")
        lines = read_text_splits(spark, args.source_dir)
        for name, path in batch_layer.run_batch_layer(spark, lines, args.out, block_col="split_start").items():
            print(f"{name:20s} {path}")
        return
    result = available[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
