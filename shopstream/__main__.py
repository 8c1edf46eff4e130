"""Run one job from the command line:

    python -m shopstream product_activity_report /data/tables --output /data/reports/daily

Cluster settings (master, `spark.checkpoint.dir`, ...) come from spark-defaults.conf
or PYSPARK_SUBMIT_ARGS. Without `--output` the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from .plans import jobs
from .sources.parquet import write_parquet


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shopstream", description="Run a shopstream job over a folder of tables.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet (replacing an earlier result)")
    parser.add_argument("--as-of", help="recency instant, yyyy-MM-dd HH:mm:ss (jobs that take one)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"shopstream {args.job}").getOrCreate()
    fn = getattr(jobs, args.job)
    kwargs = {}
    if args.as_of is not None:
        if "as_of" not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} takes no --as-of")
        kwargs["as_of"] = args.as_of
    result = fn(spark, args.tables_dir, **kwargs)
    if args.output:
        write_parquet(result, args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
