"""shopstream: retail clickstream and customer analytics on Spark DataFrames.

Subpackages:
  functions  column expressions (field splitting, time buckets, flags, draws)
  sources    line tables, feed parsers, Parquet staging, TSV export
  operators  reports and transformations over parsed DataFrames
  plans      runnable jobs over a folder of input tables
  streaming  incremental and streaming forms of the jobs
"""

__version__ = "0.1.0"
