"""Naming DataFrames for SQL and computing a result once for several consumers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def register_views(**tables: DataFrame) -> None:
    """Expose each DataFrame to `spark.sql` as a temporary view of the given name,
    e.g. `register_views(activity=df, purchase_order_t=orders)`."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


@contextmanager
def cached_result(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Persist `df` while the block runs (for example a preview and a write of the
    same result) and release it afterwards. Lost blocks are recomputed from lineage."""
    kept = df.persist(level)
    try:
        yield kept
    finally:
        kept.unpersist()
