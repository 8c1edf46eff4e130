"""Parquet sinks and sources: safely replacing writes, schema-merging reads, staging."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

# Entry names a Spark dataset folder may hold: data files, commit markers,
# checksums and partition folders.
_DATASET_ENTRY = re.compile(r"^(part-.*|_SUCCESS|_temporary|_spark_metadata|_committed_.*|_started_.*|\..*\.crc|[^=/]+=.*)$")


# Entries of the datasets that this process wrote. Only these does it delete when they are replaced.
_own: dict[str, set[str]] = {}


def _file_system(spark: SparkSession, path: str):
    """The path as Hadoop knows it, and its file system."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _entries(fs, folder) -> set[str] | None:
    """Names in a folder, or None for a file."""
    return {s.getPath().getName() for s in fs.listStatus(folder)} if fs.getFileStatus(folder).isDirectory() else None


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write `df` as a Parquet dataset at `path`, replacing an earlier dataset there.

    The new version is first written completely beside the old one, as `.<name>.new-<id>`, and then
    takes its place by renaming. A write that fails or is stopped leaves the old version as it was, and `df`
    may read the dataset that it replaces. The old version is deleted if this process wrote it; otherwise it
    stays beside the new one, as `.<name>.replaced-<id>`, for its owner to remove.

    Only a folder that holds nothing but an earlier Spark dataset is replaced; with any other content
    the write fails.
    """
    spark = df.sparkSession
    target, fs = _file_system(spark, path)
    old = _entries(fs, target) if fs.exists(target) else set()
    if old is None or not all(map(_DATASET_ENTRY.match, old)):
        raise FileExistsError(f"{path} holds files that are not a Spark dataset; refusing to replace it")
    version = uuid.uuid4().hex[:12]
    new, aside = (_file_system(spark, f"{target.getParent()}/.{target.getName()}.{state}-{version}")[0] for state in ("new", "replaced"))
    w = df.write.partitionBy(*partition_by) if partition_by else df.write
    try:
        w.parquet(new.toString())
        replaces = fs.exists(target)
        if replaces and not fs.rename(target, aside):
            raise OSError(f"cannot move the old version of {path}")
        if not fs.rename(new, target):
            if replaces:
                fs.rename(aside, target)
            raise OSError(f"cannot move the new version to {path}")
    except BaseException:
        fs.delete(new, True)
        raise
    spark.catalog.refreshByPath(path)
    if replaces and _own.get(path) == old:
        fs.delete(aside, True)
    _own[path] = _entries(fs, target)


def read_parquet_merged(spark: SparkSession, *paths: str) -> DataFrame:
    """Read Parquet files under the union of their schemas; columns match by name
    and a column a file lacks reads as NULL. Conflicting types raise an error."""
    return spark.read.option("mergeSchema", "true").parquet(*paths)


def stage_table(df: DataFrame, path: str, view: str | None = None) -> DataFrame:
    """Land `df` as Parquet at `path` (replacing an earlier dataset there), read it
    back and optionally expose it to SQL as the temporary view `view`.

    `df` may read the dataset that it replaces, for example to merge new rows into it.
    """
    write_parquet(df, path)
    staged = df.sparkSession.read.parquet(path)
    if view:
        staged.createOrReplaceTempView(view)
    return staged
