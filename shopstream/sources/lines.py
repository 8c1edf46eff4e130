"""Raw line tables: one row per text line, with the file it came from.

A line table has the columns `line_id` (position in the log, ascending within a
file), `file_name` and `line`. It can be read from Parquet or scanned from text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` stored as `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def scan_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Scan text files into a line table. Lines end at line feeds alone, so a carriage return stays in its line.

    `line_id` grows with the position in each file (files are split in order and
    ids are assigned per split in order), so it is ascending within a file.
    """
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(paths)
    return df.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line"),
    )
