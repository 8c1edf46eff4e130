"""Small builders for hand-made test inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.schemas import LINE_SCHEMA

TAB = "\t"


def line_table(spark: SparkSession, lines: list[str], file_name: str = "test/file-0.tsv", start: int = 1) -> DataFrame:
    """A line table with consecutive line_ids."""
    rows = [(start + i, file_name, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def tsv(*fields: str) -> str:
    return TAB.join(fields)
