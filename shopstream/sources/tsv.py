"""Tab-separated text sink: rows appended as unquoted lines."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger("shopstream")

_BREAKS = "[\t\r\n]"


def _text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def tsv_line(columns: Sequence[str]) -> Column:
    """The values joined by single tabs, NULL written as empty, no quoting."""
    return F.concat_ws("\t", *[_text(c) for c in columns])


def has_break(columns: Sequence[str]) -> Column:
    """True when any value holds a tab, carriage return or line feed."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | _text(c).rlike(_BREAKS)
    return cond


def append_tsv(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Append the rows of `df` to the text folder `path`, one tab-joined line each.

    Rows whose values contain a tab or a line break cannot be written without
    corrupting the file; they are left out, counted during the write, and returned
    (lazily) for inspection. Earlier content of the folder is kept.
    """
    cols = list(columns or df.columns)
    flagged = df.withColumn("_bad", has_break(cols))
    seen = Observation()
    counted = flagged.observe(seen, F.count_if("_bad").alias("rejected"))
    counted.where(~F.col("_bad")).select(tsv_line(cols).alias("value")).write.mode("append").text(path)
    rejected = seen.get.get("rejected", 0)
    if rejected:
        log.warning("%s: %d rows not written (tab or line break in a value)", path, rejected)
    return flagged.where(F.col("_bad")).drop("_bad")
