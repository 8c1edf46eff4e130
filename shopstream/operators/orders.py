"""Merging received order lines into staged older orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import ORDER_FIELDS

# Columns compared, in order, when versions tie on load date, source and line.
TIE_ORDER = ("header_purchase_date", "order_date") + tuple(
    c for c in ORDER_FIELDS if c not in ("order_number", "header_purchase_date", "order_date", "dt")
) + ("dt",)


def order_versions(archive: DataFrame, current: DataFrame) -> DataFrame:
    """All versions of every order: archive rows (source 'archive', no line_id)
    and parsed current rows without header lines (source 'lines')."""
    cols = [F.col(c).cast("string").alias(c) for c in ORDER_FIELDS]
    old = archive.select(*cols, F.lit(None).cast("long").alias("line_id"), F.lit("archive").alias("source"))
    new = current.where(F.col("order_number") != "order_number").select(*cols, F.col("line_id").cast("long"), F.lit("lines").alias("source"))
    return old.unionByName(new)


def current_order_versions(archive: DataFrame, current: DataFrame) -> DataFrame:
    """One current version per order number: greatest `dt` (NULL least), then a
    received line over an archive row, then the greater line_id.

    Versions still tied (the archive reuses some order numbers without a load
    date) are decided by the later purchase date, then the later order date,
    then the greater remaining values, so the result is deterministic.

    The choice is a `max` over a struct whose leading fields encode that order,
    so Spark combines candidates on the map side and a hot order number costs
    one partial row per task.
    """
    return _newest(order_versions(archive, current), "order_number")


def _newest(versions: DataFrame, *keys: str) -> DataFrame:
    key = F.struct(
        F.col("dt").isNotNull().alias("has_dt"),
        F.coalesce(F.col("dt"), F.lit("")).alias("dt_key"),
        (F.col("source") == "lines").alias("is_line"),
        F.coalesce(F.col("line_id"), F.lit(-1)).alias("line_key"),
        *[F.col(c) for c in TIE_ORDER],
        F.col("source"),
    )
    best = versions.groupBy(*keys).agg(F.max(key).alias("_best"))
    return best.select("order_number", *[F.col(f"_best.{c}").alias(c) for c in ORDER_FIELDS if c != "order_number"], F.col("_best.source").alias("source"))


def order_history(archive: DataFrame, current: DataFrame) -> DataFrame:
    """Every version of each order with the load dates between which it held: from `valid_from` up to, but not
    including, `valid_to`, which is NULL for the version that `is_current`.

    Of several versions with the same `dt`, the one that `current_order_versions` prefers counts. A
    version that repeats the one before it makes no row. An order has at most one row per load here, so its
    versions fit one task however often it was sent.
    """
    columns = [c for c in ORDER_FIELDS if c != "dt"]
    by_load = Window.partitionBy("order_number").orderBy("dt")  # NULL first
    content = F.struct(*columns)
    versions = _newest(order_versions(archive, current), "order_number", "dt")
    changes = versions.withColumn("repeats", content.eqNullSafe(F.lag(content).over(by_load))).where("NOT repeats")
    # Only an order's first version can lack a load date, so the next one always has it.
    changes = changes.withColumn("valid_to", F.lead("dt").over(by_load))
    return changes.select(*columns, F.col("dt").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))
