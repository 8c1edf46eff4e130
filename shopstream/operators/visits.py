"""Visits and purchases followed along each visitor's activity.

Activity is skewed: a crawler can hold a large part of the log. A visitor's rows are therefore cut
into time ranges that different tasks work on, and only what a range hands on to the next ones (its
last referrer, or the ends of its visits) is brought together per visitor. That is one or two
rows per visitor and hour, however many rows the visitor has.

Rows are ordered by their full time, then `line_id`, so late lines take their place by time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import MS_PER_HOUR
from ..schemas import PURCHASE
from .activity import action_count_columns

INTERNAL = "Internal"
SESSION_GAP_MS = MS_PER_HOUR // 2
# Width of the time ranges that a visitor's rows are cut into.
RANGE_MS = MS_PER_HOUR

_LARGEST = 2**63 - 1


def time_range(range_ms: int) -> Column:
    """The time range that a row falls into."""
    return F.expr(f"timestamp_ms div {int(range_ms)}").alias("range")


def elapsed(later: Column, earlier: Column) -> Column:
    """Milliseconds between two times, at most the largest 64-bit integer."""
    return F.when(earlier.isNotNull(), F.coalesce(F.try_subtract(later, earlier), F.lit(_LARGEST)))


def purchase_attribution(activity: DataFrame, range_ms: int = RANGE_MS) -> DataFrame:
    """Every purchase with the outside referrer that last brought its visitor to the site.

    That is the referrer of the visitor's last row up to the purchase, itself included, whose referrer isn't
    `Internal`. `touch_line_id` is that row, and `touch_age_ms` how long before the purchase it was;
    all three are NULL without such a row. Needs `timestamp_ms` and `line_id`.
    """
    outside = F.col("referrer") != INTERNAL
    touch = F.when(outside, F.struct("timestamp_ms", "line_id", "referrer")).alias("touch")
    rows = activity.where(outside | (F.col("action") == PURCHASE)).select(
        "visitor", time_range(range_ms), "timestamp_ms", "line_id", "product", (F.col("action") == PURCHASE).alias("bought"), touch
    )
    # The greatest touch is the last one, since touches are compared by time and line_id.
    last = rows.groupBy("visitor", "range").agg(F.max("touch").alias("touch"))
    earlier = Window.partitionBy("visitor").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("visitor", "range", F.max("touch").over(earlier).alias("carried"))
    so_far = Window.partitionBy("visitor", "range").orderBy("timestamp_ms", "line_id").rowsBetween(Window.unboundedPreceding, 0)
    within = rows.withColumn("touch", F.max("touch").over(so_far)).where("bought")
    credited = within.join(carried, ["visitor", "range"]).withColumn("touch", F.coalesce("touch", "carried"))
    return credited.select(
        "line_id", "visitor", "product", F.col("touch.referrer").alias("referrer"), F.col("touch.line_id").alias("touch_line_id"),
        elapsed(F.col("timestamp_ms"), F.col("touch.timestamp_ms")).alias("touch_age_ms"),
    )


def visitor_sessions(activity: DataFrame, gap_ms: int = SESSION_GAP_MS, range_ms: int = RANGE_MS) -> DataFrame:
    """Visits: each visitor's rows, divided where more than `gap_ms` pass between two of them.

    One row per visit with its first and last time, its rows, its purchases, cart adds and page views, and
    referrer and page of its first row. Needs `timestamp_ms` and `line_id`.
    """
    counts = ("purchase_count", "add_to_cart_count", "page_view_count")
    rows = activity.select("visitor", time_range(range_ms), "timestamp_ms", "line_id", "action", "referrer", "page")
    in_range = Window.partitionBy("visitor", "range").orderBy("timestamp_ms", "line_id")
    begins = F.coalesce(elapsed(F.col("timestamp_ms"), F.lag("timestamp_ms").over(in_range)) > gap_ms, F.lit(True))
    parts = (
        rows.withColumn("begins", begins.cast("int")).withColumn("part", F.sum("begins").over(in_range))
        .groupBy("visitor", "range", "part")
        .agg(
            F.min("timestamp_ms").alias("session_start"), F.max("timestamp_ms").alias("session_end"), F.count(F.lit(1)).alias("lines"),
            *action_count_columns(), F.min(F.struct("timestamp_ms", "line_id", "referrer", "page")).alias("entry"),
        )
    )
    # A visit can go on in the next range: its parts are joined where the gap between them is short enough.
    in_order = Window.partitionBy("visitor").orderBy("session_start")
    begins = F.coalesce(elapsed(F.col("session_start"), F.lag("session_end").over(in_order)) > gap_ms, F.lit(True))
    visits = parts.withColumn("begins", begins.cast("int")).withColumn("visit", F.sum("begins").over(in_order)).groupBy("visitor", "visit")
    return visits.agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        *[F.sum(c).alias(c) for c in ("lines", *counts)], F.min("entry").alias("entry"),
    ).select("visitor", "session_start", "session_end", "lines", *counts, F.col("entry.referrer").alias("entry_referrer"), F.col("entry.page").alias("entry_page"))
