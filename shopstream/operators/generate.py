"""Synthetic clickstream generation as a distributed Spark job.

Rows come from `spark.range`, so any number of events is generated in
parallel. Every random choice is a hash of (seed, column, event number), which
makes the output independent of partitioning. Times advance in fixed bursts
derived from the event number, so no running sum over all rows is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.draws import uniform_int
from ..schemas import ADD_TO_CART, PAGE_VIEW, PURCHASE
from .sampling import draw_from_catalogue

# The referrer whose visitors arrive from another page of the site.
INTERNAL = "Internal"
# Default generation settings: visitor and page domains, event-time speed-up,
# events per burst and the wall-clock gap between bursts.
VISITORS = 1_000_000
PAGES = 15
TIME_MULTIPLIER = 480
BURST = 50
GAP_MS = 750
# Action draw: r uniform in 1..ACTION_RANGE; event i is a purchase when i mod r is 0,
# a cart add when it is 1, and a page view otherwise.
ACTION_RANGE = 200
# Events generated per task unless the caller sets the partition count.
ROWS_PER_PARTITION = 2_000_000
# Default first event time: 2024-03-01 00:00:00 UTC.
DEFAULT_START_MS = 1_709_251_200_000


def generate_clickstream(
    spark: SparkSession,
    records: int,
    products: DataFrame,
    referrers: DataFrame,
    *,
    seed: int,
    start_ms: int,
    visitors: int = VISITORS,
    pages: int = PAGES,
    time_multiplier: int = TIME_MULTIPLIER,
    burst: int = BURST,
    gap_ms: int = GAP_MS,
    num_partitions: int | None = None,
) -> DataFrame:
    """`records` synthetic activity events numbered 1..records (`event_no`).

    `products` and `referrers` are catalogues with `line_no` and `entry`;
    entries are drawn uniformly over their lines. Without `num_partitions`, about
    `ROWS_PER_PARTITION` events are generated per task.
    """
    if records < 0:
        raise ValueError("records must be >= 0")
    i = F.col("event_no")
    if num_partitions is None:
        num_partitions = max(spark.sparkContext.defaultParallelism, -(-records // ROWS_PER_PARTITION))
    base = spark.range(1, records + 1, numPartitions=num_partitions).withColumnRenamed("id", "event_no")
    step = F.lit(int(gap_ms) * int(time_multiplier)).cast("long")
    r = uniform_int(seed, "action", i, ACTION_RANGE) + 1
    m = i % r
    events = base.select(
        "event_no",
        (F.lit(int(start_ms)).cast("long") + F.floor((i - 1) / int(burst)).cast("long") * step).alias("timestamp_ms"),
        F.when(m == 0, F.lit(PURCHASE)).when(m == 1, F.lit(ADD_TO_CART)).otherwise(F.lit(PAGE_VIEW)).alias("action"),
        F.concat(F.lit("Page-"), uniform_int(seed, "prevPage", i, pages).cast("string")).alias("_prev"),
        F.concat(F.lit("Visitor-"), uniform_int(seed, "visitor", i, visitors).cast("string")).alias("visitor"),
        F.concat(F.lit("Page-"), uniform_int(seed, "page", i, pages).cast("string")).alias("page"),
    )
    events = draw_from_catalogue(events, referrers, "referrer", seed, key="event_no")
    events = draw_from_catalogue(events, products, "product", seed, key="event_no")
    prev = F.when(F.col("referrer") == INTERNAL, F.col("_prev")).otherwise(F.lit(""))
    return events.select("event_no", "timestamp_ms", "referrer", "action", prev.alias("prevPage"), "visitor", "page", "product")
