"""Clickstream reports over parsed activity rows.

All of them are declarative aggregations: Spark combines partial counts on the
map side before the shuffle, so a hot product or a crawler visitor costs one
partial row per task, not one row per event. Distinct-visitor counts are
planned by Spark as a two-level aggregation keyed first by (group, visitor),
which spreads a hot group across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import epoch_date, shift_months
from ..schemas import ADD_TO_CART, PAGE_VIEW, PURCHASE

# Size of the HyperLogLog sketches behind the approximate distinct counts, as
# log2 of the register count: 12 gives about 1.6% relative error, 14 about 0.8%.
# The sketches start as exact lists of hashed values and grow only for large
# groups, so small groups are counted (almost) exactly and memory stays small.
HOURLY_VISITORS_LG_K = 12
DAILY_VISITORS_LG_K = 14


def approx_distinct(col: str, lg_k: int) -> Column:
    """Estimated number of distinct values of `col` from a mergeable HLL sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def action_count_columns() -> list[Column]:
    """Counts of rows whose action is exactly purchase, add_to_cart and page_view."""
    a = F.col("action")
    return [
        F.count_if(a == PURCHASE).alias("purchase_count"),
        F.count_if(a == ADD_TO_CART).alias("add_to_cart_count"),
        F.count_if(a == PAGE_VIEW).alias("page_view_count"),
    ]


def report_bucket(hour: Column, shift: int | None = 1) -> Column:
    """The daily report's date bucket: the UTC date of the hour moved `shift` months
    ahead with the month-end rule. `shift=None` keeps the epoch hour itself."""
    if shift is None:
        return hour
    return shift_months(epoch_date(hour), shift)


def project_activity(activity: DataFrame, shift: int | None = 1, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Activity rows on the report's bucket, in report column order (page before visitor)."""
    keep = [c for c in keep if c in activity.columns]
    return activity.select(
        *keep,
        report_bucket(F.col("timestamp_hour"), shift).alias("timestamp_hour"),
        "referrer",
        "action",
        "prevPage",
        "page",
        "visitor",
        "product",
    )


def action_counts(activity: DataFrame, keys: Sequence[str] = ("product", "timestamp_hour")) -> DataFrame:
    """Purchase, cart-add and page-view counts per group. Other actions still form a group."""
    return activity.groupBy(*keys).agg(*action_count_columns())


def product_activity(activity: DataFrame, shift: int | None = 1) -> DataFrame:
    """Daily counts per product, dated `shift` months ahead (hourly when `shift=None`)."""
    return action_counts(project_activity(activity, shift, keep=()))


def unique_visitors(
    activity: DataFrame,
    keys: Sequence[str] = ("product", "timestamp_hour"),
    approx: bool = False,
    lg_k: int = HOURLY_VISITORS_LG_K,
    name: str = "unique_visitors",
) -> DataFrame:
    """Distinct visitor strings per group; `approx=True` merges bounded-size HLL
    sketches instead of shuffling every distinct (group, visitor) pair."""
    v = approx_distinct("visitor", lg_k) if approx else F.count_distinct("visitor")
    return activity.groupBy(*keys).agg(v.alias(name))


def product_activity_with_visitors(activity: DataFrame, keys: Sequence[str] = ("product", "timestamp_hour")) -> DataFrame:
    """Action counts and distinct visitors per group in one aggregation."""
    return activity.groupBy(*keys).agg(*action_count_columns(), F.count_distinct("visitor").alias("unique_visitors"))


def daily_unique_visitors(activity: DataFrame, shift: int = 1) -> DataFrame:
    """Distinct visitors per product and report day (dated `shift` months ahead)."""
    return unique_visitors(project_activity(activity, shift, keep=()))


def with_event_date(activity: DataFrame) -> DataFrame:
    """Add the unshifted UTC date of the activity hour as `event_date`."""
    return activity.withColumn("event_date", epoch_date(F.col("timestamp_hour")))


def activity_by_referrer(activity: DataFrame) -> DataFrame:
    """Lines and action counts per referrer and UTC day."""
    return with_event_date(activity).groupBy("referrer", "event_date").agg(F.count(F.lit(1)).alias("lines"), *action_count_columns())


def page_transitions(activity: DataFrame) -> DataFrame:
    """Moves from a previous page to a page, with distinct visitors per move."""
    return (
        activity.where(F.col("prevPage") != "")
        .groupBy("prevPage", "page")
        .agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("visitor").alias("visitors"))
    )


def conversion_rates(activity: DataFrame, key: str) -> DataFrame:
    """Views, cart adds and purchases per `key` value over all time, with cart and
    purchase rates per view (NULL without views)."""
    counts = action_counts(activity, [key])
    views = F.col("page_view_count")

    def rate(c: str) -> Column:
        return F.when(views != 0, F.col(c).cast("double") / views.cast("double"))

    return counts.select(
        key,
        "page_view_count",
        "add_to_cart_count",
        "purchase_count",
        rate("add_to_cart_count").alias("cart_rate"),
        rate("purchase_count").alias("purchase_rate"),
    )


def product_conversion_rates(activity: DataFrame) -> DataFrame:
    """Views, cart adds and purchases per product over all time, with rates per view."""
    return conversion_rates(activity, "product")


def referrer_conversion_rates(activity: DataFrame) -> DataFrame:
    """Views, cart adds and purchases per traffic source over all time, with rates per view."""
    return conversion_rates(activity, "referrer")


def top_products_daily(activity: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day, the products ranked in the top `k` by purchases, ties kept.

    Purchases are counted per (day, product) first, so the ranking window only
    sees one row per product and day.
    """
    counts = (
        with_event_date(activity.where(F.col("action") == PURCHASE))
        .groupBy("event_date", "product")
        .agg(F.count(F.lit(1)).alias("purchase_count"))
    )
    w = Window.partitionBy("event_date").orderBy(F.desc("purchase_count"))
    return counts.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)


def visitor_activity_counts(activity: DataFrame) -> DataFrame:
    """Per visitor: lines, action counts, distinct products, first and last hour."""
    return activity.groupBy("visitor").agg(
        F.count(F.lit(1)).alias("lines"),
        *action_count_columns(),
        F.count_distinct("product").alias("products"),
        F.min("timestamp_hour").alias("first_hour"),
        F.max("timestamp_hour").alias("last_hour"),
    )


def approx_daily_visitors(activity: DataFrame, lg_k: int = DAILY_VISITORS_LG_K) -> DataFrame:
    """Exact lines and estimated distinct visitors per UTC day of the whole site."""
    return (
        with_event_date(activity)
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("lines"), approx_distinct("visitor", lg_k).alias("visitors"))
    )


def abandoned_carts(activity: DataFrame) -> DataFrame:
    """Visitors' products whose last cart event is an addition, with its time and all additions.

    Needs `timestamp_ms` and `line_id`; the greater line_id is the later event at the same time."""
    cart = activity.where(F.col("action").isin("add_to_cart", "remove_from_cart", "purchase"))
    last = F.max(F.struct("timestamp_ms", "line_id", "action"))
    pairs = cart.groupBy("visitor", "product").agg(last.alias("last"), F.count_if(F.col("action") == "add_to_cart").alias("add_to_cart_count"))
    return pairs.where("last.action = 'add_to_cart'").select("visitor", "product", F.col("last.timestamp_ms").alias("added_ms"), "add_to_cart_count")


def visitor_retention(activity: DataFrame) -> DataFrame:
    """Per week of first visits and week after it, how many of those visitors were there again.

    Weeks start on Monday (UTC). Activity is reduced to visitors' weeks before the visitors are counted."""
    day = epoch_date(F.col("timestamp_hour"))
    weeks = activity.select("visitor", F.date_trunc("week", day).cast("date").alias("week")).distinct()
    seen = weeks.groupBy("visitor").agg(F.min("week").alias("first_week"), F.collect_list("week").alias("weeks"))
    later = seen.select("first_week", F.explode("weeks").alias("week")).groupBy("first_week", "week").agg(F.count(F.lit(1)).alias("visitors"))
    cohorts = later.where("week = first_week").select("first_week", F.col("visitors").alias("cohort_size"))
    return later.join(cohorts, "first_week").select(
        "first_week", (F.date_diff("week", "first_week") / 7).cast("int").alias("weeks_later"), "cohort_size", "visitors",
        (F.col("visitors") / F.col("cohort_size")).alias("retention"),
    )
