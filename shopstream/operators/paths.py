"""Paths of three pages through visits, and how often visits that follow one go on to buy.

Most visitors have few rows, which one task follows in order. Only the rows of busy visitors, such as crawlers, are cut into
time ranges that different tasks work on. A range hands on its last row and its last two steps, so an endless visit is shared
by many tasks as well, and these few rows are joined to the others without a further shuffle. The range of all other rows is NULL.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ..schemas import PURCHASE
from ..session import broadcast_if_small, new_work_dir
from ..sources.parquet import stage_table
from .visits import RANGE_MS, SESSION_GAP_MS, elapsed, time_range

# A visitor with more rows is busy.
BUSY_ROWS = 100_000

_RANGE = ("visitor", "range")


def _saved(rows: DataFrame, name: str) -> DataFrame:
    return stage_table(rows, new_work_dir(rows.sparkSession, name))


def _in_range() -> WindowSpec:
    """A visitor's rows within one time range, in order."""
    return Window.partitionBy(*_RANGE).orderBy("at")


def _ranges() -> WindowSpec:
    """A visitor's time ranges, in order."""
    return Window.partitionBy("visitor").orderBy("range")


def _with_handed_on(rows: DataFrame, handed_on: DataFrame) -> DataFrame:
    """`rows` with what their range gets from the ranges before it, or NULL."""
    return rows.join(broadcast_if_small(handed_on.checkpoint()), list(_RANGE), "left")


def rows_in_ranges(activity: DataFrame, gap_ms: int, range_ms: int, busy_rows: int) -> DataFrame:
    """Every row with the number of its `visit` in its range, and whether it `begins` a step: another page, or a new visit."""
    at = F.struct("timestamp_ms", "line_id").alias("at")
    rows = activity.where("visitor IS NOT NULL").select("visitor", time_range(range_ms), at, "page", (F.col("action") == PURCHASE).alias("bought"))
    rows = _saved(rows, "page-rows")
    busy = rows.groupBy("visitor").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > busy_rows)
    busy = broadcast_if_small(busy.checkpoint())
    last = rows.where("range IS NOT NULL").join(busy, "visitor").groupBy(*_RANGE).agg(F.max(F.struct("at", "page")).alias("last"))
    carried = last.select(*_RANGE, F.lag("last").over(_ranges()).alias("carried"))
    rows = rows.join(busy, "visitor", "left").withColumn("range", F.when(F.col("rows").isNotNull(), F.col("range"))).drop("rows")
    before = F.coalesce(F.lag(F.struct("at", "page")).over(_in_range()), F.col("carried"))
    rows = _with_handed_on(rows, carried).withColumn("before", before)
    new_visit = F.coalesce(elapsed(F.col("at.timestamp_ms"), F.col("before.at.timestamp_ms")) > gap_ms, F.lit(True))
    rows = rows.withColumn("new_visit", new_visit.cast("long"))
    rows = rows.withColumn("begins", (F.col("new_visit") == 1) | (F.col("page") != F.col("before.page")))
    rows = rows.withColumn("visit", F.sum("new_visit").over(_in_range()))
    return rows.select(*_RANGE, "at", "page", "bought", "begins", "new_visit", "visit")


def with_visits(rows: DataFrame) -> DataFrame:
    """The rows of all ranges with their visitor's `visit` number."""
    visits = rows.where("range IS NOT NULL").groupBy(*_RANGE).agg(F.sum("new_visit").alias("visits"))
    earlier = visits.select(*_RANGE, (F.sum("visits").over(_ranges()) - F.col("visits")).alias("earlier"))
    visit = F.col("visit") + F.coalesce("earlier", F.lit(0))
    return _with_handed_on(rows, earlier).select(*_RANGE, "at", "page", "bought", "begins", visit.alias("visit"))


def _with_steps_before(steps: DataFrame) -> DataFrame:
    """Every step with the visitor's step before it and the one before that, as `second` and `first`."""
    step = F.struct("at", "page", "visit")
    steps = steps.withColumns({"one": F.lag(step).over(_in_range()), "two": F.lag(step, 2).over(_in_range())})
    last = steps.where("range IS NOT NULL").groupBy(*_RANGE).agg(F.max(F.struct("at", step.alias("step"), "one")).alias("last"))
    # Every range listed has a step, so the two ranges before hold the two steps before.
    nearest = F.lag("last.step").over(_ranges())
    next_nearest = F.coalesce(F.lag("last.one").over(_ranges()), F.lag("last.step", 2).over(_ranges()))
    carried = last.select(*_RANGE, nearest.alias("nearest"), next_nearest.alias("next_nearest"))
    first = F.coalesce("two", F.when(F.col("one").isNotNull(), F.col("nearest")).otherwise(F.col("next_nearest")))
    return _with_handed_on(steps, carried).withColumns({"first": first, "second": F.coalesce("one", "nearest")})


def path_conversion_rates(activity: DataFrame, gap_ms: int = SESSION_GAP_MS, range_ms: int = RANGE_MS, busy_rows: int = BUSY_ROWS) -> DataFrame:
    """Every path of three pages with the visits that follow it and the share of them that buy from its third page on.

    Successive rows of a visit with the same page are one step, and any three successive steps are a path. A visit counts once
    for a path, judged at the path's first occurrence. Needs `timestamp_ms` and `line_id`.
    """
    # Kept as they are divided and sorted, the rows are followed to their visits and their steps with a single shuffle.
    in_ranges = rows_in_ranges(activity, gap_ms, range_ms, busy_rows).persist(StorageLevel.DISK_ONLY)
    in_ranges.count()
    rows = with_visits(in_ranges)
    steps = _with_steps_before(rows.where("begins").select(*_RANGE, "at", "page", "visit"))
    pages = (F.col("first.page").alias("page_1"), F.col("second.page").alias("page_2"), F.col("page").alias("page_3"))
    path = ("page_1", "page_2", "page_3")
    paths = steps.where(F.col("first.visit") == F.col("visit")).select("visitor", "visit", "at", *pages)
    found = paths.groupBy("visitor", "visit", *path).agg(F.min("at").alias("reached"))
    purchases = rows.where("bought").groupBy("visitor", "visit").agg(F.max("at").alias("last_purchase"))
    bought = F.count_if(F.col("last_purchase") >= F.col("reached"))
    out = found.join(purchases, ["visitor", "visit"], "left").groupBy(*path).agg(F.count(F.lit(1)).alias("visits"), bought.alias("buying_visits"))
    out = _saved(out.withColumn("conversion", F.col("buying_visits") / F.col("visits")), "path-rates")
    in_ranges.unpersist()
    return out
