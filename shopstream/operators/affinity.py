"""Products that the same visitors look at."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import broadcast_if_small, checkpoint_root

BEST = 10
# A visitor's products are paired in portions of this many, each in a task of its own.
PRODUCTS_PER_TASK = 1_000
# The numbers of so many products, a few megabytes, are sent to all executors. Those of a larger catalogue are joined by a shuffle.
BROADCAST_PRODUCTS = 100_000


def common_products(rows: DataFrame, products_per_task: int) -> DataFrame:
    """Two different products `a` and `b` for every visitor who saw both, from rows divided by visitor."""
    few, many = rows.where(F.col("n") <= products_per_task), rows.where(F.col("n") > products_per_task)
    pairs = few.select("visitor", F.col("id").alias("a")).join(few.select("visitor", F.col("id").alias("b")), "visitor")
    portions = F.ceil(F.col("n") / products_per_task).cast("int")
    left = many.select("visitor", F.pmod(F.xxhash64("id"), portions).cast("int").alias("portion"), F.col("id").alias("a"))
    right = many.select("visitor", F.explode(F.sequence(F.lit(0), portions - 1)).alias("portion"), F.col("id").alias("b"))
    # Without a shuffle of their own, a visitor's portions would stay in one task. With an explicit number of partitions, adaptive
    # execution doesn't merge them again: they are small before they are paired.
    spark = rows.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    left, right = (side.repartition(tasks, "visitor", "portion") for side in (left, right))
    return pairs.select("a", "b").union(left.join(right, ["visitor", "portion"]).select("a", "b")).where("a < b")


def product_affinity(activity: DataFrame, best: int = BEST, products_per_task: int = PRODUCTS_PER_TASK) -> DataFrame:
    """For every product, the `best` other products most often seen by the same visitors, ties kept.

    `similarity` is the share of visitors who saw both among those who saw at least one of the two. Only
    products with a common visitor are compared, so most pairs of a large catalogue are never formed.

    The log is first reduced to which visitor saw which product, with a number for each product in place of its
    name. These rows are divided by visitor once and kept on disk until the result is saved, so they are paired where they are.
    Pairs are counted inside each task before they are shuffled. A visitor who saw very
    many products, such as a crawler, is divided: portions of the products meet all of them in different tasks.
    """
    checkpoint_root(activity.sparkSession)
    seen = activity.select("visitor", "product").distinct().checkpoint()
    products = seen.groupBy("product").agg(F.count(F.lit(1)).alias("visitors"))
    products = products.select(F.monotonically_increasing_id().alias("id"), "product", "visitors").checkpoint()
    numbers = broadcast_if_small(products.select("product", "id"), BROADCAST_PRODUCTS)
    rows = seen.join(numbers, "product").select("visitor", "id", F.count(F.lit(1)).over(Window.partitionBy("visitor")).alias("n"))
    rows = rows.where("n > 1").persist(StorageLevel.DISK_ONLY)
    # Kept before they are used: the sides of the joins would otherwise compute them at the same time.
    rows.count()
    shared = common_products(rows, products_per_task).groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_visitors"))
    both_ways = shared.select("shared_visitors", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair"))
    sides = [products.select(F.col("id").alias(i), F.col("product").alias(p), F.col("visitors").alias(v)) for i, p, v in (("a", "product", "own"), ("b", "other_product", "other"))]
    pairs = both_ways.select("shared_visitors", "pair.a", "pair.b").join(sides[0], "a").join(sides[1], "b")
    either = F.col("own") + F.col("other") - F.col("shared_visitors")
    # With 19 decimals, different fractions of up to a billion visitors stay different.
    exact = F.col("shared_visitors").cast("decimal(18,0)") / either.cast("decimal(18,0)")
    by_similarity = Window.partitionBy("a").orderBy(F.desc("exact"))
    ranked = pairs.withColumn("exact", exact).withColumn("rank", F.rank().over(by_similarity)).where(F.col("rank") <= best)
    result = ranked.select("product", "other_product", "shared_visitors", (F.col("shared_visitors") / either).alias("similarity"), "rank").checkpoint()
    rows.unpersist()
    return result
