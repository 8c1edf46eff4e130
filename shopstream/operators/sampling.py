"""Reproducible samples and catalogue draws keyed by row identity.

Each row's fate depends on a hash of (seed, row id) alone, so a sample or a
draw is the same at any partitioning and on any cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.draws import uniform_int, uniform_unit
from ..session import DEFAULT_BROADCAST_ROWS


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 0, key: str = "line_id") -> DataFrame:
    """Keep each row independently with probability `fraction`."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.where(uniform_unit(seed, "sample", F.col(key)) < F.lit(float(fraction)))


def index_catalogue(catalogue: DataFrame, order: str = "line_no", value: str = "entry") -> tuple[DataFrame, int]:
    """The catalogue as (`idx` from 0, `value`) plus its size.

    Line numbers that already run 1..n are used directly; otherwise lines are
    numbered in `order`, which needs one task and is meant for small catalogues.
    """
    stats = catalogue.agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(order).alias("distinct"), F.min(order).alias("lo"), F.max(order).alias("hi")
    ).first()
    n = int(stats["n"])
    if n == 0:
        raise ValueError("the catalogue is empty")
    if stats["lo"] == 1 and stats["hi"] == n and stats["distinct"] == n:
        indexed = catalogue.select((F.col(order) - 1).cast("long").alias("idx"), F.col(value).alias("value"))
    else:
        w = Window.orderBy(order)
        indexed = catalogue.select((F.row_number().over(w) - 1).cast("long").alias("idx"), F.col(value).alias("value"))
    return indexed, n


def draw_from_catalogue(
    df: DataFrame,
    catalogue: DataFrame,
    name: str,
    seed: int,
    key: str = "line_id",
    salt: str | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Add column `name`: a catalogue entry drawn uniformly over the catalogue's lines
    (with replacement, so an entry on two lines is twice as likely).

    The indexed catalogue is broadcast when its counted size is within
    `max_broadcast_rows`; a larger one is joined by a shuffle.
    """
    indexed, n = index_catalogue(catalogue)
    side = indexed.withColumnRenamed("value", name)
    if n <= max_broadcast_rows:
        side = F.broadcast(side)
    drawn = df.withColumn("_idx", uniform_int(seed, salt or name, F.col(key), n))
    return drawn.join(side, drawn["_idx"] == side["idx"], "inner").drop("_idx", "idx")


def sample_catalogue(df: DataFrame, catalogue: DataFrame, seed: int = 0, key: str = "line_id") -> DataFrame:
    """Every row of `df` with a product `drawn` from the catalogue."""
    return draw_from_catalogue(df.select(key), catalogue, "drawn", seed, key=key).select(key, "drawn")
