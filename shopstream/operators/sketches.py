"""Heavy hitters and quantiles of per-key activity volume.

Per-key counts are exact hash aggregations with map-side combining, so a key
holding a large share of the rows is counted in every task and merged as one
partial row per task. Thresholds compare each count with the total row count,
a single number taken from the same counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

VISITOR_QUANTILES = (0.5, 0.9, 0.99, 0.999, 1.0)
# Rank accuracy of the quantile sketch: relative rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def key_counts(df: DataFrame, key: str, name: str = "est_lines") -> DataFrame:
    """Rows per distinct key value."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Key values holding at least `min_share` of all rows, with their row counts.

    The per-key counts are checkpointed (written once to the shared checkpoint
    folder), so the total and the filter read them without recomputing the scan.
    """
    checkpoint_root(df.sparkSession)
    counts = key_counts(df, key).checkpoint()
    total = counts.agg(F.sum("est_lines")).first()[0] or 0
    return counts.where(F.col("est_lines") >= F.lit(float(min_share) * total))


def count_quantiles(counts: DataFrame, column: str, quantiles: Sequence[float] = VISITOR_QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of a count column (exact maximum for q = 1.0) and the
    number of keys, one row per quantile, from one global aggregation."""
    qs = [float(q) for q in quantiles]
    agg = counts.agg(
        F.percentile_approx(column, qs, accuracy).alias("_q"),
        F.max(column).alias("_max"),
        F.count(F.lit(1)).alias("visitors"),
    )
    rows = agg.select(F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("_i", "q"), "_q", "_max", "visitors")
    value = F.when(F.col("q") >= 1.0, F.col("_max")).otherwise(F.element_at("_q", F.col("_i") + 1))
    return rows.select(F.col("q").cast("double"), value.cast("long").alias("lines_per_visitor"), F.col("visitors").cast("long"))


def visitor_activity_quantiles(activity: DataFrame, quantiles: Sequence[float] = VISITOR_QUANTILES) -> DataFrame:
    """Quantiles of activity lines per visitor, with the exact visitor count."""
    return count_quantiles(key_counts(activity, "visitor", "n"), "n", quantiles)
