"""Data-quality views of the raw feeds: line volumes, field-count profiles,
rejected lines, bad activity times, repeated lines, unknown products, late
arrivals and conflicting order versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import is_epoch_text, MS_PER_HOUR
from ..sources.feeds import FEED_WIDTHS, read_activity, with_fields
from ..schemas import ORDER_FIELDS
from ..session import broadcast_if_small
from .activity import product_activity

# Lines per chunk when a file's running maximum is computed in pieces.
LATE_CHUNK_LINES = 1_000_000


def scan_log_lines(lines: DataFrame) -> DataFrame:
    """Per file: lines, empty lines, and characters (code points, no terminators)."""
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line") == "").alias("empty_lines"),
        F.sum(F.char_length("line")).cast("long").alias("chars"),
    )


def _tagged(feeds: dict[str, DataFrame]) -> DataFrame:
    parts = [
        with_fields(df.select("line_id", "file_name", "line")).select(
            F.lit(src).alias("source"),
            "line_id",
            "file_name",
            "line",
            F.size("_fields").cast("int").alias("n_fields"),
            F.lit(FEED_WIDTHS[src]).alias("expected"),
        )
        for src, df in feeds.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def field_count_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """Lines per (source, file, field count), and whether that count is accepted.

    `feeds` maps a source name ('activity', 'order', 'identity') to its line table.
    """
    counted = _tagged(feeds).groupBy("source", "file_name", "n_fields", "expected").agg(F.count(F.lit(1)).alias("lines"))
    return counted.select("source", "file_name", "n_fields", "lines", (F.col("n_fields") == F.col("expected")).alias("accepted"))


def malformed_lines(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every line whose field count differs from its feed's expected count."""
    tagged = _tagged(feeds)
    return tagged.where(F.col("n_fields") != F.col("expected")).select("source", "line_id", "file_name", "line", "n_fields")


def activity_time_validation(lines: DataFrame) -> DataFrame:
    """Seven-field activity lines whose time field is not a signed 64-bit integer."""
    f = with_fields(lines)
    return f.where((F.size("_fields") == 7) & ~is_epoch_text(F.col("_fields")[0])).select(
        "line_id", "file_name", F.col("_fields")[0].alias("time_field")
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Non-empty line texts occurring twice or more, with copies and first/last line_id."""
    return (
        lines.where(F.col("line") != "")
        .groupBy("line")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("line_id").alias("first_line_id"), F.max("line_id").alias("last_line_id"))
        .where(F.col("copies") >= 2)
    )


def deduplicated_product_activity(lines: DataFrame, shift: int = 1) -> DataFrame:
    """The daily product report counting each distinct line text once.

    Identical texts parse to identical rows, so the raw texts are made distinct
    first and each distinct text is parsed once. The dedup shuffle carries only
    the text, is keyed by it and spreads evenly, whatever the product skew; a
    bad time in any kept line still fails the job.
    """
    distinct = lines.select("line").distinct()
    return product_activity(read_activity(distinct, keep=()), shift)


def unknown_products(activity: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Products matching no catalogue entry exactly, with lines and first/last hour.

    Activity is reduced to one row per product before it meets the catalogue,
    which is broadcast once a count shows it is small.
    """
    per_product = activity.groupBy("product").agg(
        F.count(F.lit(1)).alias("lines"), F.min("timestamp_hour").alias("first_hour"), F.max("timestamp_hour").alias("last_hour")
    )
    entries = broadcast_if_small(catalogue.select(F.col("entry").alias("product")).distinct())
    return per_product.join(entries, "product", "left_anti")


def _with_lateness(lines: DataFrame, chunk_lines: int) -> DataFrame:
    """Kept activity lines with their time `t` and how far it is `behind` the newest time
    already written to their file (in line_id order).

    The running maximum is computed in two levels so that no file is handled by
    one task: lines are cut into chunks of `line_id` ranges, each chunk's maximum
    is carried into the chunks after it, and the running maximum inside a chunk
    only spans that chunk.
    """
    act = (
        read_activity(lines, keep=("line_id", "file_name"), keep_ms=True)
        .select("file_name", "line_id", F.col("timestamp_ms").alias("t"), F.expr(f"line_id div {int(chunk_lines)}").alias("chunk"))
        .repartition("file_name", "chunk")
    )
    chunk_max = act.groupBy("file_name", "chunk").agg(F.max("t").alias("chunk_max"))
    prior = Window.partitionBy("file_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunk_max.select("file_name", "chunk", F.max("chunk_max").over(prior).alias("carry"))
    within = Window.partitionBy("file_name", "chunk").orderBy("line_id").rowsBetween(Window.unboundedPreceding, -1)
    seen = act.join(carried, ["file_name", "chunk"]).withColumn("before", F.greatest(F.max("t").over(within), F.col("carry")))
    return seen.withColumn("behind", F.col("before").cast("decimal(21,0)") - F.col("t").cast("decimal(21,0)"))


def _whole_lateness(behind: Column) -> Column:
    """A lateness as a long; one beyond the largest 64-bit integer is reported as that."""
    return F.least(behind, F.lit(2**63 - 1)).cast("long")


def late_event_profile(lines: DataFrame, late_ms: int = MS_PER_HOUR, chunk_lines: int = LATE_CHUNK_LINES) -> DataFrame:
    """Per file: kept activity lines, lines more than `late_ms` behind the newest
    time already written to the file, and the largest lateness."""
    late = F.col("behind") > F.lit(late_ms)
    return _with_lateness(lines, chunk_lines).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late).alias("late_lines"),
        _whole_lateness(F.coalesce(F.max(F.when(late, F.col("behind"))), F.lit(0))).alias("max_lateness_ms"),
    )


def late_event_alerts(lines: DataFrame, late_ms: int = MS_PER_HOUR, chunk_lines: int = LATE_CHUNK_LINES) -> DataFrame:
    """Every activity line more than `late_ms` behind the newest time already written to its file."""
    late = _with_lateness(lines, chunk_lines).where(F.col("behind") > F.lit(late_ms))
    return late.select("line_id", "file_name", F.col("t").alias("timestamp_ms"), _whole_lateness(F.col("behind")).alias("lateness_ms"))


def conflicting_order_versions(orders: DataFrame) -> DataFrame:
    """Order numbers sent with two or more distinct contents (all 13 columns)."""
    versions = orders.groupBy(*ORDER_FIELDS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("order_number")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("_n").cast("long").alias("lines"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
        .where(F.col("versions") >= 2)
    )
