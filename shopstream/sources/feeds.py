"""Parsers for the three tab-separated feeds: activity, purchase orders and
customer identities.

A line is split at tabs after trailing tabs are removed; it is kept only when it
has exactly the feed's field count, and its fields are bound by position.
Values stay exactly as written: no trimming, no quote handling, empty stays
empty. Header lines parse like any other line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.draws import empty_props
from ..functions.fields import split_fields
from ..functions.times import hour_bucket, is_epoch_text, require_epoch_text
from ..schemas import ACTIVITY_FIELDS, IDENTITY_FIELDS, ORDER_FIELDS

_FIELDS = "_fields"

# Expected field count per feed name.
FEED_WIDTHS = {"activity": len(ACTIVITY_FIELDS), "order": len(ORDER_FIELDS), "identity": len(IDENTITY_FIELDS)}


def with_fields(lines: DataFrame) -> DataFrame:
    """Add the split field list of `line` as a temporary column.

    The list is produced by exploding a one-element array, which yields exactly
    one row per line. A filter on the list then stays above the split, so each
    line is split once, instead of once per filter term and once per field.
    """
    return lines.select("*", F.explode(F.array(split_fields("line"))).alias(_FIELDS))


def field_counts(lines: DataFrame) -> DataFrame:
    """`line_id`, `fields` (the split list) and `n_fields` for every line."""
    f = F.col(_FIELDS)
    return with_fields(lines).select("line_id", f.alias("fields"), F.size(f).cast("int").alias("n_fields"))


def filter_field_count(fielded: DataFrame, n: int) -> DataFrame:
    """Rows of a `with_fields` result whose line has exactly `n` fields; others are dropped silently."""
    return fielded.where(F.size(F.col(_FIELDS)) == n)


def bind_fields(names: Sequence[str]) -> list[Column]:
    """Columns naming the split fields by position: field i becomes `names[i]`."""
    return [F.col(_FIELDS)[i].alias(n) for i, n in enumerate(names)]


def parse_feed(
    lines: DataFrame, names: Sequence[str], keep: Sequence[str] = ("line_id",), guard: Column | None = None, props: bool = False
) -> DataFrame:
    """Keep lines with exactly `len(names)` fields and bind them to `names`.

    `guard`, a boolean over the field list, is evaluated only on lines of the
    right width; it may fail the job. `props=True` appends the empty
    `inputProps` map that parsed records carry.
    """
    width = F.size(F.col(_FIELDS)) == len(names)
    cond = width if guard is None else F.when(width, guard).otherwise(F.lit(False))
    extra = [empty_props().alias("inputProps")] if props else []
    return with_fields(lines).where(cond).select(*keep, *bind_fields(names), *extra)


def read_activity(lines: DataFrame, *, on_error: str = "fail", keep: Sequence[str] = ("line_id",), keep_ms: bool = False) -> DataFrame:
    """Activity rows from raw lines, with the time cut to the hour.

    Lines without 7 fields are dropped silently. A kept line whose time is not a
    signed 64-bit integer fails the job (`on_error="fail"`) or is dropped
    (`on_error="drop"`); the check runs even when nothing reads the time.
    """
    first = F.col(_FIELDS)[0]
    if on_error == "fail":
        guard = require_epoch_text(first)
    elif on_error == "drop":
        guard = is_epoch_text(first)
    else:
        raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
    rows = parse_feed(lines, ACTIVITY_FIELDS, keep=keep, guard=guard)
    ms = F.col("timestamp_ms").cast("long")
    out = [*keep, hour_bucket(ms).alias("timestamp_hour"), *ACTIVITY_FIELDS[1:]]
    if keep_ms:
        out.append(ms.alias("timestamp_ms"))
    return rows.select(*out)


def read_purchase_orders(lines: DataFrame, keep: Sequence[str] = ("line_id",), props: bool = False) -> DataFrame:
    """Purchase order rows: 13 named string columns from 13-field lines."""
    return parse_feed(lines, ORDER_FIELDS, keep=keep, props=props)


def read_customer_identities(lines: DataFrame, keep: Sequence[str] = ("line_id",), props: bool = False) -> DataFrame:
    """Customer identity rows: 6 named string columns from 6-field lines."""
    return parse_feed(lines, IDENTITY_FIELDS, keep=keep, props=props)


def is_header(orders: DataFrame) -> Column:
    """True for a parsed order row that is really the file's header line."""
    return F.col("order_number") == "order_number"
