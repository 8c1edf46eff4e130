"""Sources and sinks: line tables, feed parsers, Parquet staging and TSV export."""

from .feeds import (
    FEED_WIDTHS,
    bind_fields,
    field_counts,
    filter_field_count,
    is_header,
    parse_feed,
    read_activity,
    read_customer_identities,
    read_purchase_orders,
    with_fields,
)
from .lines import load_table, scan_lines
from .parquet import read_parquet_merged, stage_table, write_parquet
from .tsv import append_tsv, tsv_line
from .views import cached_result, register_views

__all__ = [
    "FEED_WIDTHS",
    "append_tsv",
    "bind_fields",
    "cached_result",
    "field_counts",
    "filter_field_count",
    "is_header",
    "load_table",
    "parse_feed",
    "read_activity",
    "read_customer_identities",
    "read_parquet_merged",
    "read_purchase_orders",
    "register_views",
    "scan_lines",
    "stage_table",
    "tsv_line",
    "with_fields",
    "write_parquet",
]
