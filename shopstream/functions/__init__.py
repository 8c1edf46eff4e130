"""Column expressions: field splitting, time handling, flags and reproducible draws."""

from .draws import empty_props, uniform_int, uniform_unit
from .fields import field_count, split_fields, strip_trailing_tabs
from .flags import channel_flags, flag, omni_flag, recency_flags
from .times import (
    as_of_time,
    epoch_date,
    format_epoch,
    hour_bucket,
    is_epoch_text,
    months_since,
    parse_purchase_time,
    require_epoch_text,
    shift_months,
    to_epoch_ms,
)

__all__ = [
    "as_of_time",
    "channel_flags",
    "empty_props",
    "epoch_date",
    "field_count",
    "flag",
    "format_epoch",
    "hour_bucket",
    "is_epoch_text",
    "months_since",
    "omni_flag",
    "parse_purchase_time",
    "recency_flags",
    "require_epoch_text",
    "shift_months",
    "split_fields",
    "strip_trailing_tabs",
    "to_epoch_ms",
    "uniform_int",
    "uniform_unit",
]
