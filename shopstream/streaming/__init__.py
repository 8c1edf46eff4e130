"""Streaming jobs: reports and staging kept current as log files arrive."""

from .jobs import (
    line_stream,
    read_result,
    start_hourly_actions,
    start_incremental_product_activity,
    start_late_event_alerts,
    start_order_staging,
    start_unique_visitors,
)

__all__ = [
    "line_stream",
    "read_result",
    "start_hourly_actions",
    "start_incremental_product_activity",
    "start_late_event_alerts",
    "start_order_staging",
    "start_unique_visitors",
]
