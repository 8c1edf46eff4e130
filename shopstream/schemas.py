"""Record layouts of the three tab-separated feeds and their parsed forms.

Every feed line is bound to named string columns by position. The activity
feed's first field is an epoch-millisecond time; all other fields are strings
kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Field names of one activity log line, in file order.
ACTIVITY_FIELDS = (
    "timestamp_ms",
    "referrer",
    "action",
    "prevPage",
    "visitor",
    "page",
    "product",
)

# Field names of one purchase order header line, in file order.
ORDER_FIELDS = (
    "order_number",
    "cosmos_customerid",
    "storeid",
    "purchase_channel",
    "header_purchase_date",
    "order_date",
    "total_net_amount",
    "total_gross_amount",
    "total_gross_units",
    "total_returned_units",
    "total_discount_amount",
    "total_return_sales",
    "dt",
)

# Field names of one customer identity line, in file order.
IDENTITY_FIELDS = (
    "cosmos_customerid",
    "alternateid",
    "alternateid_type",
    "customer_sourceid",
    "channel_name",
    "dt",
)

# The three action values the reports count; anything else counts nowhere.
PURCHASE = "purchase"
ADD_TO_CART = "add_to_cart"
PAGE_VIEW = "page_view"

# Parsed activity columns as the reports see them.
ACTIVITY_COLUMNS = ("line_id", "timestamp_hour") + ACTIVITY_FIELDS[1:]

# Layout of a raw line table: one row per text line with the file it came from.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

ORDER_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in ORDER_FIELDS])
IDENTITY_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in IDENTITY_FIELDS])

# Property map attached to every parsed record; always empty.
PROPS_TYPE = T.MapType(T.StringType(), T.StringType())
