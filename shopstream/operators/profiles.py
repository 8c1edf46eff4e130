"""One profile per real customer, merged from the customer ids that share an identity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.flags import channel_flags, omni_flag
from .components import connected_components, identity_edges
from .customers import ATG_ID, CUSTOMER
from .sales import orders_until

# The column that shows a customer's newest identity of a type.
CONTACTS = {"atg_id": ATG_ID, "email": "email", "loyalty_card": "loyalty_card", "phone": "phone"}


def unified_customers(identities: DataFrame, orders: DataFrame, as_of: str | None = None) -> DataFrame:
    """Customers linked by shared identities as one row each, with their orders up to the day `as_of` (default: today),
    their channels and their newest contact identities.

    Two customer ids are linked when both have the same non-empty identity of the same type, also by way of others.
    `profile_id` is the smallest id of the group. Customers known only from orders or only from identities
    take part. Needs the identities' `line_id`.
    """
    named = identities.where((F.col(CUSTOMER) != "") & (F.col(CUSTOMER) != CUSTOMER))
    given = F.col("alternateid") != ""
    newest = {
        column: F.max(F.when(given & (F.col("alternateid_type") == kind), F.struct("dt", "line_id", "alternateid"))).alias(column)
        for column, kind in CONTACTS.items()
    }
    flags = ("is_online", "is_store")
    # Summed up per customer before the groups are known, so that neither join meets a customer's single rows.
    known = named.select("*", *channel_flags(F.col("channel_name"))).groupBy(CUSTOMER).agg(*[F.max(c).alias(c) for c in flags], *newest.values())
    bought = orders_until(orders, as_of).groupBy(CUSTOMER).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net").alias("net_sales"), F.max("purchase_date").alias("last_purchase")
    )
    customers = known.join(bought, CUSTOMER, "full").withColumnRenamed(CUSTOMER, "node")
    groups = connected_components(customers, identity_edges(named.where(given))).select("node", F.col("component_id").alias("profile_id"))
    merged = customers.join(groups, "node").groupBy("profile_id").agg(
        F.count(F.lit(1)).alias("customer_ids"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("net_sales"), F.lit(0)).cast("decimal(28,2)").alias("net_sales"),
        F.max("last_purchase").alias("last_purchase"),
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in flags],
        *[F.max(c).alias(c) for c in CONTACTS],
    )
    return merged.select(
        "profile_id", "customer_ids", "orders", "net_sales", "last_purchase", *flags,
        omni_flag(F.col("is_online"), F.col("is_store")).alias("is_omni"), *[F.col(f"{c}.alternateid").alias(c) for c in CONTACTS],
    )
