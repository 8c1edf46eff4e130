"""0/1 flag columns for customer recency and sales channels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Channel names with their own class; every other non-NULL channel is a store.
UNASSIGNED = "UNASSIGNED"
ONLINE = "SITE"


def flag(cond: Column) -> Column:
    """1 where the condition holds, else 0 (a NULL condition gives 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def recency_flags(age_months: Column, months: Sequence[int] = (36, 24, 12)) -> list[Column]:
    """`is_N_months` flags: 1 when the age is strictly under N months (NULL age gives 0)."""
    return [flag(age_months < F.lit(float(n))).alias(f"is_{n}_months") for n in months]


def channel_flags(channel: Column) -> list[Column]:
    """`is_none`, `is_online`, `is_store`, matched exactly (case and spaces matter).

    `is_store` is the catch-all for any other non-NULL channel, including the
    empty string and lower-case `site`. A NULL channel sets no flag.
    """
    return [
        flag(channel == UNASSIGNED).alias("is_none"),
        flag(channel == ONLINE).alias("is_online"),
        flag((channel != ONLINE) & (channel != UNASSIGNED)).alias("is_store"),
    ]


def omni_flag(is_online: Column, is_store: Column) -> Column:
    """1 when both the online and the store flag are 1."""
    return flag((is_online == 1) & (is_store == 1))
