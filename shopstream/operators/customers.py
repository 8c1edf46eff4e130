"""Customer analytics over parsed purchase orders and customer identities.

Orders and identities are joined on `cosmos_customerid` compared as exact
strings (the empty id of guest orders is one customer, a trailing space makes
another). Orders are skewed by customer, so every step that meets the orders
either aggregates them first (map-side combined, one row per customer) or joins
in a form whose hot side Spark's adaptive skew handling may split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.flags import channel_flags, omni_flag, recency_flags
from ..functions.times import as_of_time, months_since, parse_purchase_time, shift_months

CUSTOMER = "cosmos_customerid"
DATE = "header_purchase_date"
ATG_ID = "atg_id_1"
RECENCY_MONTHS = (36, 24, 12)

# Customers with so many orders have them ranked in shares, by several tasks.
HOT_ORDERS = 100_000
SHARES = 64

# Rows each task produces when an identity row is repeated once per order.
EXPAND_CHUNK = 100_000


def last_purchase_date(orders: DataFrame) -> DataFrame:
    """Greatest purchase date string per customer, as `max_date` (plain string order)."""
    return orders.groupBy(CUSTOMER).agg(F.max(DATE).alias("max_date"))


def hot_customers(orders: DataFrame, least_orders: int = HOT_ORDERS) -> list[str]:
    """Customers with at least `least_orders` orders and a thousandth of all orders, so a thousand at most."""
    counts = orders.groupBy(CUSTOMER).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_orders)
    hot = counts.orderBy(F.desc("n")).limit(1000).collect()
    total = orders.count() if hot else 0
    return [r[CUSTOMER] for r in hot if 1000 * r.n >= total]


def latest_orders(orders: DataFrame, hot_orders: int = HOT_ORDERS) -> DataFrame:
    """Order rows placed on their customer's greatest purchase date string, ties kept.

    Planned as `rank() == 1` per customer: Spark applies the rank limit inside
    each task before the shuffle, so a customer with many orders ships only its
    locally latest rows. Rows with a NULL customer or date never qualify.

    Customers with `hot_orders` or more orders, such as the empty id of guests, are ranked in two steps. Their
    orders are dealt into shares by a hash, and each share keeps its own latest ones. One row of each share then
    tells all other shares its date, and only the shares' rows of the greatest date stay. So even if all orders of
    such a customer are tied, no task gets them all. Finding these customers takes a count per customer first.
    """
    known = orders.where(F.col(CUSTOMER).isNotNull() & F.col(DATE).isNotNull())
    hot = hot_customers(known.select(CUSTOMER), hot_orders)
    share = F.lit(0)
    if hot:
        share = F.when(F.col(CUSTOMER).isin(hot), F.pmod(F.xxhash64(*orders.columns), F.lit(SHARES)).cast("int")).otherwise(0)
    w = Window.partitionBy(CUSTOMER, "_share").orderBy(F.col(DATE).desc()) if hot else Window.partitionBy(CUSTOMER).orderBy(F.col(DATE).desc())
    ranked = (known.withColumn("_share", share) if hot else known).withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")
    if not hot:
        return ranked
    tells = F.col(CUSTOMER).isin(hot) & (F.row_number().over(w) == 1)
    told = ranked.withColumn("_tells", tells).withColumn(
        "_to", F.explode(F.when(F.col("_tells"), F.sequence(F.lit(0), F.lit(SHARES - 1))).otherwise(F.array("_share")))
    )
    greatest = F.max(DATE).over(Window.partitionBy(CUSTOMER, "_to"))
    return told.withColumn("_greatest", greatest).where((F.col("_to") == F.col("_share")) & (F.col(DATE) == F.col("_greatest"))).select(*orders.columns)


def purchase_age(as_of: str | None) -> Column:
    """Fractional months from the parsed purchase date to the as-of instant (NULL if unparseable)."""
    return months_since(parse_purchase_time(F.col(DATE)), as_of_time(as_of))


def with_recency(orders: DataFrame, as_of: str | None = None, months: Sequence[int] = RECENCY_MONTHS) -> DataFrame:
    """Add `is_N_months` flags: 1 when the purchase date parses and is under N months old."""
    return orders.select("*", *recency_flags(purchase_age(as_of), months))


def active_customers(orders: DataFrame, as_of: str | None = None) -> DataFrame:
    """Each customer's latest orders with recency flags; inactive customers stay in."""
    latest = latest_orders(orders.select("order_number", CUSTOMER, DATE))
    return with_recency(latest, as_of)


def order_recency_flags(orders: DataFrame, as_of: str | None = None) -> DataFrame:
    """Recency flags on every order row."""
    return with_recency(orders.select("line_id", "order_number", CUSTOMER, DATE), as_of)


def order_months_since(orders: DataFrame, as_of: str | None = None) -> DataFrame:
    """Fractional months from each order's purchase date to the as-of instant."""
    return orders.select("line_id", DATE, purchase_age(as_of).alias("months_since"))


def shifted_order_dates(orders: DataFrame, months: int = 1) -> DataFrame:
    """Each parseable purchase date and the date `months` ahead by the month-end rule.

    A shift past 9999-12-31, the end of the supported date range, gives NULL.
    """
    ts = parse_purchase_time(F.col(DATE))
    return (
        orders.select("line_id", F.to_date(ts).alias("purchase_date"))
        .where(F.col("purchase_date").isNotNull())
        .select("line_id", "purchase_date", shift_months(F.col("purchase_date"), months).alias("shifted_date"))
    )


def active_customer_counts(active: DataFrame) -> DataFrame:
    """Distinct customers, and distinct customers active within 36, 24 and 12 months."""
    flags = [f"is_{n}_months" for n in RECENCY_MONTHS]
    per_customer = active.groupBy(CUSTOMER).agg(*[F.max(f).alias(f) for f in flags])
    return per_customer.agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.sum(f).cast("long").alias(f"active_{n}") for f, n in zip(flags, RECENCY_MONTHS)],
    )


def identity_channel_flags(identities: DataFrame) -> DataFrame:
    """Channel class flags of every identity row; `atg_id` is its alternateid."""
    return identities.select(
        "line_id",
        CUSTOMER,
        F.col("alternateid").alias("atg_id"),
        "channel_name",
        *channel_flags(F.col("channel_name")),
    )


def _is_atg(identities: DataFrame, id_type: str) -> Column:
    return F.col("alternateid_type").eqNullSafe(id_type)


def identity_order_join(identities: DataFrame, orders: DataFrame, id_type: str = ATG_ID) -> DataFrame:
    """Identities matched to every order of the same customer when their type is
    `id_type`; other identities and identities without orders appear once with
    NULL order columns.

    Expressed as an inner join plus an anti join rather than one left outer
    join: an inner join lets adaptive execution split a hot customer's orders
    across tasks, which a left outer join with the hot key on its right side
    cannot do.
    """
    ids = identities.select(
        F.col("line_id").alias("identity_line_id"), CUSTOMER, "alternateid", "alternateid_type"
    )
    ords = orders.select(F.col("line_id").alias("order_line_id"), CUSTOMER, "order_number")
    typed = ids.where(_is_atg(ids, id_type))
    matched = typed.join(ords, CUSTOMER, "inner")
    customers = orders.select(CUSTOMER).distinct()
    unmatched = ids.where(~_is_atg(ids, id_type)).unionByName(typed.join(customers, CUSTOMER, "left_anti"))
    unmatched = unmatched.select(
        "identity_line_id", F.lit(None).cast("long").alias("order_line_id"), CUSTOMER, "alternateid", "alternateid_type",
        F.lit(None).cast("string").alias("order_number"),
    )
    cols = ["identity_line_id", "order_line_id", CUSTOMER, "alternateid", "alternateid_type", "order_number"]
    return matched.select(*cols).unionByName(unmatched.select(*cols))


def with_order_copies(identities: DataFrame, orders: DataFrame, id_type: str = ATG_ID) -> DataFrame:
    """Add `copies`: how many rows an identity yields in the identity-order left join
    (its customer's order count for `id_type` identities with orders, else 1).

    Orders are reduced to one count per customer before the join, so the join
    meets at most one row per key on the order side.
    """
    counts = orders.groupBy(CUSTOMER).agg(F.count(F.lit(1)).alias("_orders"))
    joined = identities.join(counts, CUSTOMER, "left")
    copies = F.when(_is_atg(joined, id_type) & F.col("_orders").isNotNull(), F.col("_orders")).otherwise(F.lit(1))
    return joined.withColumn("copies", copies.cast("long")).drop("_orders")


def expand_copies(df: DataFrame, copies: str = "copies", chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Repeat each row `copies` times.

    Rows are first cut into chunks of at most `chunk` copies and the chunks are
    spread over tasks by a shuffle, so one row with a huge count is expanded by
    many tasks instead of one. The shuffle has an explicit partition count (the
    session's parallelism): chunk rows are tiny, and adaptive execution would
    otherwise merge them into a few tasks before they are expanded.
    """
    spark = df.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    n = F.col(copies)
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long"))))
    spread = chunks.repartition(tasks, F.col("_chunk"), *[F.col(c) for c in df.columns])
    size = F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk)
    return spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), size))).drop("_chunk", "_copy")


def customer_channels(identities: DataFrame, orders: DataFrame, id_type: str = ATG_ID, per_customer: bool = False) -> DataFrame:
    """Channel flags of every identity, repeated once per matching order for
    `id_type` identities. `is_omni` is 1 only when one row is both online and
    store, so it is always 0; `per_customer=True` instead sets it when any of
    the customer's identities is online and any is store."""
    base = with_order_copies(identities, orders, id_type).select(
        CUSTOMER, F.col("alternateid").alias("atg_id"), "channel_name", *channel_flags(F.col("channel_name")), "copies"
    )
    if per_customer:
        omni = omni_customers(identities).select(CUSTOMER, "is_omni")
        base = base.join(omni, CUSTOMER, "left")
    else:
        base = base.withColumn("is_omni", omni_flag(F.col("is_online"), F.col("is_store")))
    out = expand_copies(base)
    return out.select(CUSTOMER, "atg_id", "channel_name", "is_none", "is_online", "is_store", "is_omni")


def channel_class(is_none: Column, is_online: Column, is_store: Column) -> Column:
    """'unassigned', 'online', 'store', or 'none' when no flag is set."""
    return (
        F.when(is_none == 1, F.lit("unassigned"))
        .when(is_online == 1, F.lit("online"))
        .when(is_store == 1, F.lit("store"))
        .otherwise(F.lit("none"))
    )


def channel_mix(identities: DataFrame, orders: DataFrame, id_type: str = ATG_ID) -> DataFrame:
    """Rows of the channel report and distinct customers per channel class,
    computed from per-identity copy counts without materialising the repeats."""
    base = with_order_copies(identities, orders, id_type).select(CUSTOMER, "copies", *channel_flags(F.col("channel_name")))
    cls = channel_class(F.col("is_none"), F.col("is_online"), F.col("is_store"))
    return (
        base.withColumn("channel_class", cls)
        .groupBy("channel_class")
        .agg(F.sum("copies").cast("long").alias("report_rows"), F.count_distinct(CUSTOMER).alias("customers"))
    )


def omni_customers(identities: DataFrame) -> DataFrame:
    """Per customer: identity rows, whether any is unassigned, online or store,
    and `is_omni` when it has both an online and a store identity."""
    flags = identities.select(CUSTOMER, *channel_flags(F.col("channel_name")))
    per = flags.groupBy(CUSTOMER).agg(
        F.count(F.lit(1)).alias("identities"),
        F.max("is_none").alias("is_none"),
        F.max("is_online").alias("is_online"),
        F.max("is_store").alias("is_store"),
    )
    return per.withColumn("is_omni", omni_flag(F.col("is_online"), F.col("is_store")))


def customer_segments(orders: DataFrame, identities: DataFrame, as_of: str | None = None) -> DataFrame:
    """One row per ordering customer: latest purchase date and recency flags,
    with channel flags across its identities (0 when it has none)."""
    active = active_customers(orders, as_of)
    recency = active.groupBy(CUSTOMER).agg(
        F.max(DATE).alias("max_date"),
        *[F.max(f"is_{n}_months").alias(f"is_{n}_months") for n in RECENCY_MONTHS],
    )
    omni = omni_customers(identities)
    joined = recency.join(omni, CUSTOMER, "left")
    zero = [F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in ("is_none", "is_online", "is_store", "is_omni")]
    return joined.select(
        CUSTOMER,
        "max_date",
        *[f"is_{n}_months" for n in RECENCY_MONTHS],
        F.coalesce(F.col("identities"), F.lit(0)).cast("long").alias("identities"),
        *zero,
    )


def identities_without_orders(identities: DataFrame, orders: DataFrame) -> DataFrame:
    """Identity rows whose customer id equals no order row's customer id."""
    customers = orders.select(CUSTOMER).distinct()
    return identities.join(customers, CUSTOMER, "left_anti").select(
        "line_id", CUSTOMER, "alternateid", "alternateid_type", "channel_name"
    )


def identity_order_counts(identities: DataFrame, orders: DataFrame, id_type: str = ATG_ID) -> DataFrame:
    """Every identity row of type `id_type` with the number of order rows of its customer, 0 without any."""
    counts = orders.groupBy(CUSTOMER).agg(F.count(F.lit(1)).alias("orders"))
    typed = identities.where(_is_atg(identities, id_type)).select("line_id", CUSTOMER, F.col("alternateid").alias("atg_id"), "channel_name")
    return typed.join(counts, CUSTOMER, "left").select(
        "line_id", CUSTOMER, "atg_id", "channel_name", F.coalesce("orders", F.lit(0).cast("long")).alias("orders")
    )
