"""What customers buy: monthly sales, customer scores and the chance of another purchase.

All of it works on the current version of every order (`orders.current_order_versions`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import parse_purchase_time
from ..session import checkpoint_root
from .customers import CUSTOMER, DATE

GRADES = 5

# An optional sign, up to 16 digits and up to two decimals.
_AMOUNT = r"^[+-]?[0-9]{1,16}(\.[0-9]{1,2})?\z"
_AMOUNT_TYPE = "decimal(18,2)"

# Customers of a group that count as many as its own when its share of buyers is estimated.
PRIOR_CUSTOMERS = 20.0
# Months before the cutoff from whose buyers repeat purchases are learned.
LEARNED_MONTHS = 1


def amount(text: Column) -> Column:
    """The amount a text states; 0 for NULL and for anything that isn't a plain decimal number."""
    return F.coalesce(F.when(text.rlike(_AMOUNT), text.try_cast(_AMOUNT_TYPE)), F.lit(0).cast(_AMOUNT_TYPE))


def purchase_date() -> Column:
    """The calendar date of an order's purchase, NULL if it can't be read."""
    return F.to_date(parse_purchase_time(F.col(DATE)))


def monthly_sales(orders: DataFrame) -> DataFrame:
    """Orders, net sales, discounts and returned sales per purchase month and channel.

    Channels stay as written. Amounts that can't be read add nothing and are counted in
    `unreadable_amounts`. Orders without a readable date have no month.
    """
    amounts = {"net_sales": "total_net_amount", "discounts": "total_discount_amount", "return_sales": "total_return_sales"}
    unreadable = sum((F.when(~F.col(c).rlike(_AMOUNT), 1).otherwise(0) for c in amounts.values()), F.lit(0))
    return orders.groupBy(F.trunc(purchase_date(), "month").alias("purchase_month"), "purchase_channel").agg(
        F.count(F.lit(1)).alias("orders"),
        *[F.sum(amount(F.col(c))).alias(name) for name, c in amounts.items()],
        F.sum(unreadable).cast("long").alias("unreadable_amounts"),
    )


def customer_orders(orders: DataFrame) -> DataFrame:
    """Customer, purchase date and net amount of the orders that name a customer and a readable date."""
    dated = orders.select(CUSTOMER, purchase_date().alias("purchase_date"), amount(F.col("total_net_amount")).alias("net"))
    return dated.where((F.col(CUSTOMER) != "") & F.col("purchase_date").isNotNull())


def orders_until(orders: DataFrame, as_of: str | None) -> DataFrame:
    """The `customer_orders` up to the day `as_of` (default: today)."""
    day = F.to_date(F.lit(as_of)) if as_of else F.current_date()
    return customer_orders(orders).where(F.col("purchase_date") <= day)


def count_below(rows: DataFrame, column: str) -> DataFrame:
    """For every value of `column`, how many rows hold a smaller one, as `below`.

    Equal values are counted first, and the counts are sorted into ranges. A range's running sum starts
    from the total of the ranges before it, so no task sees more than one range.
    """
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    # Stored, because ranges are drawn anew each time that they are computed.
    ranges = counts.repartitionByRange(column).withColumn("range", F.spark_partition_id()).checkpoint()
    totals = ranges.groupBy("range").agg(F.sum("n").alias("total"))  # one row per range
    before = totals.select("range", (F.sum("total").over(Window.orderBy("range")) - F.col("total")).alias("before"))
    running = F.sum("n").over(Window.partitionBy("range").orderBy(column)) - F.col("n")
    return ranges.withColumn("running", running).join(F.broadcast(before), "range").select(column, (F.col("running") + F.col("before")).alias("below"))


def customer_value_scores(orders: DataFrame, as_of: str | None = None, grades: int = GRADES) -> DataFrame:
    """Per customer its last purchase, orders and net sales up to the day `as_of` (default: today), each
    with a score from 1 to `grades`.

    The score tells which fifth (for five grades) of all customers it belongs to, counting those with a
    smaller value; equal values score alike.
    """
    checkpoint_root(orders.sparkSession)
    customers = orders_until(orders, as_of).groupBy(CUSTOMER).agg(
        F.max("purchase_date").alias("last_purchase"), F.count(F.lit(1)).alias("orders"), F.sum("net").alias("net_sales")
    ).checkpoint()
    n = customers.count()
    measures = {"last_purchase": "recency_score", "orders": "frequency_score", "net_sales": "value_score"}
    out = customers
    for measure, score in measures.items():
        out = out.join(count_below(customers, measure), measure).withColumn(score, F.expr(f"CAST(1 + {int(grades)} * below div {max(n, 1)} AS INT)")).drop("below")
    return out.select(CUSTOMER, *measures, *measures.values())


def cohort_lifetime_value(orders: DataFrame, as_of: str | None = None) -> DataFrame:
    """What the customers won in each month have spent by each later month, up to that of `as_of` (default: today).

    A customer belongs to the month of its first purchase. Months without orders are listed too.
    """
    bought = orders_until(orders, as_of).groupBy(CUSTOMER, F.trunc("purchase_date", "month").alias("month")).agg(F.sum("net").alias("net"))
    # One row per customer and month, so a customer's rows fit one task.
    won = bought.withColumn("first_month", F.min("month").over(Window.partitionBy(CUSTOMER)))
    number = lambda day: F.year(day) * 12 + F.month(day)
    later = (number(F.col("month")) - number(F.col("first_month"))).alias("months_later")
    sums = won.groupBy("first_month", later).agg(F.count(F.lit(1)).alias("buyers"), F.sum("net").alias("net_sales"))
    end = F.to_date(F.lit(as_of)) if as_of else F.current_date()
    months = F.explode(F.sequence(F.lit(0), number(end) - number(F.col("first_month")))).alias("months_later")
    cohorts = sums.where("months_later = 0").select("first_month", F.col("buyers").alias("cohort_size"), months)
    so_far = Window.partitionBy("first_month").orderBy("months_later").rowsBetween(Window.unboundedPreceding, 0)
    out = cohorts.join(sums, ["first_month", "months_later"], "left").select(
        "first_month", "months_later", "cohort_size", F.coalesce("buyers", F.lit(0)).alias("buyers"),
        F.coalesce("net_sales", F.lit(0)).cast("decimal(28,2)").alias("net_sales"),
    )
    out = out.withColumn("lifetime_sales", F.sum("net_sales").over(so_far).cast("decimal(28,2)"))
    return out.withColumn("sales_per_customer", F.col("lifetime_sales").cast("double") / F.col("cohort_size"))


def _habits(orders: DataFrame, months: list[dt.date]) -> DataFrame:
    """For each of `months` and every customer before it, its orders and how they compare with the average customer's.

    `ever`, `yearly` and `recent` are steps of half a doubling away from the average number of orders so far, in the last
    twelve and in the last three months. Measured this way, customers stay comparable when the shop's trade grows."""
    rows = orders.select(CUSTOMER, "purchase_date", F.explode(F.array(*map(F.lit, months))).alias("month"))
    age = F.months_between("month", F.trunc("purchase_date", "month"))
    counts = {"ever": F.count(F.lit(1)), "yearly": F.count_if(age <= 12), "recent": F.count_if(age <= 3)}
    held = rows.where(F.col("purchase_date") < F.col("month")).groupBy(CUSTOMER, "month").agg(*[n.alias(c) for c, n in counts.items()]).checkpoint()
    means = held.groupBy("month").agg(*[F.avg(c).alias(f"mean_{c}") for c in counts])
    steps = {c: F.round(2 * F.log2((F.col(c) + 1) / (F.col(f"mean_{c}") + 1))).cast("int") for c in counts}
    return held.withColumn("orders_before", F.col("ever")).join(F.broadcast(means), "month").withColumns(steps)


def repeat_purchase_scores(orders: DataFrame, cutoff: str, learned_months: int = LEARNED_MONTHS) -> DataFrame:
    """The probability that a customer buys again in the month from `cutoff`, the first day of a month.

    Customers are grouped by how often they bought in the last year, the last three months and ever, compared with the
    average. What share of such customers bought in the following month is learned from the last month before the
    cutoff, or more of them. Small groups lean on the wider group they belong to, and the widest on all customers.
    Later orders are never read.
    """
    start = dt.date.fromisoformat(cutoff)
    if start.day != 1:
        raise ValueError(f"cutoff must be the first day of a month, not {cutoff}")
    checkpoint_root(orders.sparkSession)
    known = customer_orders(orders).where(F.col("purchase_date") < F.lit(start)).select(CUSTOMER, "purchase_date").checkpoint()
    months = [start]
    for _ in range(learned_months):
        months.append((months[-1] - dt.timedelta(days=1)).replace(day=1))
    habits = _habits(known, months)
    bought = known.select(CUSTOMER, F.trunc("purchase_date", "month").alias("month"), F.lit(1).alias("bought")).distinct()
    past = habits.where(F.col("month") < F.lit(start)).join(bought, [CUSTOMER, "month"], "left")
    # A row for each group, of which there are some thousands at most.
    learned = past.groupBy("yearly", "recent", "ever").agg(F.count(F.lit(1)).alias("n"), F.count("bought").alias("buyers")).checkpoint()
    n, buyers = learned.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("buyers"), F.lit(0))).first()
    out = habits.where(F.col("month") == F.lit(start)).withColumn("score", F.lit((buyers + 1.0) / (n + 2.0)))
    for keys in (["yearly"], ["yearly", "recent"], ["yearly", "recent", "ever"]):
        sums = learned.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("buyers").alias("buyers"))
        leaning = (F.coalesce("buyers", F.lit(0)) + PRIOR_CUSTOMERS * F.col("score")) / (F.coalesce("n", F.lit(0)) + PRIOR_CUSTOMERS)
        out = out.join(F.broadcast(sums), keys, "left").withColumn("score", leaning).drop("n", "buyers")
    return out.select(CUSTOMER, "orders_before", "score")
