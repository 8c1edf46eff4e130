"""Sales reports and customer scores on made-up orders."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopstream.operators import sales
from shopstream.plans import jobs
from shopstream.schemas import ORDER_FIELDS


def orders(spark, rows):
    """Order rows from (customer, purchase date, net amount, channel); other columns are empty."""
    given = spark.createDataFrame(rows, "cosmos_customerid string, header_purchase_date string, total_net_amount string, purchase_channel string")
    return given.select(*[F.col(c) if c in given.columns else F.lit("").alias(c) for c in ORDER_FIELDS])


def test_monthly_sales_count_unreadable_amounts(spark):
    rows = [
        ("a", "2024-03-01", "10.50", "SITE"), ("", "2024-3-31 23:59", "+0.5", "SITE"), ("b", "2024-03-02", "1e3", "SITE"),
        ("b", "2024-03-02", None, "site"), (None, "unknown", "-2", None), ("c", "2024-02-30", "1234567890123456.78", None),
    ]
    given = orders(spark, rows).withColumns({"total_discount_amount": F.lit("1"), "total_return_sales": F.lit(" 1")})
    got = {(r.purchase_month, r.purchase_channel): tuple(r)[2:] for r in sales.monthly_sales(given).collect()}
    march = dt.date(2024, 3, 1)
    assert got == {
        (march, "SITE"): (3, Decimal("11.00"), Decimal(3), Decimal(0), 4),
        (march, "site"): (1, Decimal(0), Decimal(1), Decimal(0), 1),
        (None, None): (2, Decimal("1234567890123454.78"), Decimal(2), Decimal(0), 2),
    }


def test_scores_follow_the_share_of_customers_below(spark):
    draw = random.Random(4)
    rows = [(f"c{draw.randrange(90)}", f"2024-0{draw.randrange(1, 7)}-{draw.randrange(1, 28):02}", str(draw.randrange(9)), "") for _ in range(400)]
    rows += [("", "2024-01-01", "1", ""), ("late", "2024-06-02", "1", ""), ("never", "unknown", "1", "")]
    got = sales.customer_value_scores(orders(spark, rows), "2024-06-01").collect()
    held = {}
    for customer, day, net, _ in rows:
        if customer and day <= "2024-06-01":
            last, n, total = held.get(customer, ("", 0, 0))
            held[customer] = (max(last, day), n + 1, total + int(net))
    below = lambda k, v: sum(x[k] < v for x in held.values())
    want = {c: tuple(1 + 5 * below(k, v[k]) // len(held) for k in range(3)) for c, v in held.items()}
    assert {r.cosmos_customerid: (r.recency_score, r.frequency_score, r.value_score) for r in got} == want


def test_counts_below_use_many_ranges(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 1000).alias("v"))
    got = {r.v: r.below for r in sales.count_below(rows, "v").collect()}
    assert got == {v: 5 * v for v in range(1000)}


def test_repeat_purchase_scores_beat_one_rate_for_all(spark, sf01):
    got = {r.cosmos_customerid: r.score for r in jobs.repeat_purchase_scores(spark, sf01).collect()}
    known = sales.customer_orders(jobs._current_orders(spark, sf01)).withColumn("month", F.trunc("purchase_date", "month").cast("string"))
    months = {r[0]: set(r[1]) for r in known.groupBy("cosmos_customerid").agg(F.collect_set("month")).collect()}
    assert set(got) == {c for c, m in months.items() if min(m) < "2024-05-01"}
    earlier = [c for c, m in months.items() if min(m) < "2024-04-01"]
    rate = sum("2024-04-01" in months[c] for c in earlier) / len(earlier)

    def loss(score):
        return -sum(math.log(score(c) if "2024-05-01" in months[c] else 1 - score(c)) for c in got) / len(got)

    assert all(0 < s < 1 for s in got.values())
    assert loss(got.get) < loss(lambda c: rate)


def test_later_orders_change_no_score(spark):
    draw = random.Random(6)
    rows = [(f"c{draw.randrange(40)}", f"2024-0{draw.randrange(1, 5)}-{draw.randrange(1, 28):02}", "1", "") for _ in range(300)]
    later = [(f"c{i % 50}", f"2024-0{5 + i % 3}-0{1 + i % 9}", "1", "") for i in range(200)]
    one, two = (sorted(map(tuple, sales.repeat_purchase_scores(orders(spark, r), "2024-05-01").collect())) for r in (rows, rows + later))
    assert one == two and len(one) == len({r[0] for r in rows})
    assert sales.repeat_purchase_scores(orders(spark, rows[:0]), "2024-05-01").collect() == []
    with pytest.raises(ValueError):
        sales.repeat_purchase_scores(orders(spark, rows), "2024-05-02")
