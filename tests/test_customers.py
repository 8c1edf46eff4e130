"""Customer recency, channel classes, the identity-order join and identity groups."""

from __future__ import annotations

import random

import pytest
from collections import Counter

from pyspark.sql import functions as F

from shopstream.operators import components, customers

AS_OF = "2020-03-15 00:00:00"

# Made-up orders for the test: (order, customer, purchase date).
ORDERS = [
    ("o1", "c1", "2018-01-01"),
    ("o2", "c1", "2020-03-01"),
    ("o3", "c1", "2020-03-01"),
    ("o4", "c2", "2019-03-15"),
    ("o5", "c3", "2019-03-16"),
    ("o6", "c4", "2018-03-15"),
    ("o7", "c5", "2017-03-15"),
    ("o8", "c6", "2021-01-01"),
    ("o9", "c7", "2020-03-01"),
    ("o10", "c7", "unknown"),
    ("o11", "c8", "2019-9-1"),
    ("o12", "c8", "2019-10-01"),
    ("o13", None, "2020-03-01"),
    ("o14", "c9", None),
]
EXPECTED_ACTIVE = {
    "o2": (1, 1, 1),
    "o3": (1, 1, 1),
    "o4": (1, 1, 0),
    "o5": (1, 1, 1),
    "o6": (1, 0, 0),
    "o7": (0, 0, 0),
    "o8": (1, 1, 1),
    "o10": (0, 0, 0),
    "o11": (1, 1, 1),
}

# Made-up identities for the test: (customer, id, id type, channel).
IDENTITIES = [
    ("c1", "a1", "atg_id_1", "SITE"),
    ("c1", "a2", "email", "STORE"),
    ("c2", "a3", "atg_id_1", "UNASSIGNED"),
    ("c0", "a4", "atg_id_1", "site"),
    ("c3", "a5", "email", ""),
    ("c4", "a6", "atg_id_1", None),
]


def orders_df(spark):
    rows = [(i + 1, o, c, d) for i, (o, c, d) in enumerate(ORDERS)]
    return spark.createDataFrame(rows, "line_id long, order_number string, cosmos_customerid string, header_purchase_date string")


def identities_df(spark, rows=IDENTITIES):
    data = [(i + 1, c, a, t, "src", ch, "2020-01-01") for i, (c, a, t, ch) in enumerate(rows)]
    return spark.createDataFrame(
        data,
        "line_id long, cosmos_customerid string, alternateid string, alternateid_type string, customer_sourceid string, channel_name string, dt string",
    )


def test_active_customers_boundaries(spark):
    out = customers.active_customers(orders_df(spark), AS_OF).collect()
    got = {r.order_number: (r.is_36_months, r.is_24_months, r.is_12_months) for r in out}
    assert got == EXPECTED_ACTIVE


def test_latest_orders_equals_join_form(spark):
    orders = orders_df(spark).where(F.col("cosmos_customerid").isNotNull() & F.col("header_purchase_date").isNotNull())
    maxes = customers.last_purchase_date(orders)
    join_form = orders.join(
        maxes,
        (orders.cosmos_customerid == maxes.cosmos_customerid) & (orders.header_purchase_date == maxes.max_date),
    ).select(orders.order_number)
    window_form = customers.latest_orders(orders).select("order_number")
    assert Counter(r[0] for r in join_form.collect()) == Counter(r[0] for r in window_form.collect())


def test_recency_flags_are_nested(spark):
    out = customers.order_recency_flags(orders_df(spark), AS_OF).collect()
    assert all(r.is_12_months <= r.is_24_months <= r.is_36_months for r in out)


def test_channel_report_multiplicity(spark):
    report = customers.customer_channels(identities_df(spark), orders_df(spark)).collect()
    per_id = Counter(r.atg_id for r in report)
    assert per_id == Counter({"a1": 3, "a2": 1, "a3": 1, "a4": 1, "a5": 1, "a6": 1})
    flags = {r.atg_id: (r.is_none, r.is_online, r.is_store) for r in report}
    assert flags == {"a1": (0, 1, 0), "a2": (0, 0, 1), "a3": (1, 0, 0), "a4": (0, 0, 1), "a5": (0, 0, 1), "a6": (0, 0, 0)}
    assert all(r.is_omni == 0 for r in report)
    per_customer = customers.customer_channels(identities_df(spark), orders_df(spark), per_customer=True).collect()
    assert {r.cosmos_customerid for r in per_customer if r.is_omni == 1} == {"c1"}
    assert len(per_customer) == 8


def test_identity_order_join_rows(spark):
    out = customers.identity_order_join(identities_df(spark), orders_df(spark)).collect()
    by_id = Counter(r.alternateid for r in out)
    assert by_id == Counter({"a1": 3, "a2": 1, "a3": 1, "a4": 1, "a5": 1, "a6": 1})
    a1 = sorted(r.order_number for r in out if r.alternateid == "a1")
    assert a1 == ["o1", "o2", "o3"]
    unmatched = {r.alternateid for r in out if r.order_line_id is None and r.order_number is None}
    assert unmatched == {"a2", "a4", "a5"}


def test_channel_mix_counts_repeats(spark):
    mix = {r.channel_class: (r.report_rows, r.customers) for r in customers.channel_mix(identities_df(spark), orders_df(spark)).collect()}
    assert mix == {"online": (3, 1), "store": (3, 3), "unassigned": (1, 1), "none": (1, 1)}


def test_expand_copies_spreads_large_counts(spark):
    df = spark.createDataFrame([("big", 25), ("one", 1), ("mid", 10)], "k string, copies long")
    out = customers.expand_copies(df, chunk=4)
    assert Counter(r.k for r in out.collect()) == Counter({"big": 25, "one": 1, "mid": 10})


def test_omni_and_segments(spark):
    omni = {r.cosmos_customerid: r for r in customers.omni_customers(identities_df(spark)).collect()}
    assert omni["c1"].is_omni == 1 and omni["c1"].identities == 2
    assert omni["c4"].is_none == 0 and omni["c4"].is_store == 0
    seg = {r.cosmos_customerid: r for r in customers.customer_segments(orders_df(spark), identities_df(spark), AS_OF).collect()}
    assert set(seg) == {"c1", "c2", "c3", "c4", "c5", "c6", "c7", "c8"}
    assert seg["c1"].max_date == "2020-03-01" and seg["c1"].is_omni == 1 and seg["c1"].identities == 2
    assert seg["c5"].identities == 0 and seg["c5"].is_store == 0
    assert seg["c7"].max_date == "unknown" and seg["c7"].is_36_months == 0


def _union_find(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, _, _ in rows:
        parent.setdefault(c, c)
    first = {}
    for c, t, a in rows:
        key = (t, a)
        if key in first:
            ra, rb = find(first[key]), find(c)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        else:
            first[key] = c
    groups = {}
    for c in parent:
        groups.setdefault(find(c), []).append(c)
    return {c: (min(g), len(g)) for g in groups.values() for c in g}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    # Made-up identity rows for the test: chains, stars, shared ids and loners.
    rows = [(f"c{i:03d}", "email", f"e{rng.randrange(60)}") for i in range(120)]
    rows += [(f"c{i:03d}", "phone", f"p{i // 2}") for i in range(0, 120, 3)]
    rows += [(f"c{i:03d}", "loyalty_card", f"l{i}") for i in range(120, 140)]
    rows += [(f"c{i:03d}", "email", f"chain{i}") for i in range(140, 170)] + [(f"c{i + 1:03d}", "email", f"chain{i}") for i in range(140, 169)]
    ids = spark.createDataFrame(rows, "cosmos_customerid string, alternateid_type string, alternateid string")
    got = {r.cosmos_customerid: (r.component_id, r.component_size) for r in components.identity_components(ids).collect()}
    assert got == _union_find(rows)


def test_a_hot_customer_is_expanded_by_many_tasks(spark):
    # One identity owns 400,000 report rows, as a customer holding a third of all orders would.
    df = spark.createDataFrame([("hot", 400_000), ("cold", 3)], "k string, copies long")
    out = customers.expand_copies(df, chunk=50_000).withColumn("pid", F.spark_partition_id())
    per_task = out.where(F.col("k") == "hot").groupBy("pid").count().collect()
    assert sum(r["count"] for r in per_task) == 400_000
    assert len(per_task) >= 4
    assert max(r["count"] for r in per_task) <= 400_000 // 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_of_the_identity_table_match_union_find(spark, folder):
    import os

    from shopstream.plans import jobs
    from shopstream.sources import feeds, lines

    from .conftest import tables_root

    path = os.path.join(tables_root(), folder)
    if not os.path.isdir(path):
        pytest.skip("no such table folder")
    ids = feeds.read_customer_identities(lines.load_table(spark, path, "identity_lines")).collect()
    rows = [(r.cosmos_customerid, r.alternateid_type, r.alternateid) for r in ids]
    got = {r.cosmos_customerid: (r.component_id, r.component_size) for r in jobs.identity_components(spark, path).collect()}
    assert got == _union_find(rows)


def test_a_hot_customers_tied_orders_are_spread_over_tasks(spark):
    # Made-up orders: one customer has 400,000 on its latest day and 1,000 before, others have a few.
    tied = spark.range(401_000).select(
        F.concat(F.lit("o"), "id").alias("order_number"), F.lit("").alias("cosmos_customerid"),
        F.when(F.col("id") < 1000, "2024-01-01").otherwise("2024-02-01").alias("header_purchase_date"),
    )
    few = spark.createDataFrame([("p1", "c", "2024-01-01"), ("p2", "c", "2024-03-01"), ("p3", "c", "2024-03-01"), ("p4", None, "2024-03-01")], "order_number string, cosmos_customerid string, header_purchase_date string")
    orders = tied.unionByName(few)
    got = customers.latest_orders(orders)
    assert got.columns == orders.columns
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else these small shares are merged again
    tasks = got.where("cosmos_customerid = ''").groupBy(F.spark_partition_id()).count().collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(r[1] for r in tasks) == 400_000 and max(r[1] for r in tasks) < 200_000
    assert got.exceptAll(customers.latest_orders(orders, hot_orders=10**9)).isEmpty() and got.count() == 400_002
