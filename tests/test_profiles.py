"""Merged customer profiles, order histories and page paths on made-up rows."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from shopstream.operators import paths, profiles
from shopstream.operators.orders import order_history
from shopstream.plans import jobs
from shopstream.schemas import ORDER_FIELDS

from .test_sales import orders

IDENTITY = "line_id long, cosmos_customerid string, alternateid_type string, alternateid string, channel_name string, dt string"


def test_profiles_match_union_find(spark):
    r = random.Random(8)
    kinds = ["email", "phone", "atg_id_1", "loyalty_card", "other"]
    rows = [
        (i, f"c{r.randrange(60):02}", r.choice(kinds), r.choice(["", f"v{r.randrange(70)}"]), r.choice(["SITE", "STORE", "UNASSIGNED", None]), f"2024-0{r.randrange(1, 4)}")
        for i in range(120)
    ]
    rows += [(200, "", "email", "v1", "SITE", "2025"), (201, "cosmos_customerid", "email", "v1", "SITE", "2025")]
    sold = [(f"c{r.randrange(80):02}", "2024-03-01", "2.50", "") for _ in range(100)] + [("c00", "2024-07-01", "9", "")]
    got = {x.profile_id: x for x in profiles.unified_customers(spark.createDataFrame(rows, IDENTITY), orders(spark, sold), "2024-06-01").collect()}

    rows, sold = rows[:-2], sold[:-1]
    group = {c: c for c in {x[1] for x in rows} | {s[0] for s in sold}}
    holders = defaultdict(set)
    for _, customer, kind, value, *_ in rows:
        if value:
            holders[kind, value].add(customer)
    for _ in group:
        for linked in holders.values():
            least = min(group[c] for c in linked)
            group.update({c: least for c in linked})
    assert set(got) == set(group.values())
    for profile, x in got.items():
        mine = [row for row in rows if group[row[1]] == profile]
        n = sum(group[s[0]] == profile for s in sold)
        assert (x.customer_ids, x.orders, x.net_sales) == (sum(g == profile for g in group.values()), n, Decimal("2.50") * n)
        newest = lambda kind: max(((row[5], row[0], row[3]) for row in mine if row[2] == kind and row[3]), default=(None,) * 3)[2]
        assert (x.atg_id, x.email, x.loyalty_card, x.phone) == tuple(map(newest, ("atg_id_1", "email", "loyalty_card", "phone")))
        assert x.is_omni == int(x.is_online == 1 and x.is_store == 1)


def test_profiles_keep_every_order(spark, sf01):
    total = lambda df: tuple(df.agg(F.sum("orders"), F.sum("net_sales")).first())
    merged, single = jobs.unified_customers(spark, sf01, jobs.EXAMPLE_AS_OF), jobs.customer_value_scores(spark, sf01, jobs.EXAMPLE_AS_OF)
    assert total(merged) == total(single)


def test_order_versions_hold_until_the_next_change(spark):
    # (load date, amount, store) of one order's versions, with a repeat, a return to an old value and two versions of one load.
    versions = [(None, "1", None), ("2024-01", "1", None), ("2024-02", "2", "s"), ("2024-03", "1", None), ("2024-03", "1", None), ("2024-04", "1", "")]
    given = spark.createDataFrame([("o", *v) for v in versions], "order_number string, dt string, total_net_amount string, storeid string")
    archive = given.select(*[F.col(c) if c in given.columns else F.lit(None).cast("string").alias(c) for c in ORDER_FIELDS])
    got = order_history(archive, archive.withColumn("line_id", F.lit(1)).limit(0)).orderBy(F.col("valid_from").asc_nulls_first()).collect()
    assert [(x.total_net_amount, x.storeid, x.valid_from, x.valid_to, x.is_current) for x in got] == [
        ("1", None, None, "2024-02", False), ("2", "s", "2024-02", "2024-03", False), ("1", None, "2024-03", "2024-04", False), ("1", "", "2024-04", None, True),
    ]


def test_paths_do_not_depend_on_the_time_ranges(spark):
    r = random.Random(2)
    rows = [(i, r.randrange(200) * 600_000, r.choice("uvw"), r.choice(["a", "b", "c", ""]), r.choice(["page_view"] * 9 + ["purchase"])) for i in range(700)]
    activity = spark.createDataFrame(rows, "line_id long, timestamp_ms long, visitor string, page string, action string")
    found = [sorted(map(tuple, paths.path_conversion_rates(activity, range_ms=ms).collect())) for ms in (600_000, 3_600_000, 10**12)]
    assert found[0] == found[1] == found[2] and len(found[0]) > 20
    assert all(p2 not in (p1, p3) and bought <= n for p1, p2, p3, n, bought, _ in found[0])
    for ms, busy in ((600_000, 0), (3_600_000, 0), (3_600_000, 230)):
        assert sorted(map(tuple, paths.path_conversion_rates(activity, range_ms=ms, busy_rows=busy).collect())) == found[0]


def test_rows_without_page_or_visitor_are_no_steps(spark):
    rows = [(1, 0, "v", "a", "x"), (2, 1, "v", None, "x"), (3, 2, "v", "b", "x"), (4, 3, "v", "c", "purchase"), (5, 4, None, "d", "x")] + [(6, 5, "v", "d", None)] * 2
    activity = spark.createDataFrame(rows, "line_id long, timestamp_ms long, visitor string, page string, action string")
    for busy in (0, 100):
        assert list(map(tuple, paths.path_conversion_rates(activity, range_ms=2, busy_rows=busy).collect())) == [("a", "c", "d", 1, 0, 0.0)]
    assert paths.path_conversion_rates(activity.limit(0)).collect() == []


def test_steps_are_followed_without_another_shuffle_of_the_rows(spark):
    rows = spark.range(500).selectExpr("id AS line_id", "id * 1000 AS timestamp_ms", "string(id % 9) AS visitor", "string(id % 7) AS page", "'page_view' AS action")
    kept = paths.rows_in_ranges(rows, 1_800_000, 3_600_000, 100_000).persist()
    kept.count()
    steps = paths.with_visits(kept).withColumn("before", F.lag("page").over(Window.partitionBy("visitor", "range").orderBy("at")))
    # The plan of the kept rows is part of both plans.
    shuffles = [df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(visitor") for df in (kept, steps)]
    kept.unpersist()
    assert shuffles[0] == shuffles[1] > 0
