"""Attribution, visits and product affinity on made-up activity, with one visitor who fills most of it."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import Window
from pyspark.sql import functions as F

from shopstream.operators import affinity, visits

SCHEMA = "line_id long, timestamp_ms long, visitor string, referrer string, action string, page string, product string"
MINUTE = 60_000
LARGEST = 2**63 - 1


def activity(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows, 1)], SCHEMA)


def busy_log(seed: int, n: int):
    """A log in which one crawler has most rows, some at the same time, and not in order."""
    draw = random.Random(seed)
    return [
        (
            draw.randrange(400) * 7 * MINUTE - 60 * MINUTE, draw.choice(["crawler"] * 4 + ["a", "b", "c"]),
            draw.choice(["Internal"] * 6 + ["Search", "Mail"]), draw.choice(["purchase", "page_view", "add_to_cart", "other"]),
            f"P{draw.randrange(4)}", f"X{draw.randrange(12)}",
        )
        for _ in range(n)
    ]


def by_visitor(rows):
    out = defaultdict(list)
    for i, r in enumerate(rows, 1):
        out[r[1]].append((r[0], i, *r[2:]))
    return {v: sorted(x) for v, x in out.items()}


def test_purchases_are_credited_to_the_last_outside_referrer(spark):
    rows = [
        (0, "v", "Search", "page_view", "", "A"),
        (5 * 60 * MINUTE, "v", "Internal", "page_view", "", "A"),
        (49 * 60 * MINUTE, "v", "Internal", "purchase", "", "A"),  # two days later, nothing from outside between
        (50 * 60 * MINUTE, "v", "Mail", "purchase", "", "B"),  # brings itself
        (50 * 60 * MINUTE, "v", "Internal", "purchase", "", "C"),  # same time, later line
        (0, "w", "Internal", "purchase", "", "A"),  # never came from outside
        (-LARGEST, "x", "", "page_view", "", "A"),
        (LARGEST, "x", "Internal", "purchase", "", "A"),
    ]
    got = {r.line_id: (r.referrer, r.touch_line_id, r.touch_age_ms) for r in visits.purchase_attribution(activity(spark, rows)).collect()}
    assert got == {
        3: ("Search", 1, 49 * 60 * MINUTE), 4: ("Mail", 4, 0), 5: ("Mail", 4, 0), 6: (None, None, None), 8: ("", 7, LARGEST),
    }


def test_attribution_equals_a_walk_through_each_visitor(spark):
    rows = busy_log(1, 3000)
    want = {}
    for events in by_visitor(rows).values():
        touch = None
        for t, i, referrer, action, _, _ in events:
            touch = (referrer, i, t) if referrer != "Internal" else touch
            if action == "purchase":
                want[i] = (touch[0], touch[1], t - touch[2]) if touch else (None, None, None)
    got = {r.line_id: (r.referrer, r.touch_line_id, r.touch_age_ms) for r in visits.purchase_attribution(activity(spark, rows)).collect()}
    assert got == want


def test_a_visit_ends_after_more_than_thirty_minutes(spark):
    rows = [
        (50 * MINUTE, "v", "Search", "page_view", "P1", "A"),
        (80 * MINUTE, "v", "Internal", "purchase", "P2", "A"),  # exactly 30 minutes, in the next hour
        (110 * MINUTE + 1, "v", "Internal", "signup", "P3", "A"),  # a millisecond more
        (80 * MINUTE, "v", "Internal", "add_to_cart", "P4", "A"),
        (-LARGEST, "w", "Mail", "page_view", "P1", "A"),
        (LARGEST, "w", "Mail", "page_view", "P1", "A"),
    ]
    got = sorted(map(tuple, visits.visitor_sessions(activity(spark, rows)).collect()))
    assert got == [
        ("v", 50 * MINUTE, 80 * MINUTE, 3, 1, 1, 1, "Search", "P1"),
        ("v", 110 * MINUTE + 1, 110 * MINUTE + 1, 1, 0, 0, 0, "Internal", "P3"),
        ("w", -LARGEST, -LARGEST, 1, 0, 0, 1, "Mail", "P1"),
        ("w", LARGEST, LARGEST, 1, 0, 0, 1, "Mail", "P1"),
    ]


def test_visits_equal_a_walk_through_each_visitor(spark):
    rows = busy_log(2, 2000)
    want = []
    for visitor, events in by_visitor(rows).items():
        last = None
        for t, _, referrer, action, page, _ in events:
            if last is None or t - last > 30 * MINUTE:
                want.append([visitor, t, t, 0, 0, 0, 0, referrer, page])
            last = want[-1][2] = t
            want[-1][3] += 1
            for k, name in enumerate(("purchase", "add_to_cart", "page_view"), 4):
                want[-1][k] += action == name
    for hours in (1, 24):
        got = visits.visitor_sessions(activity(spark, rows), range_ms=hours * 60 * MINUTE)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want))


def test_a_visit_can_last_for_hours(spark):
    rows = spark.range(20_000).select(
        F.col("id").alias("line_id"), (F.col("id") * 3600).alias("timestamp_ms"), F.lit("crawler").alias("visitor"),
        *[F.lit("x").alias(c) for c in ("referrer", "action", "page", "product")],
    )
    assert [(r.lines, r.session_end) for r in visits.visitor_sessions(rows).collect()] == [(20_000, 19_999 * 3600)]


def test_affinity_equals_a_comparison_of_all_products(spark):
    rows = busy_log(3, 400) + [(0, "everything", "Mail", "page_view", "", f"X{i}") for i in range(14)] + [(0, "loner", "Mail", "page_view", "", "Alone")]
    seen = defaultdict(set)
    for r in rows:
        seen[r[5]].add(r[1])
    want = Counter()
    for a in seen:
        shares = {b: (len(seen[a] & seen[b]), len(seen[a] | seen[b])) for b in seen if b != a and seen[a] & seen[b]}
        for b, (n, m) in shares.items():
            rank = 1 + sum(x * m > n * y for x, y in shares.values())
            if rank <= 3:
                want[(a, b, n, n / m, rank)] += 1
    for portion in (1000, 4):
        got = affinity.product_affinity(activity(spark, rows), best=3, products_per_task=portion)
        assert Counter(map(tuple, got.collect())) == want
    assert affinity.product_affinity(activity(spark, rows).limit(0)).collect() == []


def test_affinity_pairs_no_missing_visitor_or_product(spark):
    seen = [("v", "A"), ("v", "A"), ("v", "B"), ("v", None), ("w", "A"), (None, "A"), (None, "B")]
    got = affinity.product_affinity(spark.createDataFrame(seen, "visitor string, product string")).collect()
    assert sorted(map(tuple, got)) == [("A", "B", 1, 0.25, 1), ("B", "A", 1, 0.25, 1)]


def test_only_the_products_of_busy_visitors_are_shuffled_to_be_paired(spark):
    who = spark.range(600).select((F.col("id") % 40).cast("string").alias("who"), "id")
    rows = who.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("who"))).persist()
    rows.count()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = affinity.common_products(rows.withColumnRenamed("who", "visitor"), 1000)._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    rows.unpersist()
    # One shuffle for either side of the join on portions, none for the join of all other visitors.
    assert plan.count("SortMergeJoin [visitor") == 2
    assert plan.count("Exchange hashpartitioning(visitor") == plan.count("REPARTITION_BY_NUM") == 2
