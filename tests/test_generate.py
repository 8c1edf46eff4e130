"""Synthetic clickstream, catalogue draws and line samples."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from shopstream.operators import generate, sampling
from shopstream.sources import lines


def catalogues(spark, folder):
    return lines.load_table(spark, folder, "product_catalogue"), lines.load_table(spark, folder, "referrer_catalogue")


def test_same_rows_at_any_partitioning(spark, sf001):
    products, referrers = catalogues(spark, sf001)
    a = generate.generate_clickstream(spark, 3000, products, referrers, seed=5, start_ms=0, num_partitions=1)
    b = generate.generate_clickstream(spark, 3000, products, referrers, seed=5, start_ms=0, num_partitions=7)
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())
    c = generate.generate_clickstream(spark, 3000, products, referrers, seed=6, start_ms=0)
    assert sorted(tuple(r) for r in a.collect()) != sorted(tuple(r) for r in c.collect())


def test_small_counts(spark, sf001):
    products, referrers = catalogues(spark, sf001)
    assert generate.generate_clickstream(spark, 0, products, referrers, seed=1, start_ms=0).count() == 0
    assert generate.generate_clickstream(spark, 1, products, referrers, seed=1, start_ms=0).count() == 1


def test_distributions_and_rules(spark, sf001):
    products, referrers = catalogues(spark, sf001)
    n = 100_000
    start = 1_700_000_000_000
    ev = generate.generate_clickstream(spark, n, products, referrers, seed=11, start_ms=start).cache()
    assert ev.count() == n
    actions = dict(ev.groupBy("action").count().collect())
    assert abs(actions["purchase"] / n - 0.0294) <= 0.003
    assert abs(actions["add_to_cart"] / n - 0.0244) <= 0.003
    refs = dict(ev.groupBy("referrer").count().collect())
    assert len(refs) == referrers.count()
    assert all(abs(v / n - 1 / 8) <= 0.01 for v in refs.values())
    entries = {r.entry for r in products.collect()}
    assert {r.product for r in ev.select("product").distinct().collect()} <= entries
    assert ev.where((F.col("referrer") == "Internal") != (F.col("prevPage") != "")).count() == 0
    bad_time = ev.where(F.col("timestamp_ms") != F.lit(start) + F.floor((F.col("event_no") - 1) / 50) * (750 * 480))
    assert bad_time.count() == 0
    assert ev.where(~F.col("visitor").rlike(r"^Visitor-[0-9]+$") | ~F.col("page").rlike(r"^Page-([0-9]|1[0-4])$")).count() == 0
    ev.unpersist()


def test_catalogue_draw_shares(spark, sf001):
    products, _ = catalogues(spark, sf001)
    base = spark.range(1, 200_001).withColumnRenamed("id", "line_id")
    drawn = sampling.sample_catalogue(base, products, seed=3)
    counts = Counter(dict(drawn.groupBy("drawn").count().collect()))
    weights = Counter(r.entry for r in products.collect())
    total_lines = sum(weights.values())
    n = sum(counts.values())
    assert n == 200_000
    assert set(counts) <= set(weights)
    for entry, w in weights.items():
        assert abs(counts[entry] / n - w / total_lines) <= 0.2 * w / total_lines


def test_sample_rows_bounds_and_reproducibility(spark, sf01):
    raw = lines.load_table(spark, sf01, "weblog_lines")
    n = raw.count()
    f = 0.01
    s1 = sampling.sample_rows(raw, f, seed=9)
    k = s1.count()
    assert abs(k - f * n) <= 4 * math.sqrt(n * f * (1 - f))
    assert s1.select("line_id").distinct().count() == k
    s2 = sampling.sample_rows(raw.repartition(5), f, seed=9)
    assert sorted(r.line_id for r in s1.collect()) == sorted(r.line_id for r in s2.collect())


def test_generated_lines_read_back_and_report(spark, sf001, tmp_dir):
    from shopstream.functions import hour_bucket
    from shopstream.plans import jobs
    from shopstream.sources import feeds

    records = 5000
    target = f"{tmp_dir}/clicks"
    produced = jobs.clickstream_producer(spark, sf001, target=target, records=records, seed=4)
    assert produced.count() == records
    events = jobs.generate_clickstream(spark, sf001, records=records, seed=4)
    back = feeds.read_activity(lines.scan_lines(spark, target)).drop("line_id")
    want = events.select(hour_bucket(F.col("timestamp_ms")).alias("timestamp_hour"), "referrer", "action", "prevPage", "visitor", "page", "product")
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in want.collect())
    jobs.clickstream_producer(spark, sf001, target=target, records=records, seed=4)
    assert spark.read.text(target).count() == 2 * records
    report = jobs.synthetic_activity_report(spark, sf001, target=f"{tmp_dir}/chain", records=records, seed=4)
    totals = report.agg(F.sum("purchase_count") + F.sum("add_to_cart_count") + F.sum("page_view_count")).first()[0]
    assert totals == records
