"""Approximate results stay within their stated error bounds of the exact ones."""

from __future__ import annotations

from shopstream.plans import jobs


def rel(a, b):
    return abs(a - b) / b


def test_hourly_visitor_estimates(spark, sf01):
    exact = {(r.product, r.timestamp_hour): r.unique_visitors for r in jobs.unique_visitors_hourly(spark, sf01).collect()}
    est = {(r.product, r.timestamp_hour): r.unique_visitors for r in jobs.approx_unique_visitors_hourly(spark, sf01).collect()}
    assert set(est) == set(exact)
    errors = [rel(est[k], v) for k, v in exact.items()]
    assert sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.25
    assert all(rel(est[k], v) <= 0.05 for k, v in exact.items() if v <= 100)
    assert min(est.values()) >= 1


def test_daily_visitor_estimates(spark, sf01):
    act = jobs.read_activity(spark, sf01)
    from pyspark.sql import functions as F

    from shopstream.functions import epoch_date

    exact = dict(act.groupBy(epoch_date(F.col("timestamp_hour")).alias("d")).agg(F.count_distinct("visitor")).collect())
    rows = jobs.approx_daily_visitors(spark, sf01).collect()
    errors = [rel(r.visitors, exact[r.event_date]) for r in rows]
    assert len(rows) == len(exact)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.15
    lines = dict(act.groupBy(epoch_date(F.col("timestamp_hour")).alias("d")).count().collect())
    assert all(r.lines == lines[r.event_date] for r in rows)


def test_heavy_hitters_and_quantiles(spark, sf01):
    act = jobs.read_activity(spark, sf01)
    n = act.count()
    per_product = dict(act.groupBy("product").count().collect())
    hh = dict(jobs.heavy_hitter_products(spark, sf01).collect())
    assert {p for p, c in per_product.items() if c >= 0.01 * n} <= set(hh)
    assert all(per_product[p] >= 0.005 * n and abs(c - per_product[p]) <= 0.001 * n for p, c in hh.items())
    per_visitor = sorted(act.groupBy("visitor").count().toPandas()["count"])
    q = {r.q: r for r in jobs.visitor_activity_quantiles(spark, sf01).collect()}
    v = len(per_visitor)
    assert q[1.0].lines_per_visitor == per_visitor[-1]
    for p in (0.5, 0.9, 0.99, 0.999):
        assert q[p].visitors == v
        value = q[p].lines_per_visitor
        lo = per_visitor.index(value) + 1
        hi = v - per_visitor[::-1].index(value)
        target = p * v
        assert lo - 0.01 * v <= target <= hi + 0.01 * v
