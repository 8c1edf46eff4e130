"""Every job that has SQL beside it returns exactly what DuckDB computes from that SQL."""

from __future__ import annotations

import pytest

from shopstream.plans import jobs

from .oracle import assert_same, sql_names, sql_text

# Recency results depend on the as-of instant; pin it.
PINNED = {"as_of": jobs.EXAMPLE_AS_OF}
ARGS = {
    "active_customers_report": PINNED,
    "active_customer_counts": PINNED,
    "order_recency_flags": PINNED,
    "order_months_since": PINNED,
    "customer_segments": PINNED,
    "customer_value_scores": PINNED,
    "cohort_lifetime_value": PINNED,
}


@pytest.mark.parametrize("name", sql_names())
def test_job_matches_sql(spark, sf01, name):
    df = getattr(jobs, name)(spark, sf01, **ARGS.get(name, {}))
    assert_same(df, sf01, sql_text(name))
