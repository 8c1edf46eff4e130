"""The command-line entry point runs a job and saves its result."""

from __future__ import annotations

import os

import pytest

from shopstream.__main__ import job_names, main


def test_cli_writes_the_result(spark, sf001, tmp_dir):
    out = os.path.join(tmp_dir, "counts")
    assert main(["active_customer_counts", sf001, "--as-of", "2024-06-01 00:00:00", "--output", out]) == 0
    row = spark.read.parquet(out).first()
    assert row.active_12 <= row.active_24 <= row.active_36 <= row.customers


def test_cli_rejects_as_of_for_jobs_without_one(sf001):
    assert "product_activity_report" in job_names()
    with pytest.raises(SystemExit):
        main(["hourly_action_counts", sf001, "--as-of", "2024-06-01 00:00:00"])
