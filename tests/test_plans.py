"""Physical plan checks: no Python evaluation, one scan for latest orders,
partial limits and aggregation before shuffles, broadcast catalogue draws."""

from __future__ import annotations

import inspect

import pytest

from shopstream.plans import jobs
from shopstream.sources import load_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def batch_jobs():
    skip = {"append_activity_tsv", "clickstream_producer", "synthetic_activity_report"}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in skip:
            yield name


@pytest.mark.parametrize("name", sorted(batch_jobs()))
def test_no_python_evaluation(spark, sf001, tmp_dir, name):
    kwargs = {"as_of": jobs.EXAMPLE_AS_OF} if "as_of" in inspect.signature(getattr(jobs, name)).parameters else {}
    folder = sf001
    if name == "text_log_activity_report":  # reads a folder of raw logs instead of tables
        folder = f"{tmp_dir}/logs"
        load_table(spark, sf001, "weblog_lines").select("line").write.text(folder)
    text = plan_text(getattr(jobs, name)(spark, folder, **kwargs))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_latest_orders_scans_once_and_limits_before_the_shuffle(spark, sf001):
    text = plan_text(jobs.latest_orders(spark, sf001))
    assert text.count("FileScan") == 1
    assert "WindowGroupLimit" in text and "Partial" in text


def test_catalogue_draw_is_broadcast(spark, sf001):
    text = plan_text(jobs.sample_catalogue(spark, sf001))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_counts_are_combined_before_the_shuffle(spark, sf001):
    text = plan_text(jobs.hourly_action_counts(spark, sf001))
    assert "partial_count" in text
    assert "ReadSchema: struct<line:string>" in text
