"""Parquet staging, schema merging, TSV export and the raw-line quality views."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shopstream.operators import activity, quality
from shopstream.plans import jobs
from shopstream.sources import feeds, lines, parquet, tsv

from .helpers import line_table, tsv as join_tabs


def test_schema_merge(spark, tmp_dir):
    parquet.write_parquet(spark.createDataFrame([("1", "x")], "a string, b string"), f"{tmp_dir}/p1")
    parquet.write_parquet(spark.createDataFrame([("2", "y")], "a string, c string"), f"{tmp_dir}/p2")
    got = parquet.read_parquet_merged(spark, f"{tmp_dir}/p1", f"{tmp_dir}/p2").select("a", "b", "c")
    assert sorted(tuple(r) for r in got.collect()) == [("1", "x", None), ("2", None, "y")]
    parquet.write_parquet(spark.createDataFrame([(3,)], "a int"), f"{tmp_dir}/p3")
    with pytest.raises(Exception, match="CANNOT_MERGE_SCHEMAS"):
        parquet.read_parquet_merged(spark, f"{tmp_dir}/p1", f"{tmp_dir}/p3").collect()


def _counts_fixture(spark):
    day = 19723 * 86_400_000  # 2024-01-01 00:00 UTC
    # Made-up activity lines for the test: (time, action, visitor, product).
    raw = [
        (day + 10, "page_view", "V1", "X"),
        (day + 20, "page_view", "V1", "X"),
        (day + 30, "add_to_cart", "V2", "X"),
        (day + 3_600_000, "purchase", "V1", "X"),
        (day + 40, "signup", "V3", "Y"),
    ]
    text = [join_tabs(str(t), "Direct", a, "", v, "P1", p) for t, a, v, p in raw]
    return feeds.read_activity(line_table(spark, text))


def test_daily_hourly_and_visitor_counts(spark):
    act = _counts_fixture(spark)
    daily = {r.product: (r.purchase_count, r.add_to_cart_count, r.page_view_count) for r in activity.product_activity(act).collect()}
    assert daily == {"X": (1, 1, 2), "Y": (0, 0, 0)}
    hourly = sorted((r.product, r.timestamp_hour % 86_400_000, r.purchase_count, r.add_to_cart_count, r.page_view_count, r.unique_visitors) for r in activity.product_activity_with_visitors(act).collect())
    assert hourly == [("X", 0, 0, 1, 2, 2), ("X", 3_600_000, 1, 0, 0, 1), ("Y", 0, 0, 0, 0, 1)]
    assert {r.timestamp_hour.isoformat() for r in activity.product_activity(act).collect()} == {"2024-02-01"}


def test_replace_refuses_foreign_folders(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "notes")
    os.makedirs(folder)
    with open(os.path.join(folder, "keep.txt"), "w") as f:
        f.write("not a dataset")
    with pytest.raises(FileExistsError):
        parquet.write_parquet(spark.range(3), folder)
    assert os.path.exists(os.path.join(folder, "keep.txt"))


def test_overwrite_and_append(spark, tmp_dir):
    act = _counts_fixture(spark)
    hourly = activity.product_activity_with_visitors(act)
    target = f"{tmp_dir}/result"
    parquet.write_parquet(hourly, target)
    parquet.write_parquet(hourly, target)
    assert spark.read.parquet(target).count() == 3
    out = f"{tmp_dir}/tsv"
    cols = ("timestamp_hour", "referrer", "action", "prevPage", "visitor", "page", "product")
    tsv.append_tsv(act, out, cols)
    tsv.append_tsv(act, out, cols)
    assert spark.read.text(out).count() == 10


def test_tsv_round_trip_and_rejects(spark, tmp_dir):
    # Made-up lines for the test; the last one carries a carriage return in its product.
    text = [
        join_tabs("7200005", "Internal", "page_view", "Page-3", "Visitor-1", "Page-4", '"Lüx, Ltd.",Tea'),
        join_tabs("1", "Direct", "purchase", "", "", "Page-0", "Soap"),
        join_tabs("5", "Direct", "purchase", "", "Visitor-2", "Page-0", "Soap\r"),
    ]
    act = feeds.read_activity(line_table(spark, text))
    out = f"{tmp_dir}/export"
    cols = ("timestamp_hour", "referrer", "action", "prevPage", "visitor", "page", "product")
    rejected = tsv.append_tsv(act, out, cols)
    assert [r.product for r in rejected.collect()] == ["Soap\r"]
    back = feeds.read_activity(lines.scan_lines(spark, out)).drop("line_id")
    want = act.where(~F.col("product").contains("\r")).drop("line_id")
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in want.collect())


def test_quarantine_and_parsed_rows_cover_every_line(spark, sf001):
    feeds_in = {
        "activity": lines.load_table(spark, sf001, "weblog_lines"),
        "order": lines.load_table(spark, sf001, "order_lines"),
        "identity": lines.load_table(spark, sf001, "identity_lines"),
    }
    bad = quality.malformed_lines(feeds_in)
    kept = {
        "activity": feeds.read_activity(feeds_in["activity"]).count(),
        "order": feeds.read_purchase_orders(feeds_in["order"]).count(),
        "identity": feeds.read_customer_identities(feeds_in["identity"]).count(),
    }
    bad_counts = dict(bad.groupBy("source").count().collect())
    for src, df in feeds_in.items():
        assert kept[src] + bad_counts.get(src, 0) == df.count()


def test_late_events_match_a_sequential_scan(spark):
    # Made-up log for the test: times go back and forth within two files.
    times_a = [0, 10_000_000, 5_000_000, 9_000_000, 20_000_000, 1, 19_000_000]
    times_b = [100, 50]
    rows = [(i + 1, "a.tsv", join_tabs(str(t), "R", "page_view", "", "V", "P", "X")) for i, t in enumerate(times_a)]
    rows += [(100 + i, "b.tsv", join_tabs(str(t), "R", "page_view", "", "V", "P", "X")) for i, t in enumerate(times_b)]
    df = spark.createDataFrame(rows, "line_id long, file_name string, line string")
    for chunk in (2, 1_000_000):
        got = {r.file_name: (r.lines, r.late_lines, r.max_lateness_ms) for r in quality.late_event_profile(df, chunk_lines=chunk).collect()}
        assert got == {"a.tsv": (7, 2, 19_999_999), "b.tsv": (2, 0, 0)}


def test_duplicates_and_dedup(spark, sf01):
    dup = jobs.duplicate_activity_lines(spark, sf01)
    assert dup.where(F.col("copies") < 2).count() == 0
    report = {(r.product, r.timestamp_hour): r for r in jobs.product_activity_report(spark, sf01).collect()}
    for r in jobs.deduplicated_product_activity(spark, sf01).collect():
        full = report[(r.product, r.timestamp_hour)]
        assert r.purchase_count <= full.purchase_count and r.page_view_count <= full.page_view_count


def test_staging_replaces(spark, sf001, tmp_dir):
    target = os.path.join(tmp_dir, "orders")
    first = jobs.stage_purchase_orders(spark, sf001, target).count()
    again = jobs.stage_purchase_orders(spark, sf001, target)
    assert again.count() == first
    nulls = again.select([F.sum(F.col(c).isNull().cast("int")) for c in again.columns]).first()
    assert all(v == 0 for v in nulls)


def test_bad_time_fails_report(spark):
    # Made-up line for the test with a deliberately broken time.
    bad = line_table(spark, [join_tabs("12x", "R", "purchase", "", "V", "P", "X")])
    with pytest.raises(PySparkException):
        activity.product_activity(feeds.read_activity(bad)).collect()
    assert quality.activity_time_validation(bad).count() == 1


def test_scanned_text_lines_keep_file_order(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "logs")
    os.makedirs(folder)
    for k in range(3):
        with open(os.path.join(folder, f"part-{k}.tsv"), "w") as f:
            f.write("".join(f"{k}-{i}\n" for i in range(200)))
    rows = lines.scan_lines(spark, folder).collect()
    assert len(rows) == 600
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append((r.line_id, int(r.line.split("-")[1])))
    assert len(by_file) == 3
    for pairs in by_file.values():
        assert [n for _, n in sorted(pairs)] == list(range(200))


def test_a_write_that_fails_leaves_the_old_table(spark, tmp_dir):
    target = f"{tmp_dir}/orders"
    parquet.write_parquet(spark.range(5), target)
    broken = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stopped midway"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(PySparkException):
        parquet.write_parquet(broken, target)
    assert spark.read.parquet(target).count() == 5
    assert os.listdir(tmp_dir) == ["orders"]


def test_a_table_can_be_merged_into_itself(spark, tmp_dir):
    target = f"{tmp_dir}/orders"
    parquet.stage_table(spark.range(5), target)
    for n in (6, 7):
        merged = parquet.stage_table(spark.read.parquet(target).union(spark.range(1)), target)
        assert merged.count() == n
    assert os.listdir(tmp_dir) == ["orders"]


def test_a_version_of_another_run_is_kept_aside(spark, tmp_dir):
    target = f"{tmp_dir}/orders"
    spark.range(5).write.parquet(target)  # not written by write_parquet, so not its own
    parquet.write_parquet(spark.range(3), target)
    assert spark.read.parquet(target).count() == 3
    (aside,) = [n for n in os.listdir(tmp_dir) if n != "orders"]
    assert aside.startswith(".orders.replaced-") and len(os.listdir(f"{tmp_dir}/{aside}")) > 1
