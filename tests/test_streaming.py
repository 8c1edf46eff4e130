"""Streaming jobs end with the batch results, across a stop and a restart."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from shopstream.operators import activity, quality
from shopstream.sources import feeds, lines
from shopstream.streaming import jobs as stream


def land(table, folder, days):
    """Write the lines of the given file days as arrival files."""
    day = F.regexp_extract("file_name", r"(\d{4}-?\d{2}-?\d{2})", 1)
    part = table.where(day.isin(days)).withColumn("day", day)
    part.repartition("day").sortWithinPartitions("line_id").drop("day").write.mode("append").parquet(folder)


def days_of(table):
    day = F.regexp_extract("file_name", r"(\d{4}-?\d{2}-?\d{2})", 1)
    return sorted(r[0] for r in table.select(day).distinct().collect())


def run_in_two_parts(spark, table, start, tmp_dir):
    source, checkpoint, output = f"{tmp_dir}/in", f"{tmp_dir}/ck", f"{tmp_dir}/out"
    days = days_of(table)
    half = len(days) // 2
    land(table, source, days[:half])
    start(spark, source, checkpoint, output, files_per_batch=3)
    land(table, source, days[half:])
    start(spark, source, checkpoint, output, files_per_batch=3)
    return stream.read_result(spark, output)


def same(a, b):
    return Counter(tuple(r) for r in a.collect()) == Counter(tuple(r) for r in b.select(*a.columns).collect())


def test_hourly_actions_survive_restart(spark, sf001, tmp_dir):
    table = lines.load_table(spark, sf001, "weblog_lines")
    got = run_in_two_parts(spark, table, stream.start_hourly_actions, tmp_dir)
    assert same(got, activity.action_counts(feeds.read_activity(table)))


def test_incremental_report_survives_restart(spark, sf001, tmp_dir):
    table = lines.load_table(spark, sf001, "weblog_lines")
    got = run_in_two_parts(spark, table, stream.start_incremental_product_activity, tmp_dir)
    assert same(got, activity.product_activity(feeds.read_activity(table)))


def test_unique_visitors_survive_restart(spark, sf001, tmp_dir):
    table = lines.load_table(spark, sf001, "weblog_lines")
    got = run_in_two_parts(spark, table, stream.start_unique_visitors, tmp_dir)
    assert same(got, activity.unique_visitors(feeds.read_activity(table)))


def test_order_staging_lands_each_line_once(spark, sf001, tmp_dir):
    table = lines.load_table(spark, sf001, "order_lines")
    got = run_in_two_parts(spark, table, stream.start_order_staging, tmp_dir)
    assert same(got, feeds.read_purchase_orders(table))
    # Running again with nothing new changes nothing.
    stream.start_order_staging(spark, f"{tmp_dir}/in", f"{tmp_dir}/ck", f"{tmp_dir}/out")
    assert stream.read_result(spark, f"{tmp_dir}/out").count() == got.count()


def counts(spark, **groups):
    """A batch of changed groups: the count of each product in hour 0."""
    return spark.createDataFrame([(p, 0, n) for p, n in groups.items()], "product string, timestamp_hour long, n long")


def current(spark, out):
    return {r["product"]: r.n for r in stream.read_result(spark, out).collect()}


def test_half_written_changes_are_ignored(spark, tmp_dir):
    out = f"{tmp_dir}/result"
    save = stream.save_changes(out)
    save(counts(spark, a=1, b=1), 0)
    save(counts(spark, a=2), 1)
    # The folder of a batch whose write never finished has no commit marker.
    os.remove(f"{out}/changes-{1:012d}/_SUCCESS")
    assert current(spark, out) == {"a": 1, "b": 1}


def test_merged_changes_keep_every_group_and_old_folders_go(spark, tmp_dir):
    out = f"{tmp_dir}/result"
    save = stream.save_changes(out, compact_every=2)
    for batch in range(6):
        save(counts(spark, a=batch, **{f"only{batch}": 1}), batch)
        if batch == 3:
            save(counts(spark, a=batch, only3=1), batch)
        assert current(spark, out) == {"a": batch} | {f"only{i}": 1 for i in range(batch + 1)}
    assert sorted(os.listdir(out)) == [f"{kind}-{n:012d}" for kind, n in [("changes", 4), ("changes", 5), ("totals", 3), ("totals", 5)]]


def test_a_batch_saves_only_the_groups_it_changes(spark, sf001, tmp_dir):
    source, checkpoint, output = f"{tmp_dir}/in", f"{tmp_dir}/ck", f"{tmp_dir}/out"
    table = lines.load_table(spark, sf001, "weblog_lines")
    land(table, source, days_of(table))
    stream.start_hourly_actions(spark, source, checkpoint, output, files_per_batch=1000)
    one = table.where(F.col("line").contains("page_view")).orderBy("line_id").limit(1)
    one.write.mode("append").parquet(source)
    stream.start_hourly_actions(spark, source, checkpoint, output)
    assert spark.read.parquet(f"{output}/changes-{1:012d}").count() == 1
    assert same(stream.read_result(spark, output), activity.action_counts(feeds.read_activity(table.union(one))))


def test_a_batch_replayed_after_a_crash_counts_once(spark, sf001, tmp_dir):
    table = lines.load_table(spark, sf001, "weblog_lines")
    source, checkpoint, output = f"{tmp_dir}/in", f"{tmp_dir}/ck", f"{tmp_dir}/out"
    days = days_of(table)
    land(table, source, days)
    stream.start_incremental_product_activity(spark, source, checkpoint, output, files_per_batch=10)
    # Forget that the last batch committed, as if the job died right after writing its result.
    commits = f"{checkpoint}/commits"
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    stream.start_incremental_product_activity(spark, source, checkpoint, output, files_per_batch=10)
    assert same(stream.read_result(spark, output), activity.product_activity(feeds.read_activity(table)))


def test_late_lines_are_flagged_once_across_restarts(spark, sf001, tmp_dir):
    table = lines.load_table(spark, sf001, "weblog_lines")
    want = quality.late_event_alerts(table)
    got = run_in_two_parts(spark, table, stream.start_late_event_alerts, tmp_dir)
    assert want.count() > 0 and same(got, want)
    # Forget that the last batch committed, as if the job died right after writing its alerts.
    commits = f"{tmp_dir}/ck/commits"
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    if os.path.exists(os.path.join(commits, f".{last}.crc")):
        os.remove(os.path.join(commits, f".{last}.crc"))
    stream.start_late_event_alerts(spark, f"{tmp_dir}/in", f"{tmp_dir}/ck", f"{tmp_dir}/out", files_per_batch=3)
    assert same(stream.read_result(spark, f"{tmp_dir}/out"), want)


def test_an_old_file_that_arrives_last_still_gives_its_alerts(spark, tmp_dir):
    def log(name, *times):  # made-up lines
        return spark.createDataFrame([(i, name, f"{t}\tR\tpage_view\t\tV\tP\tX") for i, t in enumerate(times)], "line_id long, file_name string, line string")

    folders = f"{tmp_dir}/in", f"{tmp_dir}/ck", f"{tmp_dir}/out"
    log("new", 10**12, 10**12 - 3_600_000).write.mode("append").parquet(folders[0])
    stream.start_late_event_alerts(spark, *folders)
    assert stream.read_result(spark, folders[2]).collect() == []
    log("old", 4_000_000, 0, 5_000_000).coalesce(1).write.mode("append").parquet(folders[0])
    stream.start_late_event_alerts(spark, *folders)
    assert [tuple(r) for r in stream.read_result(spark, folders[2]).collect()] == [(1, "old", 0, 4_000_000)]


def test_reports_remember_nothing_in_memory(spark, sf001, tmp_dir):
    # Spark keeps a stream's state in the `state` folder of its checkpoint, and in the executors' memory.
    run_in_two_parts(spark, lines.load_table(spark, sf001, "weblog_lines"), stream.start_unique_visitors, tmp_dir)
    assert "offsets" in os.listdir(f"{tmp_dir}/ck") and "state" not in os.listdir(f"{tmp_dir}/ck")


def test_visitors_count_once_across_merges_and_replays(spark, tmp_dir):
    out = f"{tmp_dir}/result"
    add = stream.add_counts(out, stream.count_first_visits(out, compact_every=2))
    for batch in range(6):
        # One new visitor a batch, all earlier ones again, and once a product without visits before.
        rows = [("p", 0, f"v{i}") for i in range(batch + 1)] * 2 + [(None, batch, "v")]
        for _ in range(1 + (batch in (3, 4))):
            add(spark.createDataFrame(rows, "product string, timestamp_hour long, visitor string"), batch)
        got = {(r["product"], r.timestamp_hour): r.unique_visitors for r in stream.read_result(spark, out).collect()}
        assert got == {("p", 0): batch + 1} | {(None, i): 1 for i in range(batch + 1)}
    assert f"rows-{0:012d}" not in os.listdir(f"{out}/visitors")


def test_a_batch_saves_only_visitors_who_are_new_to_a_group(spark, tmp_dir):
    add = stream.add_counts(tmp_dir, stream.count_first_visits(tmp_dir))
    first = [("p", 0, "v"), ("p", 9, "v"), (None, 0, "v"), ("p", None, "v"), ("p", 0, None), ("q", 5, "v")]
    for batch, rows in enumerate((first, [*first[:5] * 2, ("p", 0, "w"), ("q", 0, "v")], first[:5])):
        add(spark.createDataFrame(rows, "product string, timestamp_hour long, visitor string"), batch)
    saved = [sorted(map(tuple, spark.read.parquet(f"{tmp_dir}/visitors/rows-{batch:012d}").collect()), key=str) for batch in range(3)]
    assert saved == [sorted(first, key=str), [("p", 0, "w"), ("q", 0, "v")], []]
    got = {(r["product"], r.timestamp_hour): r.unique_visitors for r in stream.read_result(spark, tmp_dir).collect()}
    assert got == {("p", 0): 3, ("p", 9): 1, (None, 0): 1, ("p", None): 1, ("q", 5): 1, ("q", 0): 1}


def test_hourly_actions_need_no_state_store(spark, sf001, tmp_dir):
    table = lines.load_table(spark, sf001, "weblog_lines")
    land(table, f"{tmp_dir}/in", days_of(table)[:2])
    stream.start_hourly_actions(spark, f"{tmp_dir}/in", f"{tmp_dir}/ck", f"{tmp_dir}/out")
    assert "offsets" in os.listdir(f"{tmp_dir}/ck") and "state" not in os.listdir(f"{tmp_dir}/ck")
