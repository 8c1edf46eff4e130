"""The daily report straight from raw text files."""

from __future__ import annotations

from collections import Counter

from shopstream.operators.activity import product_activity
from shopstream.plans import jobs
from shopstream.sources import read_activity
from shopstream.streaming import read_result, start_incremental_product_activity

from .helpers import line_table, tsv


def test_text_files_give_the_report_of_their_lines(spark, tmp_path):
    lines = [tsv("1710000000000", "r", "page_view", "", "v", "p", name) for name in ("a", "b\r", "b", "a")] + ["cut\tshort", ""]
    (tmp_path / "log" / "day").mkdir(parents=True)
    (tmp_path / "log" / "one.tsv").write_bytes("\n".join(lines[:3]).encode())
    (tmp_path / "log" / "day" / "two.tsv").write_bytes(("\n".join(lines[3:]) + "\n").encode())
    (tmp_path / "log" / "empty.tsv").write_bytes(b"")
    got = jobs.text_log_activity_report(spark, str(tmp_path / "log"), str(tmp_path / "out"))
    assert Counter(got.collect()) == Counter(product_activity(read_activity(line_table(spark, lines))).collect())
    assert {r["product"]: r.page_view_count for r in got.collect()} == {"a": 2, "b\r": 1, "b": 1}
    start_incremental_product_activity(
        spark, str(tmp_path / "log"), str(tmp_path / "progress"), str(tmp_path / "stream"), files_per_batch=1, text_files=True
    )
    assert Counter(read_result(spark, str(tmp_path / "stream")).select(got.columns).collect()) == Counter(got.collect())
