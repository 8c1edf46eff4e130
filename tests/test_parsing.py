"""Feed parsing: field splitting, width checks and the activity time rules."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shopstream.sources import feeds

from .helpers import TAB, line_table, tsv

# Five middle fields of an activity line: referrer, action, prevPage, visitor, page.
B = tsv("Direct", "page_view", "", "V1", "P1")


def activity(spark, lines, **kw):
    return feeds.read_activity(line_table(spark, lines), **kw)


def test_split_examples(spark):
    # Made-up lines for the test, including deliberately malformed ones.
    df = feeds.field_counts(line_table(spark, ["a\t\tb", "a\tb\t\t", "", "\t\t", "\ta", "x\r"]))
    got = {r.line_id: (r.fields, r.n_fields) for r in df.collect()}
    assert got[1] == (["a", "", "b"], 3)
    assert got[2] == (["a", "b"], 2)
    assert got[3] == ([""], 1)
    assert got[4] == ([""], 1)
    assert got[5] == (["", "a"], 2)
    assert got[6] == (["x\r"], 1)


def test_hour_cut_and_width_rules(spark):
    # Made-up lines for the test, covering the kept and dropped shapes.
    lines = [
        f"3599999{TAB}{B}{TAB}X",  # T1
        f"3600000{TAB}{B}{TAB}X",  # T2
        f"0{TAB}{B}",  # T3: 6 fields
        f"0{TAB}{B}{TAB}X{TAB}extra",  # T4: 8 fields
        f"0{TAB}{B}{TAB}",  # T5: empty last field
        f"0{TAB}{B}{TAB}X{TAB}{TAB}",  # T6: surplus trailing tabs
        f'0{TAB}{B}{TAB}Acme,"Tea, grün"',  # T7
        "",  # T8
        f"-1{TAB}{B}{TAB}X",  # T9
        f"oops{TAB}{B}",  # T11: dropped before the time is checked
        f"+5{TAB}{B}{TAB}Y\r",
    ]
    rows = {r.line_id: r for r in activity(spark, lines).collect()}
    assert sorted(rows) == [1, 2, 6, 7, 9, 11]
    assert rows[1].timestamp_hour == 0
    assert rows[2].timestamp_hour == 3600000
    assert rows[6].product == "X"
    assert rows[7].product == 'Acme,"Tea, grün"'
    assert rows[9].timestamp_hour == 0
    assert rows[11].timestamp_hour == 0 and rows[11].product == "Y\r"
    assert rows[1].prevPage == "" and rows[1].visitor == "V1" and rows[1].page == "P1"


@pytest.mark.parametrize("bad_time", ["oops", " 12 ", "1.5", "99999999999999999999", "12\n"])
def test_bad_time_in_kept_line_fails(spark, bad_time):
    # Made-up line for the test with a deliberately broken time.
    df = activity(spark, [f"{bad_time}{TAB}{B}{TAB}X"])
    with pytest.raises(PySparkException):
        df.collect()
    # The failure does not depend on anything reading the time column.
    with pytest.raises(PySparkException):
        df.select("product").collect()
    with pytest.raises(PySparkException):
        df.count()


def test_bad_time_can_be_dropped(spark):
    # Made-up lines for the test.
    df = activity(spark, [f"oops{TAB}{B}{TAB}X", f"7200001{TAB}{B}{TAB}X"], on_error="drop")
    assert [r.timestamp_hour for r in df.collect()] == [7200000]


def test_order_and_identity_widths(spark):
    # Made-up order and identity lines for the test.
    good = tsv(*[f"v{i}" for i in range(13)])
    short = tsv(*[f"v{i}" for i in range(12)]) + TAB
    surplus = good + TAB + TAB
    orders = feeds.read_purchase_orders(line_table(spark, [good, short, surplus, "", good]))
    assert [r.line_id for r in orders.orderBy("line_id").collect()] == [1, 3, 5]
    assert orders.where(F.col("dt") == "v12").count() == 3
    ident_header = tsv("cosmos_customerid", "alternateid", "alternateid_type", "customer_sourceid", "channel_name", "dt")
    ids = feeds.read_customer_identities(line_table(spark, [ident_header, tsv("", "a", "email", "s", " SITE", "d"), "x"]))
    rows = ids.orderBy("line_id").collect()
    assert len(rows) == 2
    assert rows[0].cosmos_customerid == "cosmos_customerid"
    assert rows[1].cosmos_customerid == "" and rows[1].channel_name == " SITE"


def test_width_filter_binding_and_props(spark):
    # Made-up lines for the test.
    fielded = feeds.with_fields(line_table(spark, ["a\tb", "a\tb\tc", "x"]))
    kept = feeds.filter_field_count(fielded, 2).select(*feeds.bind_fields(["first", "second"])).collect()
    assert [tuple(r) for r in kept] == [("a", "b")]
    header = tsv("cosmos_customerid", "alternateid", "alternateid_type", "customer_sourceid", "channel_name", "dt")
    ids = feeds.read_customer_identities(line_table(spark, [header]), props=True).first()
    assert ids.inputProps == {}
