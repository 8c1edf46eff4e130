"""Runnable jobs over a folder of tables, one per report or maintenance task.

Each job takes the session and the folder holding the input tables
(`weblog_lines`, `order_lines`, `identity_lines`, `order_archive`,
`product_catalogue`, `referrer_catalogue`, each stored as `<name>.parquet`)
and returns a DataFrame. Jobs that stage or save data write under a fresh
folder in the session's checkpoint folder unless given a target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..operators import activity as act
from ..operators import affinity, components, generate, paths, profiles, quality, sales, sampling, sketches, visits
from ..operators import customers as cust
from ..operators import orders as orders_op
from ..schemas import ACTIVITY_FIELDS, IDENTITY_FIELDS, ORDER_FIELDS
from ..sources import feeds, lines, parquet, tsv, views

WEBLOG = "weblog_lines"
ORDERS = "order_lines"
IDENTITIES = "identity_lines"
ARCHIVE = "order_archive"
PRODUCTS = "product_catalogue"
REFERRERS = "referrer_catalogue"

# The as-of instant used when a caller wants fixed, repeatable recency results.
EXAMPLE_AS_OF = "2024-06-01 00:00:00"
# The first day of a month whose purchases are estimated from the orders before it.
EXAMPLE_CUTOFF = "2024-05-01"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return lines.load_table(spark, tables_dir, name)


def _activity(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return feeds.read_activity(_table(spark, tables_dir, WEBLOG), **kw)


def _target(spark: SparkSession, target: str | None, name: str) -> str:
    return target or session.new_work_dir(spark, name)


# --- activity parsing -------------------------------------------------------


def read_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed activity rows, time cut to the hour; lines without 7 fields dropped."""
    return _activity(spark, tables_dir)


def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every activity line split into its fields, with the field count."""
    return feeds.field_counts(_table(spark, tables_dir, WEBLOG))


def shifted_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity rows dated on the report's bucket, one month ahead."""
    return act.project_activity(_activity(spark, tables_dir))


# --- activity reports ---------------------------------------------------------


def product_activity_report(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Daily product counts dated one month ahead, saved as Parquet (replacing an
    earlier result at `target`) and read back."""
    report = act.product_activity(_activity(spark, tables_dir))
    return parquet.stage_table(report, _target(spark, target, "product_activity_report"))


def hourly_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly product counts keyed by the epoch hour."""
    return act.action_counts(_activity(spark, tables_dir))


def unique_visitors_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct visitors per product and epoch hour."""
    return act.unique_visitors(_activity(spark, tables_dir))


def approx_unique_visitors_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct visitors per product and epoch hour (fixed-size sketches)."""
    return act.unique_visitors(_activity(spark, tables_dir), approx=True)


def product_activity_with_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly action counts and distinct visitors per product."""
    return act.product_activity_with_visitors(_activity(spark, tables_dir))


def daily_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visitors per product and report day, one month ahead."""
    return act.daily_unique_visitors(_activity(spark, tables_dir))


def activity_by_referrer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and action counts per referrer and UTC day."""
    return act.activity_by_referrer(_activity(spark, tables_dir))


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between pages inside the site, with distinct visitors per move."""
    return act.page_transitions(_activity(spark, tables_dir))


def product_conversion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: views, cart adds, purchases and rates relative to views."""
    return act.product_conversion_rates(_activity(spark, tables_dir))


def referrer_conversion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per referrer: views, cart adds, purchases and rates relative to views."""
    return act.referrer_conversion_rates(_activity(spark, tables_dir))


def top_products_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, the ten products with the most purchases, ties kept."""
    return act.top_products_daily(_activity(spark, tables_dir))


def visitor_activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity profile per visitor."""
    return act.visitor_activity_counts(_activity(spark, tables_dir))


def approx_daily_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact lines and estimated distinct visitors per UTC day."""
    return act.approx_daily_visitors(_activity(spark, tables_dir))


def overwrite_parquet_result(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Save the daily product report twice to one target, replacing, and read it back."""
    path = _target(spark, target, "overwrite_parquet_result")
    report = act.product_activity(_activity(spark, tables_dir))
    with views.cached_result(report) as computed:
        parquet.write_parquet(computed, path)
        parquet.write_parquet(computed, path)
    return spark.read.parquet(path)


def text_log_activity_report(spark: SparkSession, log_path: str, target: str | None = None) -> DataFrame:
    """The daily product report from a folder of raw log text files, saved as Parquet and read back."""
    report = act.product_activity(feeds.read_activity(lines.scan_lines(spark, log_path)))
    return parquet.stage_table(report, _target(spark, target, "text_log_activity_report"))


def abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that visitors put in their cart and left there."""
    return act.abandoned_carts(_activity(spark, tables_dir, keep=("line_id",), keep_ms=True))


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the visitors first seen in a week come back in each later week."""
    return act.visitor_retention(_activity(spark, tables_dir))


def purchase_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase with the outside referrer that last brought its visitor."""
    return visits.purchase_attribution(_activity(spark, tables_dir, keep_ms=True))


def visitor_sessions(spark: SparkSession, tables_dir: str, gap_ms: int = visits.SESSION_GAP_MS) -> DataFrame:
    """Visitors' rows grouped into visits that end when nothing happens for 30 minutes."""
    return visits.visitor_sessions(_activity(spark, tables_dir, keep_ms=True), gap_ms)


def path_conversion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often visits that follow a path of three pages go on to buy."""
    return paths.path_conversion_rates(_activity(spark, tables_dir, keep_ms=True))


def product_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every product, the ten products most often seen by the same visitors."""
    return affinity.product_affinity(_activity(spark, tables_dir))


# The pages that visitors from each outside referrer land on.
LANDING_PAGES = """
    SELECT referrer, page, count(*) AS lines, count(DISTINCT visitor) AS visitors
    FROM activity WHERE NOT referrer <=> 'Internal' GROUP BY referrer, page
"""


def feeds_as_sql_tables(spark: SparkSession, tables_dir: str, query: str = LANDING_PAGES) -> DataFrame:
    """The result of any SQL query over the parsed feeds `activity`, `purchase_order_t` and `customer_identity_t`."""
    views.register_views(
        activity=shifted_activity(spark, tables_dir).drop("line_id"),
        purchase_order_t=_orders(spark, tables_dir).select(*ORDER_FIELDS),
        customer_identity_t=_identities(spark, tables_dir).select(*IDENTITY_FIELDS),
    )
    return spark.sql(query)



# --- purchase orders and identities ------------------------------------------


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.read_purchase_orders(_table(spark, tables_dir, ORDERS))


def _identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.read_customer_identities(_table(spark, tables_dir, IDENTITIES))


def read_purchase_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows: 13 string columns from 13-field lines, header lines included."""
    return _orders(spark, tables_dir)


def read_customer_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity rows: 6 string columns from 6-field lines, header lines included."""
    return _identities(spark, tables_dir)


def stage_purchase_orders(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Parsed orders landed as Parquet at `target` (replacing it) and read back."""
    parsed = feeds.read_purchase_orders(_table(spark, tables_dir, ORDERS), keep=())
    return parquet.stage_table(parsed, _target(spark, target, "purchase_orders"), view="purchase_order_t")


def stage_customer_identities(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Parsed identities landed as Parquet at `target` (replacing it) and read back."""
    parsed = feeds.read_customer_identities(_table(spark, tables_dir, IDENTITIES), keep=())
    return parquet.stage_table(parsed, _target(spark, target, "customer_identities"), view="customer_identity_t")


def last_purchase_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest purchase date string per customer."""
    return cust.last_purchase_date(_orders(spark, tables_dir))


def latest_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders on their customer's latest purchase date, ties kept."""
    return cust.latest_orders(_orders(spark, tables_dir).select("order_number", cust.CUSTOMER, cust.DATE))


def active_customers_report(spark: SparkSession, tables_dir: str, as_of: str | None = None, target: str | None = None) -> DataFrame:
    """Orders are staged as Parquet, then each customer's latest orders are
    flagged active within 36, 24 and 12 months of `as_of` (default: now)."""
    staged = stage_purchase_orders(spark, tables_dir, target)
    return cust.active_customers(staged, as_of)


def active_customer_counts(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Customers, and customers active within 36, 24 and 12 months."""
    return cust.active_customer_counts(active_customers_report(spark, tables_dir, as_of))


def order_recency_flags(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Recency flags on every order row."""
    return cust.order_recency_flags(_orders(spark, tables_dir), as_of)


def order_months_since(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Fractional months from each order's purchase date to `as_of`."""
    return cust.order_months_since(_orders(spark, tables_dir), as_of)


def shifted_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parseable purchase date moved one month ahead."""
    return cust.shifted_order_dates(_orders(spark, tables_dir))


def identity_channel_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel class flags of every identity row."""
    return cust.identity_channel_flags(_identities(spark, tables_dir))


def identity_order_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity rows paired with their customer's orders for atg_id_1 identities."""
    return cust.identity_order_join(_identities(spark, tables_dir), _orders(spark, tables_dir))


def customer_channels_report(spark: SparkSession, tables_dir: str, targets: tuple[str, str] | None = None) -> DataFrame:
    """Identities and orders are staged as Parquet and read back; every identity is
    classed by channel and repeated once per order for atg_id_1 identities."""
    ids_target, orders_target = targets or (None, None)
    identities = stage_customer_identities(spark, tables_dir, ids_target)
    orders = stage_purchase_orders(spark, tables_dir, orders_target)
    return cust.customer_channels(identities, orders)


def customer_channels_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The channel report with `is_omni` judged per customer: 1 when any of the
    customer's identities is online and any is store."""
    return cust.customer_channels(_identities(spark, tables_dir), _orders(spark, tables_dir), per_customer=True)


def channel_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the channel report and distinct customers per channel class."""
    return cust.channel_mix(_identities(spark, tables_dir), _orders(spark, tables_dir))


def omni_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: identity count, channel flags and the omni-channel flag."""
    return cust.omni_customers(_identities(spark, tables_dir))


def customer_segments(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """One row per ordering customer with recency and channel flags."""
    return cust.customer_segments(_orders(spark, tables_dir), _identities(spark, tables_dir), as_of)


def identities_without_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity rows whose customer has no order row."""
    return cust.identities_without_orders(_identities(spark, tables_dir), _orders(spark, tables_dir))


def identity_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per `atg_id_1` identity row."""
    return cust.identity_order_counts(_identities(spark, tables_dir), _orders(spark, tables_dir))


# --- raw line quality ----------------------------------------------------------


def _feeds(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {
        "activity": _table(spark, tables_dir, WEBLOG),
        "order": _table(spark, tables_dir, ORDERS),
        "identity": _table(spark, tables_dir, IDENTITIES),
    }


def scan_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, empty lines and characters of every activity log file."""
    return quality.scan_log_lines(_table(spark, tables_dir, WEBLOG))


def field_count_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per (feed, file, field count) and whether the count is accepted."""
    return quality.field_count_profile(_feeds(spark, tables_dir))


def malformed_line_quarantine(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Lines of the three feeds rejected for a wrong field count, written to a
    quarantine table at `target` (replacing it) and read back."""
    rejected = quality.malformed_lines(_feeds(spark, tables_dir))
    return parquet.stage_table(rejected, _target(spark, target, "quarantine"))


def activity_time_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-field activity lines whose time is not an integer (they fail the activity jobs)."""
    return quality.activity_time_validation(_table(spark, tables_dir, WEBLOG))


def duplicate_activity_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity line texts delivered more than once."""
    return quality.duplicate_lines(_table(spark, tables_dir, WEBLOG))


def deduplicated_product_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily product report counting each distinct line text once."""
    return quality.deduplicated_product_activity(_table(spark, tables_dir, WEBLOG))


def unknown_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products in the activity log that match no catalogue entry."""
    return quality.unknown_products(_activity(spark, tables_dir), _table(spark, tables_dir, PRODUCTS))


def late_event_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file, lines arriving more than an hour behind the file's newest time."""
    return quality.late_event_profile(_table(spark, tables_dir, WEBLOG))


def late_event_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line arriving more than an hour behind its log file's newest time."""
    return quality.late_event_alerts(_table(spark, tables_dir, WEBLOG))


def conflicting_order_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order numbers sent more than once with differing contents."""
    return quality.conflicting_order_versions(_orders(spark, tables_dir))


# --- staged order history ----------------------------------------------------


def current_order_versions(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Received order lines merged into the archived orders, one current version
    per order number, written to `target` (replacing it) and read back."""
    merged = orders_op.current_order_versions(_table(spark, tables_dir, ARCHIVE), _orders(spark, tables_dir))
    return parquet.stage_table(merged, _target(spark, target, "current_orders"))


def read_staged_orders_merged(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The current load staged as Parquet at `target`, read together with the
    archived orders under the union of their schemas (columns matched by name,
    missing columns NULL). The archive is read where it lies, never copied."""
    current = _target(spark, target, "current_orders_load")
    stage_purchase_orders(spark, tables_dir, current)
    archive = f"{tables_dir.rstrip('/')}/{ARCHIVE}.parquet"
    merged = parquet.read_parquet_merged(spark, archive, current)
    return merged.select(*ORDER_FIELDS)


# --- sales ------------------------------------------------------------------------


def _current_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders_op.current_order_versions(_table(spark, tables_dir, ARCHIVE), _orders(spark, tables_dir))


def monthly_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, net sales, discounts and returns per month and purchase channel."""
    return sales.monthly_sales(_current_orders(spark, tables_dir))


def customer_value_scores(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """How recently, how often and for how much each customer bought, scored from 1 to 5."""
    return sales.customer_value_scores(_current_orders(spark, tables_dir), as_of)


def cohort_lifetime_value(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """What the customers won in each month have spent by each later month."""
    return sales.cohort_lifetime_value(_current_orders(spark, tables_dir), as_of)


def unified_customers(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """One profile per real customer: ids that share an identity, with their contacts, orders and channels."""
    identities = feeds.read_customer_identities(_table(spark, tables_dir, IDENTITIES))
    return profiles.unified_customers(identities, _current_orders(spark, tables_dir), as_of)


def order_history(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Every version of each order with the load dates between which it held, saved as a table that replaces the earlier one."""
    history = orders_op.order_history(_table(spark, tables_dir, ARCHIVE), _orders(spark, tables_dir))
    return parquet.stage_table(history, _target(spark, target, "order_history"))


def repeat_purchase_scores(spark: SparkSession, tables_dir: str, cutoff: str = EXAMPLE_CUTOFF) -> DataFrame:
    """The probability that each customer buys again in the month from `cutoff`."""
    return sales.repeat_purchase_scores(_current_orders(spark, tables_dir), cutoff)


# --- volume sketches ------------------------------------------------------------


def heavy_hitter_products(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Products holding at least 1% of all activity rows, with their line counts."""
    return sketches.heavy_hitters(_activity(spark, tables_dir), "product", min_share)


def heavy_hitter_visitors(spark: SparkSession, tables_dir: str, min_share: float = 0.005) -> DataFrame:
    """Visitors holding at least 0.5% of all activity rows, with their line counts."""
    return sketches.heavy_hitters(_activity(spark, tables_dir), "visitor", min_share)


def visitor_activity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of activity lines per visitor."""
    return sketches.visitor_activity_quantiles(_activity(spark, tables_dir))


def identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers grouped by shared identities, with each group's smallest id and size."""
    return components.identity_components(_identities(spark, tables_dir))


# --- samples, synthetic data and export ---------------------------------------


def sampled_activity_lines(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible sample of about `fraction` of the raw activity lines."""
    return sampling.sample_rows(_table(spark, tables_dir, WEBLOG), fraction, seed)


def sample_catalogue(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    """Every activity line with a product drawn uniformly from the catalogue lines."""
    return sampling.sample_catalogue(_table(spark, tables_dir, WEBLOG), _table(spark, tables_dir, PRODUCTS), seed)


def _records(spark: SparkSession, tables_dir: str, records: int | None) -> int:
    # By default the synthetic log is as long as the real one.
    return records if records is not None else _table(spark, tables_dir, WEBLOG).count()


def generate_clickstream(
    spark: SparkSession, tables_dir: str, records: int | None = None, seed: int = 7, start_ms: int = generate.DEFAULT_START_MS, **settings
) -> DataFrame:
    """A synthetic activity table drawn from the catalogues; by default as many
    events as the real activity log has lines."""
    return generate.generate_clickstream(
        spark,
        _records(spark, tables_dir, records),
        _table(spark, tables_dir, PRODUCTS),
        _table(spark, tables_dir, REFERRERS),
        seed=seed,
        start_ms=start_ms,
        **settings,
    )


def clickstream_producer(
    spark: SparkSession, tables_dir: str, target: str | None = None, records: int | None = None, seed: int = 7,
    start_ms: int = generate.DEFAULT_START_MS,
) -> DataFrame:
    """Generated events appended as tab-separated lines to the folder `target`;
    returns the folder's lines."""
    path = _target(spark, target, "clickstream")
    events = generate_clickstream(spark, tables_dir, records, seed, start_ms)
    tsv.append_tsv(events, path, ACTIVITY_FIELDS)
    return spark.read.text(path).select(F.col("value").alias("line"))


def append_activity_tsv(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Parsed activity rows appended as tab-separated lines to the folder `target`;
    rows holding a tab or line break are reported and left out. Returns the
    folder's lines."""
    path = _target(spark, target, "activity_tsv")
    cols = ("timestamp_hour", *ACTIVITY_FIELDS[1:])
    tsv.append_tsv(_activity(spark, tables_dir), path, cols)
    return spark.read.text(path).select(F.col("value").alias("line"))


def synthetic_activity_report(
    spark: SparkSession, tables_dir: str, target: str | None = None, records: int | None = None, seed: int = 7,
    start_ms: int = generate.DEFAULT_START_MS,
) -> DataFrame:
    """Generate a clickstream, export it as lines, read the lines back with the
    activity parser and build the daily product report."""
    path = _target(spark, target, "synthetic")
    events = generate_clickstream(spark, tables_dir, records, seed, start_ms)
    tsv.append_tsv(events, path, ACTIVITY_FIELDS)
    return act.product_activity(feeds.read_activity(lines.scan_lines(spark, path)))
