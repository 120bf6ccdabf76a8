"""Jobs over a folder of Parquet tables.

Each job takes `(spark, tables)` where `tables` is a folder holding
`invoice_lines.parquet` (the landing lines) and, for the reporting jobs, the
published `segment_mart.parquet` and `rule_mart.parquet`. Jobs compose the
operators lazily and return a DataFrame; the caller decides how to act on it.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import approx, bundles, cleaning, followups, forecasts, history, marts, mining, offers, quality, reports, rfm
from tillroll.operators import baskets as baskets_ops
from tillroll.plans import refresh
from tillroll.schema import RULES_TABLE, SEGMENTS_TABLE
from tillroll.sources import daily
from tillroll.sources.landing import read_landing
from tillroll.sources.marts import overwrite_mart, read_keyed, read_mart, replace_buckets, table_exists
from tillroll.sources.storage import Scratch, checkpointed, scratch_path


def table_path(tables: str, name: str) -> str:
    """Path of table `name` in the `tables` folder."""
    return f"{tables.rstrip('/')}/{name}.parquet"


def landing(spark: SparkSession, tables: str) -> DataFrame:
    """The landing lines, bound to the declared schema by column name."""
    return read_landing(spark, table_path(tables, "invoice_lines"), fmt="parquet")


def standardized(spark: SparkSession, tables: str) -> DataFrame:
    """Landing lines typed by `standardize`."""
    return cleaning.standardize(landing(spark, tables))


def cleaned(spark: SparkSession, tables: str) -> DataFrame:
    """Clean lines: the seven business columns of lines passing all four cleaning rules."""
    return cleaning.clean(standardized(spark, tables))


def cleaned_between(spark: SparkSession, tables: str, from_day: str, to_day: str) -> DataFrame:
    """Clean lines dated from one day to another.

    Days are text in the landing lines. The range is tested on that text too,
    since the scan can skip parts of a file by it, but not by the parsed day.
    """
    after = (dt.date.fromisoformat(to_day) + dt.timedelta(1)).isoformat()
    raw = landing(spark, tables).where((F.col("invoice_date") >= from_day) & (F.col("invoice_date") < after))
    days = F.lit(from_day).cast("date"), F.lit(to_day).cast("date")
    return cleaning.clean(cleaning.standardize(raw)).where(F.col("invoice_date").between(*days))


def scan_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every landing row with its text exactly as landed."""
    return landing(spark, tables)


def standardize_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Landing lines with typed price, invoice day and customer id."""
    return standardized(spark, tables)


def clean_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Product lines with a positive price, a product code and a description."""
    return cleaned(spark, tables)


def customer_segmentation(spark: SparkSession, tables: str) -> DataFrame:
    """Known customers with RFM metrics, quintile scores and segment."""
    return rfm.segment_customers(cleaned(spark, tables))


def product_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct code and description pairs of clean lines."""
    return baskets_ops.product_lookup(cleaned(spark, tables))


def baskets(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct product codes per invoice."""
    return baskets_ops.baskets(cleaned(spark, tables))


def multi_item_baskets(spark: SparkSession, tables: str) -> DataFrame:
    """Baskets of two or more codes, the ones rule mining counts."""
    return baskets_ops.baskets(cleaned(spark, tables), min_items=2)


def frequent_itemsets(spark: SparkSession, tables: str) -> DataFrame:
    """Itemsets of any size in at least 0.5% of multi-item baskets."""
    return mining.frequent_itemsets(multi_item_baskets(spark, tables))


def association_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Single-consequent rules between product codes."""
    return mining.association_rules(multi_item_baskets(spark, tables))


def market_basket_analysis(spark: SparkSession, tables: str) -> DataFrame:
    """Rules with confidence, lift, support and the product names of each side."""
    return mining.basket_analysis(cleaned(spark, tables))


def rules_mart(spark: SparkSession, tables: str) -> DataFrame:
    """The rule report table: names and metrics, without codes."""
    return mining.rules_mart(market_basket_analysis(spark, tables))


def positive_lift_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Named rules with lift strictly above one."""
    return mining.filter_rules(market_basket_analysis(spark, tables), lift_above=1.0)


def rules_all_baskets(spark: SparkSession, tables: str) -> DataFrame:
    """Rules with support counted over all baskets, single-code ones included."""
    return mining.association_rules(baskets(spark, tables))


def cross_sell(spark: SparkSession, tables: str) -> DataFrame:
    """Per basket, products that mined rules predict but the basket lacks."""
    all_baskets = checkpointed(baskets_ops.baskets(cleaned(spark, tables)))
    rules = checkpointed(mining.association_rules(baskets_ops.multi_item_baskets(all_baskets)))
    return mining.cross_sell(rules, all_baskets)


def rules_by_segment(spark: SparkSession, tables: str) -> DataFrame:
    """Rules mined within each customer segment's baskets."""
    with Scratch(spark) as scratch:
        visits = scratch.table(baskets_ops.visits(cleaned(spark, tables)))
        labelled = checkpointed(mining.segment_baskets(baskets_ops.purchases(visits), rfm.segment_labels(visits)))
    return mining.rules_by_segment(labelled, rfm.SEGMENT_LABELS)


def approx_frequent_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Codes in at least 0.5% of multi-item baskets, with their share."""
    return mining.frequent_codes(multi_item_baskets(spark, tables))


def sampled_association_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Rules mined from the multi-item baskets of 20% of the invoices."""
    return mining.sampled_rules(multi_item_baskets(spark, tables))


WINDOW_FROM = "2025-10-01"
WINDOW_TO = "2025-12-31"


def market_basket_window(spark: SparkSession, tables: str, from_day: str = WINDOW_FROM, to_day: str = WINDOW_TO) -> DataFrame:
    """Named rules over the invoices of one date range (default: the last quarter of 2025)."""
    return mining.basket_analysis(cleaned_between(spark, tables, from_day, to_day))


def code_name_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Codes that appear with more than one description."""
    return baskets_ops.code_name_conflicts(cleaned(spark, tables))


def infer_line_types(spark: SparkSession, tables: str) -> DataFrame:
    """The narrowest type every non-null value of each landing column parses as."""
    return cleaning.infer_types(landing(spark, tables))


def rejected_lines(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Lines that cleaning drops, with the first rule each fails, written to a quarantine table.

    The quarantine table (partitioned by reason) goes to `target`, by default a
    folder in the shared checkpoint folder, and is returned as read back.
    """
    path = target or scratch_path(spark, "quarantine")
    cleaning.quarantine(standardized(spark, tables), path)
    return read_mart(spark, path)


def lines_with_price(spark: SparkSession, tables: str) -> DataFrame:
    """Lines whose unit price is above zero (null or unreadable prices fail)."""
    return cleaning.keep(standardized(spark, tables), ["price"])


def lines_with_code(spark: SparkSession, tables: str) -> DataFrame:
    """Lines that carry a stock code (empty codes pass)."""
    return cleaning.keep(standardized(spark, tables), ["code"])


def product_code_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines whose code holds an ASCII digit, which drops fee and service lines."""
    return cleaning.keep(standardized(spark, tables), ["product"])


def lines_with_description(spark: SparkSession, tables: str) -> DataFrame:
    """Lines that carry a description (empty descriptions pass)."""
    return cleaning.keep(standardized(spark, tables), ["description"])


def positive_quantity_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Clean lines without returns or zero quantities."""
    return cleaning.keep(cleaned(spark, tables), ["quantity"])


def line_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Clean lines with line_total = quantity * price as exact money."""
    return cleaning.with_line_total(cleaned(spark, tables))


def known_customer_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Clean lines that name a customer."""
    return cleaning.known_customers(cleaned(spark, tables))


def snapshot_date(spark: SparkSession, tables: str) -> DataFrame:
    """The latest invoice day over all clean lines, the reference day for recency."""
    return rfm.snapshot_date(cleaned(spark, tables))


def rfm_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Recency, frequency and monetary value per known customer."""
    return rfm.rfm_metrics(cleaned(spark, tables))


def recency_by_customer(spark: SparkSession, tables: str) -> DataFrame:
    """Days from each known customer's last purchase to the snapshot day."""
    return rfm.rfm_metrics(cleaned(spark, tables), metrics=["recency"])


def frequency_by_customer(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct invoices per known customer."""
    return rfm.rfm_metrics(cleaned(spark, tables), metrics=["frequency"])


def monetary_by_customer(spark: SparkSession, tables: str) -> DataFrame:
    """Exact spend per known customer, returns included."""
    return rfm.rfm_metrics(cleaned(spark, tables), metrics=["monetary"])


def rfm_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quintile scores 1-5 for recency, frequency and monetary."""
    return rfm.rfm_scores(rfm_metrics(spark, tables))


AS_OF = "2025-06-30"


def customer_segmentation_as_of(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    """Segments as they stood on `as_of` (default 2025-06-30)."""
    return rfm.segment_customers(cleaned(spark, tables), as_of=as_of)


def segments_mart(spark: SparkSession, tables: str) -> DataFrame:
    """The segment report table: customer, metrics and segment."""
    return rfm.segments_mart(rfm.segment_customers(cleaned(spark, tables), monetary=False))


TRANSITION_FROM = "2025-06-30"
TRANSITION_TO = "2025-12-31"


def segment_transitions(
    spark: SparkSession, tables: str, from_day: str = TRANSITION_FROM, to_day: str = TRANSITION_TO
) -> DataFrame:
    """Customers moving between segments from one day to a later one."""
    return history.segment_transitions(cleaned(spark, tables), from_day, to_day)


def monthly_segment_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Customers per segment at every month end of 2024 and 2025."""
    return history.monthly_segment_counts(cleaned(spark, tables), "2024-01", "2025-12")


def approx_rfm_cutoffs(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate quintile cut points of recency, frequency and monetary."""
    return approx.quantile_cutoffs(rfm_metrics(spark, tables))


def approx_customer_count(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct known customers per invoice month."""
    return approx.distinct_customers_by_month(cleaned(spark, tables))


RUN_TIME = "2026-01-02 03:15:00"


def typed_segment_mart(spark: SparkSession, tables: str, created_at: str = RUN_TIME) -> DataFrame:
    """The segment report table cast to its database types, stamped with the run time."""
    return marts.typed_segments(segments_mart(spark, tables), created_at)


def typed_rule_mart(spark: SparkSession, tables: str, created_at: str = RUN_TIME) -> DataFrame:
    """The rule report table with metrics as decimal(10,6), stamped with the run time."""
    return marts.typed_rules(rules_mart(spark, tables), created_at)


def numbered_segment_mart(spark: SparkSession, tables: str) -> DataFrame:
    """Segment rows with serial ids 1..n in customer order."""
    return marts.numbered(segments_mart(spark, tables))


def quality_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Lines failing each cleaning rule, clean and anonymous lines, and the quality score."""
    return quality.quality_profile(standardized(spark, tables))


def stage_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows loaded, clean lines, and customers segmented."""
    clean = cleaning.passes()
    counts = standardized(spark, tables).agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if(clean).alias("clean"),
        F.count_distinct(F.when(clean, F.col("customer_id"))).alias("customers"),
    )
    return counts.unpivot([], ["loaded", "clean", "customers"], "stage", "row_count")


def validate_marts(spark: SparkSession, tables: str) -> DataFrame:
    """Schema and row-count checks of both computed report tables."""
    rules, segments = refresh.compute_marts(cleaned(spark, tables))
    return refresh.validate_marts(rules, segments)


def late_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Per landing file: lines dated before the file's day, and the oldest day it carries."""
    return quality.late_arrivals(standardized(spark, tables))


def mart_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The published segment table as stored."""
    return read_mart(spark, table_path(tables, "segment_mart"))


def published_rules(spark: SparkSession, tables: str) -> DataFrame:
    """The published rule table as stored."""
    return read_mart(spark, table_path(tables, "rule_mart"))


def check_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of the published segment table breaking its value checks."""
    return quality.check(mart_scan(spark, tables), quality.SEGMENT_CHECKS)


def check_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of the published rule table breaking its value checks."""
    return quality.check(published_rules(spark, tables), quality.RULE_CHECKS)


def check_customer_key(spark: SparkSession, tables: str) -> DataFrame:
    """Null and repeated customer keys of the published segment table."""
    return quality.check_key(mart_scan(spark, tables), "customer_id")


def segment_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per segment of the published segment table."""
    return reports.segment_counts(mart_scan(spark, tables))


def segment_spend(spark: SparkSession, tables: str) -> DataFrame:
    """Size, average and total spend of Champions and Loyal Customers, largest total first."""
    return reports.segment_spend(mart_scan(spark, tables))


def top_rules(spark: SparkSession, tables: str) -> DataFrame:
    """The ten published rules with the highest confidence, then lift."""
    return reports.top_rules(published_rules(spark, tables))


def top_bundles(spark: SparkSession, tables: str) -> DataFrame:
    """The ten published rules with the highest lift, then support."""
    return reports.top_rules(published_rules(spark, tables), by=("lift", "support"))


def confident_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Published rules with confidence above one half, ranked by lift."""
    return reports.confident_rules(published_rules(spark, tables))


def top_customers(spark: SparkSession, tables: str) -> DataFrame:
    """The ten highest spenders of each segment in the published table."""
    return reports.top_customers(mart_scan(spark, tables))


def preview_segments(spark: SparkSession, tables: str) -> DataFrame:
    """The five published segment rows with the smallest ids."""
    return reports.preview(mart_scan(spark, tables))


def upsert_segment_mart(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Fresh segments merged into the published segment table by customer.

    The table at `target` (default: a folder in the shared checkpoint folder)
    is kept in buckets by customer, and only buckets with a new or changed row
    are written. The first run fills it from the published table. A table that
    has no buckets is written whole. Returns its values, and which rows are updated.
    """
    target = target or scratch_path(spark, "segment_mart_merged")
    kept = table_exists(spark, target)
    whole = kept and "bucket" not in read_mart(spark, target).columns
    published = read_keyed(spark, target) if kept else mart_scan(spark, tables)
    merged = checkpointed(marts.upsert_segments(published, segments_mart(spark, tables)))
    rows = merged.drop("updated")
    if whole:
        overwrite_mart(rows.drop("changed"), target)
    else:
        replace_buckets(rows if kept else rows.drop("changed"), target, "customer_id", "changed" if kept else None)
    return merged.drop("id", "created_at", "changed")


def placement_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Products that customers buy together, directly or through other products, as groups."""
    lines = cleaned(spark, tables)
    return offers.placement_groups(lines, mining.association_rules(baskets_ops.baskets(lines, 2), positive=True))


def campaign_offers(spark: SparkSession, tables: str) -> DataFrame:
    """Per known customer, the products that its purchases predict but it never bought, best first."""
    lines = cleaned(spark, tables)
    rules = mining.association_rules(baskets_ops.baskets(lines, 2), positive=True)
    return offers.campaign_offers(lines, rules, rfm.segment_labels(lines))


def daily_bundles(spark: SparkSession, tables: str) -> DataFrame:
    """What sold together on each day, as the closed sets that stand for all frequent ones."""
    return bundles.daily_bundles(cleaned(spark, tables))


def next_purchases(spark: SparkSession, tables: str) -> DataFrame:
    """Products that customers come back for after a given product, and how long they take."""
    return followups.next_purchases(cleaned(spark, tables))


STOCK_AS_OF, REPURCHASE_AS_OF = "2025-09-30", "2025-10-31"


def stock_forecast(spark: SparkSession, tables: str, as_of: str = STOCK_AS_OF) -> DataFrame:
    """Units that each product will sell in the four weeks after a day."""
    return forecasts.stock_forecast(cleaned(spark, tables), as_of)


def repurchase_forecast(spark: SparkSession, tables: str, as_of: str = REPURCHASE_AS_OF) -> DataFrame:
    """How likely each known customer is to buy again within 30 days after a day."""
    return forecasts.repurchase_forecast(cleaned(spark, tables), customer_segmentation_as_of(spark, tables, as_of), as_of)


def refresh_mart(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Full refresh of both report tables at `target` (default: a folder in the shared checkpoint folder)."""
    return refresh.refresh_marts(spark, landing(spark, tables), target or scratch_path(spark, "marts"))


def refresh_report_tables(
    spark: SparkSession, tables: str, target: str | None = None, created_at: str = RUN_TIME, properties: dict | None = None
) -> DataFrame:
    """Full refresh of both tables with the ids, types and run time that the reports read.

    Returns the rows of both as written to `target` (a folder or a JDBC URL).
    """
    target = target or scratch_path(spark, "reports")
    written = refresh.replace_marts(spark, landing(spark, tables), target, properties, for_reports=True, created_at=created_at)
    rules, segments = (df.select(F.lit(name).alias("table_name"), "*") for name, df in written.items())
    rows = rules.unionByName(segments, allowMissingColumns=True)
    return rows.select(*[c for c in rows.columns if c != "created_at"], "created_at")


def product_catalogue(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """One row and one name per product, written as a table for other jobs."""
    path = target or scratch_path(spark, "product_catalogue")
    overwrite_mart(baskets_ops.product_catalogue(cleaned(spark, tables)), path)
    return read_mart(spark, path)


def cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Customers of each first month who buy again in each later month."""
    return history.cohort_retention(cleaned(spark, tables))


def refresh_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Outcome of the refresh: rules, customers, quality score and wall time."""
    return refresh.refresh_metrics(spark, landing(spark, tables))


def export_daily_files(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Standardized lines written as one folder per invoice day, counted back from the files."""
    path = target or scratch_path(spark, "daily")
    daily.write_daily(standardized(spark, tables), path)
    return daily.daily_line_counts(spark, path)


def publish_segments_jdbc(
    spark: SparkSession, tables: str, url: str | None = None, table: str = SEGMENTS_TABLE, properties: dict | None = None
) -> DataFrame:
    """Replaces the segment table in a database and reads it back."""
    target = url or local_database_url(spark)
    return refresh.publish(segments_mart(spark, tables), target, table, properties)


def publish_rules_jdbc(
    spark: SparkSession, tables: str, url: str | None = None, table: str = RULES_TABLE, properties: dict | None = None
) -> DataFrame:
    """Replaces the rule table in a database (arrays natively or as JSON text) and reads it back."""
    target = url or local_database_url(spark)
    return refresh.publish(rules_mart(spark, tables), target, table, properties)


def local_database_url(spark: SparkSession) -> str:
    """An embedded Derby database in the shared checkpoint folder.

    Embedded Derby lives inside one JVM, so it only serves single-machine runs;
    on a cluster pass the URL of a real database.
    """
    folder = scratch_path(spark, "derby")
    if folder.startswith("file:"):
        folder = folder[len("file:") :]
    return f"jdbc:derby:{folder};create=true"


def basket_size_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Baskets per number of distinct codes, with shares."""
    return baskets_ops.basket_size_profile(baskets(spark, tables))


DRIFT_BEFORE = ("2025-07-01", "2025-09-30")
DRIFT_AFTER = ("2025-10-01", "2025-12-31")


def rule_drift(spark: SparkSession, tables: str, before=DRIFT_BEFORE, after=DRIFT_AFTER) -> DataFrame:
    """Rules gained, lost and kept between two date ranges (default: the last two quarters of 2025)."""

    def window(days):
        return mining.association_rules(baskets_ops.baskets(cleaned_between(spark, tables, *days), 2))

    # The two periods are mined independently, so their fits run side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        old, new = pool.map(window, [before, after])
    return mining.rule_drift(old, new)


def segment_rfm_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per published segment: rows and the min, median and max of recency, frequency and monetary."""
    return reports.segment_rfm_summary(mart_scan(spark, tables))


def repeat_purchase_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Per known customer: dated invoices and the median and mean days between consecutive invoices."""
    return history.purchase_gaps(cleaned(spark, tables))
