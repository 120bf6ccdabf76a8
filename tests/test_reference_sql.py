"""Every job with a reference SQL statement returns the same rows as DuckDB."""

import os

import duckdb
import pytest

from tests.helpers import assert_same_rows
from tillroll.plans import jobs
from tillroll.plans import reference_sql as sql

CASES = {
    "scan_lines": (jobs.scan_lines, sql.SCAN_LINES_SQL),
    "standardize_lines": (jobs.standardize_lines, sql.STANDARDIZED_LINES_SQL),
    "clean_lines": (jobs.clean_lines, sql.CLEAN_LINES_SQL),
    "rejected_lines": (jobs.rejected_lines, sql.REJECTED_LINES_SQL),
    "lines_with_price": (jobs.lines_with_price, sql.LINES_WITH_PRICE_SQL),
    "lines_with_code": (jobs.lines_with_code, sql.LINES_WITH_CODE_SQL),
    "product_code_lines": (jobs.product_code_lines, sql.PRODUCT_CODE_LINES_SQL),
    "lines_with_description": (jobs.lines_with_description, sql.LINES_WITH_DESCRIPTION_SQL),
    "positive_quantity_lines": (jobs.positive_quantity_lines, sql.POSITIVE_QUANTITY_LINES_SQL),
    "line_totals": (jobs.line_totals, sql.LINE_TOTALS_SQL),
    "known_customer_lines": (jobs.known_customer_lines, sql.KNOWN_CUSTOMER_LINES_SQL),
    "product_lookup": (jobs.product_lookup, sql.PRODUCT_LOOKUP_SQL),
    "baskets": (jobs.baskets, sql.BASKETS_SQL),
    "multi_item_baskets": (jobs.multi_item_baskets, sql.MULTI_ITEM_BASKETS_SQL),
    "code_name_conflicts": (jobs.code_name_conflicts, sql.CODE_NAME_CONFLICTS_SQL),
    "frequent_itemsets": (jobs.frequent_itemsets, sql.FREQUENT_ITEMSETS_SQL),
    "association_rules": (jobs.association_rules, sql.ASSOCIATION_RULES_SQL),
    "rules_all_baskets": (jobs.rules_all_baskets, sql.RULES_ALL_BASKETS_SQL),
    "market_basket_analysis": (jobs.market_basket_analysis, sql.MARKET_BASKET_ANALYSIS_SQL),
    "rules_mart": (jobs.rules_mart, sql.RULES_MART_SQL),
    "positive_lift_rules": (jobs.positive_lift_rules, sql.POSITIVE_LIFT_RULES_SQL),
    "market_basket_window": (jobs.market_basket_window, sql.MARKET_BASKET_WINDOW_SQL),
    "cross_sell": (jobs.cross_sell, sql.CROSS_SELL_SQL),
    "snapshot_date": (jobs.snapshot_date, sql.SNAPSHOT_DATE_SQL),
    "recency_by_customer": (jobs.recency_by_customer, sql.RECENCY_BY_CUSTOMER_SQL),
    "frequency_by_customer": (jobs.frequency_by_customer, sql.FREQUENCY_BY_CUSTOMER_SQL),
    "monetary_by_customer": (jobs.monetary_by_customer, sql.MONETARY_BY_CUSTOMER_SQL),
    "rfm_metrics": (jobs.rfm_metrics, sql.RFM_METRICS_SQL),
    "rfm_scores": (jobs.rfm_scores, sql.RFM_SCORES_SQL),
    "customer_segmentation": (jobs.customer_segmentation, sql.CUSTOMER_SEGMENTATION_SQL),
    "customer_segmentation_as_of": (jobs.customer_segmentation_as_of, sql.CUSTOMER_SEGMENTATION_AS_OF_SQL),
    "segments_mart": (jobs.segments_mart, sql.SEGMENTS_MART_SQL),
    "segment_transitions": (jobs.segment_transitions, sql.SEGMENT_TRANSITIONS_SQL),
    "monthly_segment_counts": (jobs.monthly_segment_counts, sql.MONTHLY_SEGMENT_COUNTS_SQL),
    "typed_segment_mart": (jobs.typed_segment_mart, sql.TYPED_SEGMENT_MART_SQL),
    "typed_rule_mart": (jobs.typed_rule_mart, sql.TYPED_RULE_MART_SQL),
    "numbered_segment_mart": (jobs.numbered_segment_mart, sql.NUMBERED_SEGMENT_MART_SQL),
    "quality_profile": (jobs.quality_profile, sql.QUALITY_PROFILE_SQL),
    "stage_counts": (jobs.stage_counts, sql.STAGE_COUNTS_SQL),
    "late_arrivals": (jobs.late_arrivals, sql.LATE_ARRIVALS_SQL),
    "validate_marts": (jobs.validate_marts, sql.VALIDATE_MARTS_SQL),
    "refresh_mart": (jobs.refresh_mart, sql.REFRESH_MART_SQL),
    "export_daily_files": (jobs.export_daily_files, sql.EXPORT_DAILY_FILES_SQL),
    "publish_segments_jdbc": (jobs.publish_segments_jdbc, sql.SEGMENTS_MART_SQL),
    "publish_rules_jdbc": (jobs.publish_rules_jdbc, sql.RULES_MART_SQL),
    "upsert_segment_mart": (jobs.upsert_segment_mart, sql.UPSERT_SEGMENT_MART_SQL),
    "mart_scan": (jobs.mart_scan, sql.MART_SCAN_SQL),
    "check_segments": (jobs.check_segments, sql.CHECK_SEGMENTS_SQL),
    "check_rules": (jobs.check_rules, sql.CHECK_RULES_SQL),
    "check_customer_key": (jobs.check_customer_key, sql.CHECK_CUSTOMER_KEY_SQL),
    "segment_counts": (jobs.segment_counts, sql.SEGMENT_COUNTS_SQL),
    "segment_spend": (jobs.segment_spend, sql.SEGMENT_SPEND_SQL),
    "top_rules": (jobs.top_rules, sql.TOP_RULES_SQL),
    "top_bundles": (jobs.top_bundles, sql.TOP_BUNDLES_SQL),
    "confident_rules": (jobs.confident_rules, sql.CONFIDENT_RULES_SQL),
    "top_customers": (jobs.top_customers, sql.TOP_CUSTOMERS_SQL),
    "preview_segments": (jobs.preview_segments, sql.PREVIEW_SEGMENTS_SQL),
    "basket_size_profile": (jobs.basket_size_profile, sql.BASKET_SIZE_PROFILE_SQL),
    "rule_drift": (jobs.rule_drift, sql.RULE_DRIFT_SQL),
    "segment_rfm_summary": (jobs.segment_rfm_summary, sql.SEGMENT_RFM_SUMMARY_SQL),
    "repeat_purchase_gaps": (jobs.repeat_purchase_gaps, sql.REPEAT_PURCHASE_GAPS_SQL),
    "refresh_report_tables": (jobs.refresh_report_tables, sql.REFRESH_REPORT_TABLES_SQL),
    "product_catalogue": (jobs.product_catalogue, sql.PRODUCT_CATALOGUE_SQL),
    "cohort_retention": (jobs.cohort_retention, sql.COHORT_RETENTION_SQL),
    "placement_groups": (jobs.placement_groups, sql.PLACEMENT_GROUPS_SQL),
    "campaign_offers": (jobs.campaign_offers, sql.CAMPAIGN_OFFERS_SQL),
    "daily_bundles": (jobs.daily_bundles, sql.DAILY_BUNDLES_SQL),
    "next_purchases": (jobs.next_purchases, sql.NEXT_PURCHASES_SQL),
}

# The table copy with nulls, repeated rows and repeated keys, for the core jobs.
ODD_CASES = (
    "clean_lines",
    "rejected_lines",
    "market_basket_analysis",
    "customer_segmentation",
    "check_customer_key",
    "top_customers",
    "segment_rfm_summary",
    "repeat_purchase_gaps",
    "cross_sell",
    "upsert_segment_mart",
    "stage_counts",
    "refresh_report_tables",
    "product_catalogue",
    "cohort_retention",
    "placement_groups",
    "campaign_offers",
    "daily_bundles",
    "next_purchases",
)


def _duck(tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("invoice_lines", "segment_mart", "rule_mart"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def small(data_root):
    tables = os.path.join(data_root, "sf0.001")
    return tables, _duck(tables)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, small, name):
    tables, con = small
    job, statement = CASES[name]
    df = job(spark, tables)
    got = [tuple(r) for r in df.collect()]
    want = con.execute(statement).fetchall()
    # Every job stays on the JVM: no Python UDF anywhere in its plan.
    assert "EvalPython" not in df._jdf.queryExecution().executedPlan().toString()
    assert got or not want
    assert_same_rows(got, want)


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    tables = os.path.join(data_root, "odd")
    if not os.path.isdir(tables):
        pytest.skip("no odd table copy")
    job, statement = CASES[name]
    assert_same_rows([tuple(r) for r in job(spark, tables).collect()], _duck(tables).execute(statement).fetchall())


def test_no_itemset_longer_than_the_reference_enumerates(spark, small):
    tables, _ = small
    longest = max((len(r["items"]) for r in jobs.frequent_itemsets(spark, tables).collect()), default=0)
    assert longest <= 4
