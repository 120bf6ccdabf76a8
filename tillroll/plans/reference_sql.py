"""Reference SQL for the jobs, in DuckDB's dialect, used as independent tests.

Each constant states in plain SQL what one job returns, over views named
`invoice_lines`, `segment_mart` and `rule_mart`. Rule mining is spelled out
as level-wise self-joins up to itemsets of four codes; the tests check that
no longer itemset is frequent on the data they use.
"""

from __future__ import annotations

_TRIM = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"

STANDARDIZED_LINES_SQL = f"""
SELECT invoice, stock_code, description, quantity,
  CASE WHEN regexp_full_match({_TRIM.format(x="price")}, '-?[0-9]+(\\.[0-9]+)?')
       THEN TRY_CAST({_TRIM.format(x="price")} AS DECIMAL(18,4)) END AS price,
  CASE WHEN regexp_full_match(invoice_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN CAST(try_strptime(invoice_date, '%Y-%m-%d') AS DATE)
       WHEN regexp_full_match(invoice_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN CAST(try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') AS DATE) END AS invoice_date,
  CASE WHEN regexp_full_match({_TRIM.format(x="customer_id")}, '[0-9]+(\\.0+)?')
       THEN TRY_CAST(regexp_extract({_TRIM.format(x="customer_id")}, '^([0-9]+)', 1) AS BIGINT) END AS customer_id,
  source_file, arrived_at
FROM invoice_lines
"""

_CLEAN_TEST = "coalesce(price > 0, false) AND stock_code IS NOT NULL AND regexp_matches(stock_code, '[0-9]') AND description IS NOT NULL"

CLEAN_LINES_SQL = f"""
SELECT invoice, stock_code, description, quantity, price, invoice_date, customer_id
FROM ({STANDARDIZED_LINES_SQL}) s WHERE {_CLEAN_TEST}
"""

SCAN_LINES_SQL = "SELECT * FROM invoice_lines"

REJECTED_LINES_SQL = f"""
SELECT * FROM (
  SELECT *, CASE WHEN NOT coalesce(price > 0, false) THEN 'price'
                 WHEN stock_code IS NULL THEN 'code'
                 WHEN NOT regexp_matches(stock_code, '[0-9]') THEN 'product'
                 WHEN description IS NULL THEN 'description' END AS reason
  FROM ({STANDARDIZED_LINES_SQL}) s) r
WHERE reason IS NOT NULL
"""

LINES_WITH_PRICE_SQL = f"SELECT * FROM ({STANDARDIZED_LINES_SQL}) s WHERE price > 0"
LINES_WITH_CODE_SQL = f"SELECT * FROM ({STANDARDIZED_LINES_SQL}) s WHERE stock_code IS NOT NULL"
PRODUCT_CODE_LINES_SQL = f"SELECT * FROM ({STANDARDIZED_LINES_SQL}) s WHERE regexp_matches(stock_code, '[0-9]')"
LINES_WITH_DESCRIPTION_SQL = f"SELECT * FROM ({STANDARDIZED_LINES_SQL}) s WHERE description IS NOT NULL"
POSITIVE_QUANTITY_LINES_SQL = f"SELECT * FROM ({CLEAN_LINES_SQL}) c WHERE quantity > 0"
LINE_TOTALS_SQL = f"""
SELECT *, CAST(quantity AS DECIMAL(11,0)) * price AS line_total FROM ({CLEAN_LINES_SQL}) c
"""
KNOWN_CUSTOMER_LINES_SQL = f"SELECT * FROM ({CLEAN_LINES_SQL}) c WHERE customer_id IS NOT NULL"

PRODUCT_LOOKUP_SQL = f"SELECT DISTINCT stock_code, description FROM ({CLEAN_LINES_SQL}) c"

BASKETS_SQL = f"""
SELECT invoice, list_sort(list(DISTINCT stock_code)) AS items FROM ({CLEAN_LINES_SQL}) c GROUP BY invoice
"""
MULTI_ITEM_BASKETS_SQL = f"SELECT * FROM ({BASKETS_SQL}) b WHERE len(items) >= 2"

CODE_NAME_CONFLICTS_SQL = f"""
SELECT stock_code, list_sort(list(DISTINCT description)) AS names,
       CAST(count(DISTINCT description) AS INTEGER) AS name_count, count(*) AS lines
FROM ({CLEAN_LINES_SQL}) c GROUP BY stock_code HAVING count(DISTINCT description) >= 2
"""


def itemsets_sql(baskets_sql: str, min_support: float = 0.005) -> str:
    """Frequent itemsets of one to four codes by level-wise self-joins."""
    return f"""
WITH b AS (SELECT row_number() OVER () AS bid, items FROM ({baskets_sql}) x),
n AS (SELECT count(*) AS n, ceil(CAST({min_support} AS DOUBLE) * count(*)) AS need FROM b),
p AS (SELECT bid, unnest(items) AS item FROM b),
l1 AS (SELECT item AS i1, count(*) AS freq FROM p GROUP BY 1 HAVING count(*) >= (SELECT need FROM n)),
p1 AS (SELECT p.* FROM p JOIN l1 ON p.item = l1.i1),
l2 AS (SELECT a.item AS i1, b.item AS i2, count(*) AS freq FROM p1 a JOIN p1 b ON a.bid = b.bid AND a.item < b.item
       GROUP BY 1, 2 HAVING count(*) >= (SELECT need FROM n)),
t2 AS (SELECT a.bid, a.item AS i1, b.item AS i2 FROM p1 a JOIN p1 b ON a.bid = b.bid AND a.item < b.item
       JOIN l2 ON l2.i1 = a.item AND l2.i2 = b.item),
l3 AS (SELECT t.i1, t.i2, c.item AS i3, count(*) AS freq FROM t2 t JOIN p1 c ON t.bid = c.bid AND t.i2 < c.item
       GROUP BY 1, 2, 3 HAVING count(*) >= (SELECT need FROM n)),
t3 AS (SELECT t.bid, t.i1, t.i2, c.item AS i3 FROM t2 t JOIN p1 c ON t.bid = c.bid AND t.i2 < c.item
       JOIN l3 ON l3.i1 = t.i1 AND l3.i2 = t.i2 AND l3.i3 = c.item),
l4 AS (SELECT t.i1, t.i2, t.i3, c.item AS i4, count(*) AS freq FROM t3 t JOIN p1 c ON t.bid = c.bid AND t.i3 < c.item
       GROUP BY 1, 2, 3, 4 HAVING count(*) >= (SELECT need FROM n))
SELECT [i1] AS items, freq FROM l1
UNION ALL SELECT [i1, i2], freq FROM l2
UNION ALL SELECT [i1, i2, i3], freq FROM l3
UNION ALL SELECT [i1, i2, i3, i4], freq FROM l4
"""


def rules_sql(baskets_sql: str, min_support: float = 0.005, min_confidence: float = 0.05) -> str:
    """Single-consequent rules from the itemsets of `baskets_sql`."""
    return f"""
WITH f AS ({itemsets_sql(baskets_sql, min_support)}),
n AS (SELECT count(*) AS n FROM ({baskets_sql}) x),
z AS (SELECT items AS whole, freq AS n_whole, unnest(items) AS y FROM f WHERE len(items) >= 2),
r AS (SELECT list_filter(whole, lambda e: e <> y) AS antecedent, y, n_whole FROM z)
SELECT r.antecedent, [r.y] AS consequent,
       CAST(r.n_whole AS DOUBLE) / a.freq AS confidence,
       CAST(r.n_whole AS DOUBLE) / a.freq * (SELECT n FROM n) / s.freq AS lift,
       CAST(r.n_whole AS DOUBLE) / (SELECT n FROM n) AS support
FROM r JOIN f a ON a.items = r.antecedent JOIN f s ON s.items = [r.y]
WHERE CAST(r.n_whole AS DOUBLE) / a.freq >= {min_confidence}
"""


def named_rules_sql(clean_sql: str) -> str:
    """Rules of the multi-item baskets of `clean_sql`, with the names of both sides."""
    baskets = f"SELECT invoice, list_sort(list(DISTINCT stock_code)) AS items FROM ({clean_sql}) c GROUP BY invoice HAVING count(DISTINCT stock_code) >= 2"
    return f"""
WITH r AS ({rules_sql(baskets)}),
lk AS (SELECT DISTINCT stock_code, description FROM ({clean_sql}) c)
SELECT r.antecedent, r.consequent,
  (SELECT list_sort(list(DISTINCT lk.description)) FROM lk WHERE list_contains(r.antecedent, lk.stock_code)) AS antecedent_names,
  (SELECT list_sort(list(DISTINCT lk.description)) FROM lk WHERE list_contains(r.consequent, lk.stock_code)) AS consequent_names,
  r.confidence, r.lift, r.support
FROM r
"""


FREQUENT_ITEMSETS_SQL = itemsets_sql(MULTI_ITEM_BASKETS_SQL)
ASSOCIATION_RULES_SQL = rules_sql(MULTI_ITEM_BASKETS_SQL)
RULES_ALL_BASKETS_SQL = rules_sql(BASKETS_SQL)
MARKET_BASKET_ANALYSIS_SQL = named_rules_sql(CLEAN_LINES_SQL)
RULES_MART_SQL = f"""
SELECT antecedent_names, consequent_names, confidence, lift, support FROM ({MARKET_BASKET_ANALYSIS_SQL}) m
"""
POSITIVE_LIFT_RULES_SQL = f"SELECT * FROM ({MARKET_BASKET_ANALYSIS_SQL}) m WHERE lift > 1.0"
MARKET_BASKET_WINDOW_SQL = named_rules_sql(
    f"SELECT * FROM ({CLEAN_LINES_SQL}) c WHERE invoice_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'"
)
CROSS_SELL_SQL = f"""
WITH r AS ({ASSOCIATION_RULES_SQL}), b AS ({BASKETS_SQL})
SELECT b.invoice, b.items,
  coalesce((SELECT list_sort(list(DISTINCT r.consequent[1])) FROM r
            WHERE list_has_all(b.items, r.antecedent) AND NOT list_contains(b.items, r.consequent[1])),
           []) AS suggestions
FROM b
"""


def rfm_metrics_sql(clean_sql: str, snapshot: str | None = None) -> str:
    """Recency, frequency and monetary per known customer of `clean_sql`."""
    snap = f"DATE '{snapshot}'" if snapshot else f"(SELECT max(invoice_date) FROM ({clean_sql}) a)"
    return f"""
SELECT customer_id,
  CAST(date_diff('day', max(invoice_date), {snap}) AS INTEGER) AS recency,
  count(DISTINCT invoice) AS frequency,
  CAST(sum(CAST(quantity AS DECIMAL(11,0)) * price) AS DECIMAL(38,4)) AS monetary
FROM ({clean_sql}) c WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def segmentation_sql(metrics_sql: str, partition: str = "") -> str:
    """Quintile scores by position and the segment, over `metrics_sql`."""
    by = f"PARTITION BY {partition} " if partition else ""
    return f"""
SELECT *, CASE
    WHEN r_score >= 4 AND f_score >= 4 THEN 'Champions'
    WHEN r_score >= 4 AND f_score >= 2 THEN 'Potential Loyalists'
    WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal Customers'
    WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
    WHEN r_score >= 3 AND f_score <= 2 THEN 'New Customers'
    ELSE 'Needs Attention' END AS customer_segment
FROM (SELECT *,
  CAST(ntile(5) OVER ({by}ORDER BY recency DESC NULLS LAST, customer_id) AS INTEGER) AS r_score,
  CAST(ntile(5) OVER ({by}ORDER BY frequency ASC NULLS FIRST, customer_id) AS INTEGER) AS f_score,
  CAST(ntile(5) OVER ({by}ORDER BY monetary ASC NULLS FIRST, customer_id) AS INTEGER) AS m_score
  FROM ({metrics_sql}) m) s
"""


SNAPSHOT_DATE_SQL = f"SELECT max(invoice_date) AS snapshot_date FROM ({CLEAN_LINES_SQL}) c"
RFM_METRICS_SQL = rfm_metrics_sql(CLEAN_LINES_SQL)
RECENCY_BY_CUSTOMER_SQL = f"SELECT customer_id, recency FROM ({RFM_METRICS_SQL}) m"
FREQUENCY_BY_CUSTOMER_SQL = f"SELECT customer_id, frequency FROM ({RFM_METRICS_SQL}) m"
MONETARY_BY_CUSTOMER_SQL = f"SELECT customer_id, monetary FROM ({RFM_METRICS_SQL}) m"
_SEGMENTATION = segmentation_sql(RFM_METRICS_SQL)
RFM_SCORES_SQL = f"SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score FROM ({_SEGMENTATION}) s"
CUSTOMER_SEGMENTATION_SQL = f"""
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score, customer_segment FROM ({_SEGMENTATION}) s
"""
SEGMENTS_MART_SQL = f"""
SELECT customer_id, recency, frequency, monetary, customer_segment FROM ({_SEGMENTATION}) s
"""


def segmentation_as_of_sql(day: str) -> str:
    lines = f"SELECT * FROM ({CLEAN_LINES_SQL}) c WHERE invoice_date IS NULL OR invoice_date <= DATE '{day}'"
    seg = segmentation_sql(rfm_metrics_sql(lines, day))
    return f"""
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score, customer_segment FROM ({seg}) s
"""


CUSTOMER_SEGMENTATION_AS_OF_SQL = segmentation_as_of_sql("2025-06-30")
SEGMENT_TRANSITIONS_SQL = f"""
SELECT a.customer_segment AS from_segment, b.customer_segment AS to_segment, count(*) AS customers
FROM ({segmentation_as_of_sql("2025-06-30")}) a
FULL OUTER JOIN ({segmentation_as_of_sql("2025-12-31")}) b ON a.customer_id = b.customer_id
GROUP BY 1, 2
"""
MONTHLY_SEGMENT_COUNTS_SQL = f"""
WITH months AS (
  SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end
  FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(m)),
c AS ({CLEAN_LINES_SQL}),
metrics AS (
  SELECT month_end, customer_id,
    CAST(date_diff('day', max(invoice_date), month_end) AS INTEGER) AS recency,
    count(DISTINCT invoice) AS frequency,
    CAST(sum(CAST(quantity AS DECIMAL(11,0)) * price) AS DECIMAL(38,4)) AS monetary
  FROM months JOIN c ON c.invoice_date IS NULL OR c.invoice_date <= months.month_end
  WHERE customer_id IS NOT NULL GROUP BY month_end, customer_id)
SELECT month_end, customer_segment, count(*) AS customers
FROM ({segmentation_sql("SELECT * FROM metrics", "month_end")}) s
GROUP BY 1, 2
"""

TYPED_SEGMENT_MART_SQL = f"""
SELECT TRY_CAST(customer_id AS INTEGER) AS customer_id, TRY_CAST(recency AS INTEGER) AS recency,
  TRY_CAST(frequency AS INTEGER) AS frequency, TRY_CAST(round(monetary, 2) AS DECIMAL(12,2)) AS monetary,
  customer_segment, TIMESTAMP '2026-01-02 03:15:00' AS created_at
FROM ({SEGMENTS_MART_SQL}) s
"""
TYPED_RULE_MART_SQL = f"""
SELECT antecedent_names, consequent_names,
  TRY_CAST(round(CAST(confidence AS DECIMAL(38,10)), 6) AS DECIMAL(10,6)) AS confidence,
  TRY_CAST(round(CAST(lift AS DECIMAL(38,10)), 6) AS DECIMAL(10,6)) AS lift,
  TRY_CAST(round(CAST(support AS DECIMAL(38,10)), 6) AS DECIMAL(10,6)) AS support,
  TIMESTAMP '2026-01-02 03:15:00' AS created_at
FROM ({RULES_MART_SQL}) r
"""
NUMBERED_SEGMENT_MART_SQL = f"""
SELECT row_number() OVER (ORDER BY customer_id) AS id, * FROM ({SEGMENTS_MART_SQL}) s
"""

QUALITY_PROFILE_SQL = f"""
SELECT count(*) AS loaded_lines,
  count(*) FILTER (WHERE NOT coalesce(price > 0, false)) AS bad_price,
  count(*) FILTER (WHERE stock_code IS NULL) AS null_code,
  count(*) FILTER (WHERE stock_code IS NOT NULL AND NOT regexp_matches(stock_code, '[0-9]')) AS fee_code,
  count(*) FILTER (WHERE description IS NULL) AS null_description,
  count(*) FILTER (WHERE {_CLEAN_TEST}) AS clean_lines,
  count(*) FILTER (WHERE {_CLEAN_TEST} AND customer_id IS NULL) AS anonymous_lines,
  CAST(count(*) FILTER (WHERE {_CLEAN_TEST}) AS DOUBLE) / nullif(count(*), 0) AS quality_score
FROM ({STANDARDIZED_LINES_SQL}) s
"""
STAGE_COUNTS_SQL = f"""
SELECT 'loaded' AS stage, count(*) AS row_count FROM invoice_lines
UNION ALL SELECT 'clean', count(*) FROM ({CLEAN_LINES_SQL}) c
UNION ALL SELECT 'customers', count(DISTINCT customer_id) FROM ({CLEAN_LINES_SQL}) c
"""
LATE_ARRIVALS_SQL = f"""
WITH s AS (SELECT *, CAST(try_strptime(regexp_extract(source_file, '^lines_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\\.csv$', 1), '%Y-%m-%d') AS DATE) AS file_day
           FROM ({STANDARDIZED_LINES_SQL}) x)
SELECT source_file, max(file_day) AS file_day, count(*) AS lines,
  count(*) FILTER (WHERE invoice_date < file_day) AS late_lines, min(invoice_date) AS oldest_day
FROM s GROUP BY source_file
"""
EXPORT_DAILY_FILES_SQL = f"SELECT invoice_date AS day, count(*) AS line_count FROM ({STANDARDIZED_LINES_SQL}) s GROUP BY 1"
INCREMENTAL_INGEST_SQL = f"SELECT * FROM ({STANDARDIZED_LINES_SQL}) s WHERE {_CLEAN_TEST}"
FILE_QUALITY_STREAM_SQL = f"""
SELECT source_file, min(arrived_at) AS arrived_at, count(*) AS loaded_lines,
  count(*) FILTER (WHERE {_CLEAN_TEST}) AS clean_lines,
  count(*) - count(*) FILTER (WHERE {_CLEAN_TEST}) AS rejected_lines,
  count(*) FILTER (WHERE {_CLEAN_TEST} AND customer_id IS NULL) AS anonymous_lines
FROM ({STANDARDIZED_LINES_SQL}) s GROUP BY source_file
"""
REFRESH_MART_SQL = f"""
SELECT 'market_basket_analysis' AS table_name, count(*) AS row_count FROM ({RULES_MART_SQL}) r
UNION ALL SELECT 'customer_segmentation', count(*) FROM ({SEGMENTS_MART_SQL}) s
"""
VALIDATE_MARTS_SQL = f"""
SELECT 'market_basket_analysis' AS table_name, count(*) AS row_count, true AS schema_ok, count(*) >= 1 AS passed
FROM ({RULES_MART_SQL}) r
UNION ALL SELECT 'customer_segmentation', count(*), true, count(*) >= 1 FROM ({SEGMENTS_MART_SQL}) s
"""
UPSERT_SEGMENT_MART_SQL = f"""
WITH old AS (SELECT customer_id, arg_max(recency, id) AS recency, arg_max(frequency, id) AS frequency,
                    arg_max(monetary, id) AS monetary, arg_max(customer_segment, id) AS customer_segment
             FROM segment_mart WHERE customer_id IS NOT NULL GROUP BY customer_id),
new AS ({SEGMENTS_MART_SQL})
SELECT coalesce(new.customer_id, old.customer_id) AS customer_id,
  CASE WHEN new.customer_id IS NOT NULL THEN new.recency ELSE old.recency END AS recency,
  CASE WHEN new.customer_id IS NOT NULL THEN new.frequency ELSE old.frequency END AS frequency,
  CASE WHEN new.customer_id IS NOT NULL THEN new.monetary ELSE CAST(old.monetary AS DECIMAL(38,4)) END AS monetary,
  CASE WHEN new.customer_id IS NOT NULL THEN new.customer_segment ELSE old.customer_segment END AS customer_segment,
  new.customer_id IS NOT NULL AS updated
FROM old FULL OUTER JOIN new ON old.customer_id = new.customer_id
"""

MART_SCAN_SQL = "SELECT * FROM segment_mart"
CHECK_SEGMENTS_SQL = """
SELECT count(*) AS total_rows, count(*) FILTER (WHERE recency < 0) AS bad_recency,
  count(*) FILTER (WHERE frequency <= 0) AS bad_frequency, count(*) FILTER (WHERE monetary < 0) AS bad_monetary
FROM segment_mart
"""
CHECK_RULES_SQL = """
SELECT count(*) AS total_rows, count(*) FILTER (WHERE confidence < 0 OR confidence > 1) AS bad_confidence,
  count(*) FILTER (WHERE lift < 0) AS bad_lift
FROM rule_mart
"""
CHECK_CUSTOMER_KEY_SQL = """
WITH k AS (SELECT customer_id, count(*) AS n FROM segment_mart GROUP BY customer_id)
SELECT coalesce(sum(n), 0) AS total_rows,
  coalesce(sum(n) FILTER (WHERE customer_id IS NULL), 0) AS null_keys,
  count(*) FILTER (WHERE customer_id IS NOT NULL AND n > 1) AS duplicate_keys,
  coalesce(sum(n - 1) FILTER (WHERE customer_id IS NOT NULL AND n > 1), 0) AS extra_rows
FROM k
"""
SEGMENT_COUNTS_SQL = "SELECT customer_segment, count(*) AS customers FROM segment_mart GROUP BY 1"
SEGMENT_SPEND_SQL = """
SELECT customer_segment, customers, avg_monetary, total_monetary,
  CAST(row_number() OVER (ORDER BY total_monetary DESC NULLS LAST, customer_segment) AS INTEGER) AS rank
FROM (SELECT customer_segment, count(*) AS customers, CAST(round(avg(monetary), 6) AS DECIMAL(16,6)) AS avg_monetary,
             CAST(sum(monetary) AS DECIMAL(22,2)) AS total_monetary
      FROM segment_mart WHERE customer_segment IN ('Champions', 'Loyal Customers') GROUP BY 1) s
"""


def _top_rules_sql(first: str, second: str, n: int = 10) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {first} DESC NULLS LAST, {second} DESC NULLS LAST, id) AS INTEGER) AS rank,
  id, antecedent_names, consequent_names, confidence, lift, support
FROM rule_mart ORDER BY rank LIMIT {n}
"""


TOP_RULES_SQL = _top_rules_sql("confidence", "lift")
TOP_BUNDLES_SQL = _top_rules_sql("lift", "support")
CONFIDENT_RULES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY lift DESC NULLS LAST, id) AS INTEGER) AS rank,
  id, antecedent_names, consequent_names, confidence, lift, support
FROM rule_mart WHERE confidence > 0.5
"""
TOP_CUSTOMERS_SQL = """
SELECT customer_segment, rank, id, customer_id, monetary FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_segment
           ORDER BY monetary DESC NULLS LAST, customer_id ASC NULLS LAST, id) AS INTEGER) AS rank
  FROM segment_mart) s WHERE rank <= 10
"""
PREVIEW_SEGMENTS_SQL = "SELECT * FROM segment_mart ORDER BY id LIMIT 5"

BASKET_SIZE_PROFILE_SQL = f"""
SELECT CAST(len(items) AS INTEGER) AS items, count(*) AS baskets,
  CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM ({BASKETS_SQL}) t) AS share
FROM ({BASKETS_SQL}) b GROUP BY 1
"""


def _window_baskets(start: str, end: str) -> str:
    return f"""
SELECT invoice, list_sort(list(DISTINCT stock_code)) AS items FROM ({CLEAN_LINES_SQL}) c
WHERE invoice_date BETWEEN DATE '{start}' AND DATE '{end}' GROUP BY invoice HAVING count(DISTINCT stock_code) >= 2
"""


RULE_DRIFT_SQL = f"""
WITH a AS ({rules_sql(_window_baskets("2025-07-01", "2025-09-30"))}),
b AS ({rules_sql(_window_baskets("2025-10-01", "2025-12-31"))})
SELECT coalesce(a.antecedent, b.antecedent) AS antecedent, coalesce(a.consequent, b.consequent) AS consequent,
  CASE WHEN a.support IS NULL THEN 'gained' WHEN b.support IS NULL THEN 'lost' ELSE 'kept' END AS status,
  a.confidence AS confidence_before, b.confidence AS confidence_after, a.lift AS lift_before, b.lift AS lift_after,
  a.support AS support_before, b.support AS support_after
FROM a FULL OUTER JOIN b ON a.antecedent = b.antecedent AND a.consequent = b.consequent
"""

SEGMENT_RFM_SUMMARY_SQL = """
SELECT customer_segment, count(*) AS customers,
  min(recency) AS min_recency, CAST(median(recency) AS DOUBLE) AS median_recency, max(recency) AS max_recency,
  min(frequency) AS min_frequency, CAST(median(frequency) AS DOUBLE) AS median_frequency, max(frequency) AS max_frequency,
  min(monetary) AS min_monetary, CAST(median(CAST(monetary AS DOUBLE)) AS DOUBLE) AS median_monetary,
  max(monetary) AS max_monetary
FROM segment_mart GROUP BY customer_segment
"""

REPEAT_PURCHASE_GAPS_SQL = f"""
WITH invoices AS (
  SELECT customer_id, invoice, min(invoice_date) AS day FROM ({CLEAN_LINES_SQL}) c
  WHERE customer_id IS NOT NULL AND invoice IS NOT NULL AND invoice_date IS NOT NULL
  GROUP BY customer_id, invoice),
gaps AS (
  SELECT customer_id, day,
    date_diff('day', lag(day) OVER (PARTITION BY customer_id ORDER BY day), day) AS gap
  FROM invoices)
SELECT customer_id, count(*) AS dated_invoices, min(day) AS first_day, max(day) AS last_day,
  CAST(median(gap) AS DOUBLE) AS median_gap_days,
  CASE WHEN count(*) > 1 THEN date_diff('day', min(day), max(day)) / (count(*) - 1) END AS mean_gap_days
FROM gaps GROUP BY customer_id
"""

REFRESH_REPORT_TABLES_SQL = f"""
SELECT 'market_basket_analysis' AS table_name, row_number() OVER (ORDER BY antecedent, consequent) AS id,
  antecedent_names, consequent_names,
  TRY_CAST(round(CAST(confidence AS DECIMAL(38,10)), 6) AS DECIMAL(10,6)) AS confidence,
  TRY_CAST(round(CAST(lift AS DECIMAL(38,10)), 6) AS DECIMAL(10,6)) AS lift,
  TRY_CAST(round(CAST(support AS DECIMAL(38,10)), 6) AS DECIMAL(10,6)) AS support,
  NULL AS customer_id, NULL AS recency, NULL AS frequency, NULL AS monetary, NULL AS customer_segment,
  TIMESTAMP '2026-01-02 03:15:00' AS created_at
FROM ({MARKET_BASKET_ANALYSIS_SQL}) r
UNION ALL
SELECT 'customer_segmentation', row_number() OVER (ORDER BY customer_id), NULL, NULL, NULL, NULL, NULL,
  customer_id, recency, CAST(frequency AS INTEGER), TRY_CAST(round(monetary, 2) AS DECIMAL(12,2)), customer_segment,
  TIMESTAMP '2026-01-02 03:15:00'
FROM ({SEGMENTS_MART_SQL}) s
"""
PRODUCT_CATALOGUE_SQL = f"""
WITH named AS (
  SELECT upper(trim(stock_code, ' ' || chr(9) || chr(10) || chr(13))) AS stock_code, description, count(*) AS lines
  FROM ({CLEAN_LINES_SQL}) c GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY lines DESC, description) AS place FROM named)
SELECT stock_code, min(description) FILTER (WHERE place = 1) AS name,
  coalesce(list(description ORDER BY description) FILTER (WHERE place > 1), []) AS other_names,
  CAST(sum(lines) AS BIGINT) AS line_count
FROM ranked GROUP BY stock_code
"""
COHORT_RETENTION_SQL = f"""
WITH active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month
  FROM ({CLEAN_LINES_SQL}) c WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL),
first AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_after, count(*) AS customers,
  any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM active JOIN first USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2
"""

PLACEMENT_GROUPS_SQL = f"""
WITH RECURSIVE r AS MATERIALIZED (
  SELECT antecedent[1] AS x, consequent[1] AS y FROM ({ASSOCIATION_RULES_SQL}) a WHERE len(antecedent) = 1 AND lift > 1 + 1e-12
), links AS (SELECT x, y FROM r UNION SELECT y, x FROM r),
codes AS (SELECT DISTINCT stock_code FROM ({CLEAN_LINES_SQL}) c WHERE stock_code IS NOT NULL),
reach AS (SELECT stock_code, stock_code AS other FROM codes
          UNION SELECT reach.stock_code, links.y FROM reach JOIN links ON links.x = reach.other)
SELECT stock_code, min(other) AS group_code, count(*) AS group_size FROM reach GROUP BY stock_code
"""
CAMPAIGN_OFFERS_SQL = f"""
WITH r AS MATERIALIZED (SELECT antecedent, consequent[1] AS y, confidence, lift FROM ({ASSOCIATION_RULES_SQL}) a WHERE lift > 1 + 1e-12),
h AS MATERIALIZED (SELECT customer_id, list(DISTINCT stock_code) AS held FROM ({CLEAN_LINES_SQL}) c WHERE customer_id IS NOT NULL GROUP BY 1),
o AS (SELECT customer_id, y, max(confidence) AS confidence, max(lift) AS lift
      FROM h JOIN r ON list_has_all(held, antecedent) AND NOT list_contains(held, y) GROUP BY 1, 2),
n AS (SELECT stock_code, list_sort(list(DISTINCT description)) AS names FROM ({CLEAN_LINES_SQL}) c GROUP BY 1),
s AS (SELECT customer_id, customer_segment FROM ({CUSTOMER_SEGMENTATION_SQL}) g)
SELECT customer_id, customer_segment,
  CAST(row_number() OVER (PARTITION BY customer_id ORDER BY confidence DESC, lift DESC, y) AS INTEGER) AS rank,
  y AS stock_code, names, confidence, lift
FROM o JOIN n ON n.stock_code = y JOIN s USING (customer_id)
"""
DAILY_SALES_REPORT_SQL = f"""
SELECT invoice_date AS day, count(DISTINCT invoice) AS invoices, count(DISTINCT customer_id) AS customers,
  CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(CAST(quantity AS DECIMAL(11,0)) * price) AS DECIMAL(38,4)) AS revenue,
  max(arrived_at) AS updated_at
FROM ({INCREMENTAL_INGEST_SQL}) s GROUP BY 1
"""
INCREMENTAL_REFRESH_SQL = f"""
SELECT 'market_basket_analysis' AS table_name, antecedent_names, consequent_names, confidence, lift, support,
  NULL AS customer_id, NULL AS recency, NULL AS frequency, NULL AS monetary, NULL AS customer_segment FROM ({RULES_MART_SQL}) r
UNION ALL
SELECT 'customer_segmentation', NULL, NULL, NULL, NULL, NULL, customer_id, recency, frequency, monetary, customer_segment
FROM ({SEGMENTS_MART_SQL}) s
"""

# Every closed set is what some baskets have in common.
DAILY_BUNDLES_SQL = f"""
WITH RECURSIVE sold AS (
  SELECT invoice_date AS day, invoice, list_sort(list(DISTINCT stock_code)) AS items
  FROM ({CLEAN_LINES_SQL}) c WHERE invoice_date IS NOT NULL GROUP BY ALL HAVING count(DISTINCT stock_code) > 1),
common AS (
  SELECT day, items FROM sold
  UNION
  SELECT c.day, list_sort(list_intersect(c.items, s.items)) FROM common c JOIN sold s ON c.day = s.day),
totals AS (SELECT day, count(*) AS n FROM sold GROUP BY day)
SELECT c.day, c.items, count(*) AS freq, count(*) / any_value(n) AS support
FROM common c JOIN sold s ON c.day = s.day AND list_has_all(s.items, c.items) JOIN totals t ON t.day = c.day
WHERE len(c.items) > 0 GROUP BY c.day, c.items HAVING count(*) >= ceil(0.005::DOUBLE * any_value(n))
"""

NEXT_PURCHASES_SQL = f"""
WITH bought AS (
  SELECT DISTINCT customer_id, stock_code, invoice_date AS day
  FROM ({CLEAN_LINES_SQL}) c WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL),
total AS (SELECT count(DISTINCT customer_id) AS n FROM bought),
buyers AS (SELECT stock_code, count(DISTINCT customer_id) AS n FROM bought GROUP BY stock_code),
firsts AS (SELECT customer_id, stock_code, min(day) AS day FROM bought GROUP BY ALL),
waits AS (
  SELECT f.stock_code, b.stock_code AS next_code, f.customer_id, min(b.day) - f.day AS days
  FROM firsts f JOIN bought b ON b.customer_id = f.customer_id AND b.day > f.day
  GROUP BY f.stock_code, b.stock_code, f.customer_id, f.day),
pairs AS (SELECT stock_code, next_code, count(*) AS customers, median(days) AS median_days FROM waits GROUP BY ALL)
SELECT p.stock_code, next_code, customers, customers / t.n AS support, customers / x.n AS confidence,
  customers / x.n * t.n / y.n AS lift, median_days
FROM pairs p JOIN buyers x ON x.stock_code = p.stock_code JOIN buyers y ON y.stock_code = next_code CROSS JOIN total t
WHERE customers >= ceil(0.005::DOUBLE * t.n) AND customers / x.n >= 0.05
"""
