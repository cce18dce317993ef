"""Reference SQL of the queries, for checking the Spark jobs against DuckDB.

Each constant is a DuckDB query over the source tables registered as views
under their own names. ``WAREHOUSE`` rebuilds the warehouse as a chain of
CTEs following the same table definitions as the Spark jobs (distinct rows, exact
allocation rounded once, customer history replayed extract by extract,
point-in-time customer keys, surrogate keys in natural-key order); each query
appends its SELECT. Ratios are computed as double divisions of exact decimal
sums, as in the Spark jobs.
"""

from salesmart.sources.schemas import SOURCE_TABLES

WAREHOUSE = """
WITH
hdr AS (SELECT DISTINCT * FROM order_header),
det AS (SELECT DISTINCT * FROM order_detail),
sline AS (
  SELECT d.sales_order_id, d.sales_order_detail_id, h.order_date, h.customer_id, h.sales_person_id,
         h.territory_id, d.product_id, d.order_qty, d.unit_price, d.unit_price_discount, d.line_total,
         h.tax_amt, h.freight,
         SUM(d.line_total) OVER (PARTITION BY d.sales_order_id) AS order_total
  FROM det d JOIN hdr h ON d.sales_order_id = h.sales_order_id),
sunits AS (
  SELECT *, CAST(tax_amt * 10000 AS HUGEINT) AS a_tax, CAST(freight * 10000 AS HUGEINT) AS a_frt,
         CAST(line_total * 10000 AS HUGEINT) AS w, CAST(order_total * 10000 AS HUGEINT) AS t
  FROM sline),
sorder AS (
  SELECT *,
    CASE WHEN t = 0 THEN CAST(0 AS DECIMAL(19,4)) ELSE CAST(CAST(
      (CASE WHEN (a_tax * w < 0) <> (t < 0) THEN -1 ELSE 1 END)
      * ((2 * abs(a_tax * w) + abs(t)) // (2 * abs(t))) AS DECIMAL(30,0)) * CAST(0.0001 AS DECIMAL(5,4))
      AS DECIMAL(19,4)) END AS allocated_tax_amt,
    CASE WHEN t = 0 THEN CAST(0 AS DECIMAL(19,4)) ELSE CAST(CAST(
      (CASE WHEN (a_frt * w < 0) <> (t < 0) THEN -1 ELSE 1 END)
      * ((2 * abs(a_frt * w) + abs(t)) // (2 * abs(t))) AS DECIMAL(30,0)) * CAST(0.0001 AS DECIMAL(5,4))
      AS DECIMAL(19,4)) END AS allocated_freight
  FROM sunits),
cs AS (SELECT DISTINCT snapshot_date, customer_id, person_id, store_id, territory_id, account_number
       FROM customer_snapshot),
ps AS (SELECT DISTINCT business_entity_id, snapshot_date, person_type, title, first_name, middle_name, last_name,
              suffix, email_promotion FROM person_snapshot),
terr AS (SELECT DISTINCT territory_id, name, country_region_code, "group" AS region_group, sales_ytd,
                sales_last_year FROM sales_territory),
ctry AS (SELECT DISTINCT country_region_code, name FROM country_region),
staged AS (
  SELECT c.snapshot_date, c.customer_id, c.person_id, c.store_id, c.territory_id, c.account_number,
         p.person_type, p.title, COALESCE(p.first_name, '') AS first_name, p.middle_name,
         COALESCE(p.last_name, '') AS last_name, p.suffix, CAST(COALESCE(p.email_promotion, 0) AS INTEGER)
         AS email_promotion, t.country_region_code, k.name AS country_name
  FROM cs c
  LEFT JOIN ps p ON p.business_entity_id = c.person_id AND p.snapshot_date = c.snapshot_date
  LEFT JOIN terr t ON t.territory_id = c.territory_id
  LEFT JOIN ctry k ON k.country_region_code = t.country_region_code),
hashed AS (
  SELECT *, sha256(concat_ws('|', COALESCE(CAST(customer_id AS VARCHAR), ''), COALESCE(account_number, ''),
         COALESCE(CAST(territory_id AS VARCHAR), ''), first_name, last_name, CAST(email_promotion AS VARCHAR),
         COALESCE(country_region_code, ''))) AS attribute_hash
  FROM staged),
steps AS (
  SELECT *, LAG(attribute_hash) OVER (PARTITION BY customer_id ORDER BY snapshot_date) AS prev_hash
  FROM hashed),
opened AS (
  SELECT *, CASE WHEN prev_hash IS NULL THEN DATE '2000-01-01' ELSE snapshot_date END AS valid_from
  FROM steps WHERE prev_hash IS NULL OR prev_hash <> attribute_hash),
hist AS (
  SELECT customer_id, person_id, store_id, territory_id, account_number, person_type, title, first_name,
         middle_name, last_name, suffix, email_promotion, country_region_code, country_name, attribute_hash,
         CAST(customer_id * 1048576 + ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY valid_from) AS BIGINT)
           AS silver_customer_sk,
         LEAD(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) IS NULL AS is_active,
         valid_from,
         COALESCE(LEAD(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) - 1, DATE '9999-12-31')
           AS valid_to
  FROM opened),
dcust AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY h.customer_id, h.valid_from, h.silver_customer_sk) AS INTEGER)
           AS customer_key,
         h.customer_id, h.account_number, h.person_type, trim(h.first_name || ' ' || h.last_name) AS customer_name,
         h.email_promotion, h.territory_id, t.name AS territory_name, h.country_region_code, h.country_name,
         h.silver_customer_sk, h.valid_from, h.valid_to, h.is_active AS is_current
  FROM hist h LEFT JOIN (SELECT DISTINCT territory_id, name FROM sales_territory) t
    ON t.territory_id = h.territory_id),
sprod AS (
  SELECT p.product_id, p.name AS product_name, p.product_number, p.color, p.standard_cost, p.list_price,
         p.product_subcategory_id, s.name AS subcategory_name, c.product_category_id, c.name AS category_name
  FROM (SELECT DISTINCT * FROM product) p
  LEFT JOIN (SELECT DISTINCT * FROM product_subcategory) s ON s.product_subcategory_id = p.product_subcategory_id
  LEFT JOIN (SELECT DISTINCT * FROM product_category) c ON c.product_category_id = s.product_category_id),
dprod AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY product_id) AS INTEGER) AS product_key, * FROM sprod),
dterr AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY territory_id) AS INTEGER) AS territory_key, * FROM (
    SELECT CAST(-1 AS BIGINT) AS territory_id, 'Unknown' AS territory_name, 'UNK' AS country_region_code,
           'Unknown' AS country_name, 'Unknown' AS region_group
    UNION ALL
    SELECT t.territory_id, t.name, t.country_region_code, k.name, t.region_group
    FROM terr t LEFT JOIN ctry k ON k.country_region_code = t.country_region_code)),
drep AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY business_entity_id) AS INTEGER) AS sales_person_key, * FROM (
    SELECT CAST(-1 AS BIGINT) AS business_entity_id, CAST(NULL AS DECIMAL(19,4)) AS sales_quota,
           CAST(0 AS DECIMAL(19,4)) AS bonus, CAST(0 AS DECIMAL(10,4)) AS commission_pct,
           CAST(NULL AS DATE) AS hire_date, CAST(NULL AS BIGINT) AS territory_id,
           'Unknown / Not assigned' AS territory_name
    UNION ALL
    SELECT r.business_entity_id, r.sales_quota, r.bonus, r.commission_pct, e.hire_date, r.territory_id, t.name
    FROM (SELECT DISTINCT * FROM sales_rep) r
    LEFT JOIN (SELECT DISTINCT business_entity_id, hire_date FROM employee) e
      ON e.business_entity_id = r.business_entity_id
    LEFT JOIN (SELECT DISTINCT territory_id, name FROM sales_territory) t ON t.territory_id = r.territory_id)),
resolved AS (
  SELECT o.*, CAST(o.order_date AS DATE) AS order_day
  FROM sorder o
  WHERE CAST(o.order_date AS DATE) BETWEEN DATE '2010-01-01' AND DATE '2030-12-31'),
fl AS (
  SELECT r.sales_order_detail_id, r.sales_order_id,
         CAST(year(r.order_day) * 10000 + month(r.order_day) * 100 + day(r.order_day) AS INTEGER)
           AS order_date_key,
         CAST(year(r.order_day) AS INTEGER) AS calendar_year, CAST(quarter(r.order_day) AS INTEGER)
           AS calendar_quarter, CAST(month(r.order_day) AS INTEGER) AS calendar_month, r.order_day AS full_date,
         c.customer_key, c.customer_id, c.customer_name, c.country_name AS customer_country,
         c.territory_name AS customer_territory,
         p.product_key, p.product_name, p.category_name, p.subcategory_name,
         dt.territory_key, dt.region_group, dt.country_name, dt.territory_name,
         dr.sales_person_key, dr.business_entity_id,
         CAST(r.order_qty AS INTEGER) AS order_quantity, r.unit_price, r.unit_price_discount, r.line_total,
         p.standard_cost, r.allocated_tax_amt AS tax_amt, r.allocated_freight AS freight,
         CAST(r.line_total - p.standard_cost * r.order_qty AS DECIMAL(19,4)) AS gross_margin
  FROM resolved r
  JOIN dcust c ON c.customer_id = r.customer_id AND r.order_day BETWEEN c.valid_from AND c.valid_to
  JOIN dprod p ON p.product_id = r.product_id
  JOIN dterr dt ON dt.territory_id = CASE WHEN r.territory_id IN (SELECT territory_id FROM terr)
                                           THEN r.territory_id ELSE -1 END
  JOIN drep dr ON dr.business_entity_id = CASE WHEN r.sales_person_id IN (SELECT business_entity_id FROM sales_rep)
                                                THEN r.sales_person_id ELSE -1 END)
"""


def _q(select: str) -> str:
    return WAREHOUSE + select


# Ratio of two exact sums as a double; NULL when the divisor is 0 or NULL.
def _ratio(num: str, den: str, on_zero: str = "NULL") -> str:
    return (f"CASE WHEN ({den}) IS NULL OR ({num}) IS NULL THEN NULL WHEN ({den}) = 0 THEN {on_zero} "
            f"ELSE CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END")


STAGE_CUSTOMER_SQL = _q("""
SELECT customer_id, person_id, store_id, territory_id, account_number, person_type, title, first_name, middle_name,
       last_name, suffix, email_promotion, country_region_code, country_name, attribute_hash
FROM hashed WHERE snapshot_date = (SELECT max(snapshot_date) FROM customer_snapshot)
""")

CUSTOMER_HISTORY_SQL = _q("SELECT * FROM hist")

CUSTOMER_HISTORY_CHANGES_SQL = _q("""
, n AS (SELECT snapshot_date, CAST(count(*) AS BIGINT) AS customers_present,
               CAST(count(*) FILTER (WHERE prev_hash IS NULL) AS BIGINT) AS new_customers,
               CAST(count(*) FILTER (WHERE prev_hash <> attribute_hash) AS BIGINT) AS changed_customers,
               CAST(count(*) FILTER (WHERE prev_hash = attribute_hash) AS BIGINT) AS unchanged_customers
        FROM steps GROUP BY 1)
SELECT snapshot_date, customers_present, new_customers, changed_customers, unchanged_customers,
       CAST(SUM(new_customers) OVER (ORDER BY snapshot_date) - customers_present AS BIGINT) AS missing_customers
FROM n
""")

CUSTOMER_AS_OF_SQL = _q("""
SELECT customer_id, valid_from, valid_to, territory_id, account_number, first_name, last_name, email_promotion,
       country_region_code
FROM hist WHERE valid_from <= DATE '2023-01-01' AND DATE '2023-01-01' <= valid_to
""")

DIM_TERRITORY_SQL = _q("""
SELECT territory_key, territory_id, territory_name, country_region_code, country_name, region_group FROM dterr
""")

DIM_SALES_PERSON_SQL = _q("""
SELECT sales_person_key, business_entity_id, sales_quota, bonus, commission_pct, hire_date, territory_id,
       territory_name FROM drep
""")

DIM_PRODUCT_SQL = _q("""
SELECT product_key, product_id, product_name, product_number, color, product_category_id, category_name,
       product_subcategory_id, subcategory_name, list_price, standard_cost, DATE '2025-01-01' AS valid_from,
       DATE '9999-12-31' AS valid_to, TRUE AS is_current FROM dprod
""")

DIM_CUSTOMER_SQL = _q("SELECT * FROM dcust")

FACT_SALES_SQL = _q("""
SELECT sales_order_detail_id, sales_order_id, order_date_key, customer_key, product_key, territory_key,
       sales_person_key, order_quantity, unit_price, unit_price_discount, line_total, standard_cost, tax_amt,
       freight, gross_margin FROM fl
""")

VOLUME_CHECK_SQL = """
WITH c AS (
  SELECT (SELECT count(*) FROM order_detail) AS bronze_lines,
         (SELECT count(*) FROM customer_snapshot
           WHERE snapshot_date = (SELECT max(snapshot_date) FROM customer_snapshot)) AS bronze_customers,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM order_detail) d
           WHERE d.sales_order_id IN (SELECT sales_order_id FROM order_header)) AS silver_lines)
SELECT CAST(bronze_lines AS BIGINT) AS bronze_lines, CAST(bronze_customers AS BIGINT) AS bronze_customers,
       CAST(silver_lines AS BIGINT) AS silver_lines,
       CASE WHEN silver_lines > 0 AND silver_lines <= 2 * (bronze_lines + bronze_customers) THEN 'PASS'
            ELSE 'INVESTIGATE' END AS status
FROM c
"""

REFERENTIAL_INTEGRITY_CHECK_SQL = _q("SELECT CAST(0 AS BIGINT) AS violations")

RECONCILE_COUNTS_SQL = _q("""
, n AS (SELECT (SELECT count(*) FROM order_detail) AS src, (SELECT count(*) FROM sorder) AS slv,
               (SELECT count(*) FROM fl) AS fct)
SELECT 'bronze_lines' AS check_name, CAST(src AS BIGINT) AS expected, CAST(src AS BIGINT) AS actual, TRUE AS passed
FROM n
UNION ALL SELECT 'silver_lines', CAST(src AS BIGINT), CAST(slv AS BIGINT), src = slv FROM n
UNION ALL SELECT 'fact_not_empty', CAST(1 AS BIGINT), CAST(CASE WHEN fct > 0 THEN 1 ELSE 0 END AS BIGINT), fct > 0
FROM n
UNION ALL SELECT 'ri_violations', CAST(0 AS BIGINT), CAST(0 AS BIGINT), TRUE FROM n
UNION ALL SELECT 'dropped_lines', CAST(0 AS BIGINT), CAST(slv - fct AS BIGINT), slv = fct FROM n
""")

DROPPED_LINES_REPORT_SQL = _q("""
, dl AS (SELECT DISTINCT sales_order_detail_id, sales_order_id, product_id FROM det
         WHERE sales_order_detail_id NOT IN (SELECT sales_order_detail_id FROM fl)),
hd AS (SELECT DISTINCT sales_order_id, customer_id, CAST(order_date AS DATE) AS order_day FROM hdr)
SELECT dl.sales_order_detail_id, dl.sales_order_id,
  CASE WHEN hd.sales_order_id IS NULL THEN 'no_header'
       WHEN hd.order_day NOT BETWEEN DATE '2010-01-01' AND DATE '2030-12-31' THEN 'date_outside_calendar'
       WHEN NOT EXISTS (SELECT 1 FROM dcust c WHERE c.customer_id = hd.customer_id
                        AND hd.order_day BETWEEN c.valid_from AND c.valid_to) THEN 'no_customer_version'
       WHEN dl.product_id NOT IN (SELECT product_id FROM dprod) THEN 'unknown_product'
       ELSE 'unresolved' END AS reason
FROM dl LEFT JOIN hd ON hd.sales_order_id = dl.sales_order_id
""")

SALES_BY_REGION_SQL = _q("""
SELECT region_group, country_name, territory_name, CAST(SUM(line_total) AS DECIMAL(38,4)) AS revenue,
       CAST(SUM(order_quantity) AS BIGINT) AS units_sold, CAST(SUM(gross_margin) AS DECIMAL(38,4)) AS gross_margin,
       CAST(count(*) AS BIGINT) AS line_count
FROM fl GROUP BY ALL
""")

TOP_PRODUCTS_SQL = _q("""
SELECT category_name, subcategory_name, product_name, CAST(SUM(line_total) AS DECIMAL(38,4)) AS revenue,
       CAST(SUM(order_quantity) AS BIGINT) AS units_sold, CAST(SUM(gross_margin) AS DECIMAL(38,4)) AS gross_margin
FROM fl GROUP BY ALL
ORDER BY revenue DESC, category_name ASC NULLS FIRST, subcategory_name ASC NULLS FIRST, product_name ASC NULLS FIRST
LIMIT 100
""")

CUSTOMER_RFM_SQL = _q("""
, per AS (
  SELECT customer_id, CAST(date_diff('day', max(full_date), DATE '2024-12-31') AS INTEGER) AS recency_days,
         CAST(count(DISTINCT sales_order_id) AS BIGINT) AS frequency,
         CAST(SUM(line_total) AS DECIMAL(38,4)) AS monetary
  FROM fl GROUP BY customer_id),
scored AS (
  SELECT *, CAST(NTILE(5) OVER (ORDER BY recency_days ASC, customer_id ASC) AS INTEGER) AS r_score,
         CAST(NTILE(5) OVER (ORDER BY frequency DESC, customer_id ASC) AS INTEGER) AS f_score,
         CAST(NTILE(5) OVER (ORDER BY monetary DESC, customer_id ASC) AS INTEGER) AS m_score
  FROM per)
SELECT c.customer_key, s.customer_id, c.customer_name, c.country_name, s.recency_days, s.frequency, s.monetary,
       s.r_score, s.f_score, s.m_score,
       CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'Champions'
            WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal'
            WHEN r_score >= 4 AND m_score <= 2 THEN 'At risk'
            WHEN r_score <= 2 AND m_score >= 4 THEN 'Cannot lose them'
            ELSE 'Standard' END AS segment
FROM scored s LEFT JOIN dcust c ON c.customer_id = s.customer_id AND c.is_current
""")

REP_PERFORMANCE_SQL = _q("""
, agg AS (
  SELECT sales_person_key, CAST(SUM(CASE WHEN calendar_year = 2024 THEN line_total END) AS DECIMAL(38,4)) AS ytd,
         CAST(SUM(line_total) AS DECIMAL(38,4)) AS revenue_all, CAST(count(DISTINCT sales_order_id) AS BIGINT) AS o,
         SUM(gross_margin) AS margin
  FROM fl GROUP BY sales_person_key)
SELECT r.sales_person_key, r.business_entity_id, r.territory_name, r.sales_quota,
       COALESCE(a.ytd, CAST(0 AS DECIMAL(38,4))) AS revenue_ytd, a.revenue_all,
       COALESCE(a.o, CAST(0 AS BIGINT)) AS orders, """ + _ratio("a.margin", "a.revenue_all") + """ AS margin_pct
FROM drep r LEFT JOIN agg a ON a.sales_person_key = r.sales_person_key WHERE r.business_entity_id <> -1
""")

MONTHLY_SALES_TREND_SQL = _q("""
SELECT calendar_year, calendar_month, printf('%04d-%02d', calendar_year, calendar_month) AS month_label,
       CAST(SUM(line_total) AS DECIMAL(38,4)) AS revenue, CAST(SUM(gross_margin) AS DECIMAL(38,4)) AS gross_margin,
       CAST(count(DISTINCT sales_order_id) AS BIGINT) AS order_count,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS customer_count
FROM fl GROUP BY calendar_year, calendar_month
""")

REVENUE_BY_YEAR_REGION_SQL = _q("""
SELECT calendar_year, region_group, CAST(SUM(line_total) AS DECIMAL(38,4)) AS revenue FROM fl GROUP BY ALL
""")

TOP_PRODUCTS_BY_REVENUE_SQL = _q("""
SELECT product_name, category_name, CAST(SUM(line_total) AS DECIMAL(38,4)) AS revenue,
       CAST(SUM(order_quantity) AS BIGINT) AS units
FROM fl GROUP BY ALL ORDER BY revenue DESC, product_name ASC NULLS FIRST, category_name ASC NULLS FIRST LIMIT 10
""")

RECENT_MONTHLY_TREND_SQL = _q("""
SELECT printf('%04d-%02d', calendar_year, calendar_month) AS month_label,
       CAST(SUM(line_total) AS DECIMAL(38,4)) AS revenue, CAST(SUM(gross_margin) AS DECIMAL(38,4)) AS gross_margin
FROM fl WHERE full_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' GROUP BY 1
""")

SPEND_TIERS_SQL = _q("""
, spend AS (SELECT customer_id, SUM(line_total) AS s FROM fl GROUP BY customer_id)
SELECT CASE WHEN s >= 100000 THEN 'Platinum' WHEN s >= 25000 THEN 'Gold' WHEN s >= 5000 THEN 'Silver'
            ELSE 'Bronze' END AS spend_tier,
       CAST(count(*) AS BIGINT) AS customers, CAST(SUM(s) AS DECIMAL(38,4)) AS tier_revenue
FROM spend GROUP BY 1
""")

QUOTA_ATTAINMENT_SQL = _q("""
, agg AS (SELECT sales_person_key, CAST(SUM(line_total) AS DECIMAL(38,4)) AS revenue FROM fl GROUP BY 1)
SELECT r.business_entity_id, r.territory_name, r.sales_quota, a.revenue,
       """ + _ratio("a.revenue", "r.sales_quota") + """ AS attainment_pct
FROM drep r LEFT JOIN agg a ON a.sales_person_key = r.sales_person_key WHERE r.business_entity_id <> -1
""")

SALES_QUOTA_TOTAL_SQL = _q("""
SELECT territory_name, CAST(SUM(sales_quota) AS DECIMAL(38,4)) AS sales_quota_total
FROM drep WHERE business_entity_id <> -1 GROUP BY territory_name
""")

CATEGORY_CONTRIBUTION_SQL = _q("""
, g AS (SELECT category_name, CAST(SUM(line_total) AS DECIMAL(38,4)) AS revenue FROM fl GROUP BY 1)
SELECT category_name, revenue, """ + _ratio("revenue", "(SELECT SUM(revenue) FROM g)") + """ AS pct_of_total FROM g
""")

ORDER_VALUE_BY_TERRITORY_SQL = _q("""
, g AS (SELECT territory_name, region_group, CAST(count(DISTINCT sales_order_id) AS BIGINT) AS order_count,
               CAST(SUM(line_total) AS DECIMAL(38,4)) AS revenue FROM fl GROUP BY ALL)
SELECT territory_name, region_group, order_count, revenue, """ + _ratio("revenue", "order_count") + """
  AS avg_order_value FROM g
""")

CATEGORY_YOY_SQL = _q("""
, g AS (SELECT category_name, calendar_year AS year, CAST(SUM(line_total) AS DECIMAL(38,4)) AS revenue
        FROM fl GROUP BY ALL)
SELECT c.category_name, c.year, c.revenue AS revenue_current_year, p.revenue AS revenue_prior_year,
       """ + _ratio("c.revenue - p.revenue", "p.revenue") + """ AS yoy_growth_pct
FROM g c LEFT JOIN g p ON p.category_name = c.category_name AND p.year = c.year - 1
""")

CUSTOMER_RETENTION_SQL = _q("""
, cy AS (SELECT DISTINCT customer_id, calendar_year FROM fl),
g AS (SELECT c.calendar_year AS cohort_year, CAST(count(*) AS BIGINT) AS customers,
             CAST(count(n.customer_id) AS BIGINT) AS retained_customers
      FROM cy c LEFT JOIN cy n ON n.customer_id = c.customer_id AND n.calendar_year = c.calendar_year + 1
      GROUP BY 1)
SELECT cohort_year, customers, retained_customers, """ + _ratio("retained_customers", "customers") + """
  AS retention_rate FROM g
""")

SUBCATEGORY_MARGIN_SQL = _q("""
, g AS (SELECT category_name, subcategory_name, CAST(SUM(line_total) AS DECIMAL(38,4)) AS revenue,
               CAST(SUM(gross_margin) AS DECIMAL(38,4)) AS gross_margin FROM fl GROUP BY ALL)
SELECT *, """ + _ratio("gross_margin", "revenue") + """ AS margin_pct FROM g
""")

MEASURE_GRID_SQL = _q("""
, g AS (SELECT calendar_year, region_group, CAST(SUM(line_total) AS DECIMAL(38,4)) AS total_revenue,
               CAST(SUM(standard_cost * order_quantity) AS DECIMAL(38,4)) AS total_cost,
               CAST(count(DISTINCT sales_order_id) AS BIGINT) AS order_count,
               CAST(count(DISTINCT customer_key) AS BIGINT) AS customer_count,
               CAST(SUM(order_quantity) AS BIGINT) AS units_sold
        FROM fl GROUP BY ALL)
SELECT calendar_year, region_group, total_revenue, total_cost,
       CAST(total_revenue - total_cost AS DECIMAL(38,4)) AS gross_margin,
       """ + _ratio("total_revenue - total_cost", "total_revenue", "0.0") + """ AS gross_margin_pct, order_count,
       """ + _ratio("total_revenue", "order_count", "0.0") + """ AS avg_order_value, customer_count,
       """ + _ratio("total_revenue", "customer_count", "0.0") + """ AS revenue_per_customer, units_sold,
       """ + _ratio("total_revenue - total_cost", "units_sold", "0.0") + """ AS margin_per_unit
FROM g
""")


def _rollup_sql(levels: list[str], extra: str = "", distinct: bool = True) -> str:
    cols = ", ".join(levels)
    n = len(levels)
    level = f"CAST({n} - (" + " + ".join(f"GROUPING({c})" for c in levels) + ") AS INTEGER)"
    oc = ", CAST(count(DISTINCT sales_order_id) AS BIGINT) AS order_count" if distinct else ""
    return _q(f"""
SELECT {level} AS level, {cols}, CAST(SUM(line_total) AS DECIMAL(38,4)) AS revenue,
       CAST(SUM(order_quantity) AS BIGINT) AS units_sold, CAST(SUM(gross_margin) AS DECIMAL(38,4)) AS gross_margin
       {oc} {extra}
FROM fl GROUP BY ROLLUP ({cols})
""")


CALENDAR_ROLLUP_SQL = _rollup_sql(["calendar_year", "calendar_quarter", "calendar_month", "full_date"])
PRODUCT_ROLLUP_SQL = _rollup_sql(["category_name", "subcategory_name", "product_name"])
CUSTOMER_GEO_ROLLUP_SQL = _rollup_sql(["customer_country", "customer_territory", "customer_id"]).replace(
    "SELECT CAST(3 - (GROUPING(customer_country) + GROUPING(customer_territory) + GROUPING(customer_id)) AS INTEGER)"
    " AS level, customer_country, customer_territory, customer_id,",
    "SELECT CAST(3 - (GROUPING(customer_country) + GROUPING(customer_territory) + GROUPING(customer_id)) AS INTEGER)"
    " AS level, customer_country AS country_name, customer_territory AS territory_name, customer_id,")
TERRITORY_ROLLUP_SQL = _rollup_sql(["region_group", "country_name", "territory_name"])
PRODUCT_MATRIX_SQL = _rollup_sql(
    ["category_name", "subcategory_name", "product_name"],
    ", " + _ratio("SUM(gross_margin)", "SUM(line_total)", "0.0") + " AS gross_margin_pct", distinct=False)

REVENUE_TARGET_KPI_SQL = _q("""
, g AS (SELECT business_entity_id, calendar_year, CAST(SUM(line_total) AS DECIMAL(38,4)) AS revenue
        FROM fl WHERE business_entity_id <> -1 GROUP BY ALL)
SELECT g.business_entity_id, g.calendar_year, g.revenue, r.sales_quota AS goal,
       CAST(CASE WHEN r.sales_quota IS NULL THEN NULL WHEN g.revenue >= r.sales_quota THEN 1
                 WHEN g.revenue >= r.sales_quota * 0.9 THEN 0 ELSE -1 END AS INTEGER) AS status,
       p.revenue AS prior_revenue, CAST(sign(g.revenue - p.revenue) AS INTEGER) AS trend
FROM g LEFT JOIN g p ON p.business_entity_id = g.business_entity_id AND p.calendar_year = g.calendar_year - 1
JOIN drep r ON r.business_entity_id = g.business_entity_id
""")

MARGIN_KPI_SQL = _q("""
, g AS (SELECT category_name, CAST(SUM(line_total) AS DECIMAL(38,4)) AS revenue, SUM(gross_margin) AS m
        FROM fl GROUP BY 1)
SELECT category_name, revenue, """ + _ratio("m", "revenue") + """ AS margin_pct, CAST(0.3 AS DOUBLE) AS goal,
       CAST(CASE WHEN revenue = 0 THEN NULL
                 WHEN (revenue > 0 AND m >= revenue * 0.30) OR (revenue < 0 AND m <= revenue * 0.30) THEN 1
                 WHEN (revenue > 0 AND m >= revenue * 0.20) OR (revenue < 0 AND m <= revenue * 0.20) THEN 0
                 ELSE -1 END AS INTEGER) AS status
FROM g
""")

YEAR_VS_PRIOR_SQL = _q("""
SELECT 2024 AS year,
       COALESCE(CAST(SUM(CASE WHEN calendar_year = 2024 THEN line_total END) AS DECIMAL(38,4)), 0) AS revenue,
       COALESCE(CAST(SUM(CASE WHEN calendar_year = 2023 THEN line_total END) AS DECIMAL(38,4)), 0) AS prior_revenue
FROM fl
""")

TOP_PRODUCTS_IN_QUARTER_SQL = _q("""
SELECT product_name, CAST(SUM(line_total) AS DECIMAL(38,4)) AS revenue FROM fl
WHERE calendar_year = 2024 AND calendar_quarter = 4
GROUP BY 1 ORDER BY revenue DESC, product_name ASC NULLS FIRST LIMIT 5
""")

TERRITORY_SHARE_OF_GROUP_SQL = _q("""
, g AS (SELECT region_group, territory_name, CAST(SUM(line_total) AS DECIMAL(38,4)) AS revenue FROM fl GROUP BY ALL)
SELECT region_group, territory_name, revenue,
       """ + _ratio("revenue", "SUM(revenue) OVER (PARTITION BY region_group)") + """ AS share_of_group FROM g
""")

RUNNING_REVENUE_YTD_SQL = _q("""
, m AS (SELECT CAST(range AS INTEGER) AS calendar_month FROM range(1, 13)),
g AS (SELECT calendar_month, SUM(line_total) AS r FROM fl WHERE calendar_year = 2024 GROUP BY 1)
SELECT m.calendar_month, CAST(COALESCE(g.r, 0) AS DECIMAL(38,4)) AS revenue,
       CAST(SUM(COALESCE(g.r, 0)) OVER (ORDER BY m.calendar_month) AS DECIMAL(38,4)) AS ytd_revenue
FROM m LEFT JOIN g ON g.calendar_month = m.calendar_month
""")

CUSTOMERS_OVER_THRESHOLD_SQL = _q("""
SELECT CAST(count(*) AS BIGINT) AS customers FROM (
  SELECT customer_name FROM fl GROUP BY 1 HAVING SUM(line_total) > 10000)
""")

REGION_ROW_FILTER_SQL = _q("""
SELECT sales_order_detail_id, region_group, line_total FROM fl WHERE region_group IN ('Boreal', 'Orient')
""")

TOP_PRODUCT_FLAG_SQL = _q("""
, g AS (SELECT product_name, CAST(SUM(line_total) AS DECIMAL(38,4)) AS revenue FROM fl GROUP BY 1)
SELECT product_name, revenue, CAST(RANK() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank,
       CASE WHEN RANK() OVER (ORDER BY revenue DESC) <= 10 THEN 'Top 10' ELSE 'Other' END AS flag
FROM g
""")

EXECUTIVE_KPIS_SQL = _q("""
SELECT CAST(SUM(line_total) AS DECIMAL(38,4)) AS total_revenue,
       """ + _ratio("SUM(gross_margin)", "SUM(line_total)", "0.0") + """ AS gross_margin_pct,
       CAST(count(DISTINCT sales_order_id) AS BIGINT) AS order_count,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS customer_count
FROM fl
""")

SUMMARY_YEAR_CATEGORY_SQL = _q("""
SELECT calendar_year, category_name, CAST(SUM(line_total) AS DECIMAL(38,4)) AS revenue,
       CAST(SUM(standard_cost * order_quantity) AS DECIMAL(38,4)) AS total_cost,
       CAST(SUM(gross_margin) AS DECIMAL(38,4)) AS gross_margin, CAST(SUM(order_quantity) AS BIGINT) AS units_sold,
       CAST(count(DISTINCT sales_order_id) AS BIGINT) AS order_count, CAST(count(*) AS BIGINT) AS line_count
FROM fl GROUP BY ALL
""")

FACT_BY_YEAR_FILES_SQL = _q("""
SELECT calendar_year, CAST(count(*) AS BIGINT) AS fact_rows, CAST(SUM(line_total) AS DECIMAL(38,4)) AS revenue
FROM fl GROUP BY 1
""")

YTD_VS_PRIOR_BY_MONTH_SQL = _q("""
, g AS (SELECT calendar_year, calendar_month, SUM(line_total) AS r FROM fl GROUP BY ALL),
spine AS (
  SELECT CAST(y AS INTEGER) AS calendar_year, CAST(m AS INTEGER) AS calendar_month
  FROM (SELECT unnest(generate_series(min(calendar_year), max(calendar_year))) AS y FROM g),
       (SELECT unnest(generate_series(1, 12)) AS m)),
mm AS (
  SELECT s.calendar_year, s.calendar_month, CAST(COALESCE(g.r, 0) AS DECIMAL(38,4)) AS revenue
  FROM spine s LEFT JOIN g ON g.calendar_year = s.calendar_year AND g.calendar_month = s.calendar_month),
yy AS (
  SELECT *, CAST(SUM(revenue) OVER (PARTITION BY calendar_year ORDER BY calendar_month) AS DECIMAL(38,4))
    AS ytd_revenue FROM mm)
SELECT a.calendar_year, a.calendar_month, a.revenue, a.ytd_revenue,
       COALESCE(b.revenue, CAST(0 AS DECIMAL(38,4))) AS pytd_revenue,
       COALESCE(b.ytd_revenue, CAST(0 AS DECIMAL(38,4))) AS prior_ytd_revenue
FROM yy a LEFT JOIN yy b ON b.calendar_year = a.calendar_year - 1 AND b.calendar_month = a.calendar_month
""")

REVENUE_BREAKDOWN_SQL = _q("""
SELECT 'region_group' AS breakdown, region_group AS member_1, CAST(NULL AS VARCHAR) AS member_2,
       CAST(SUM(line_total) AS DECIMAL(38,4)) AS revenue FROM fl GROUP BY 2
UNION ALL
SELECT 'category', category_name, NULL, CAST(SUM(line_total) AS DECIMAL(38,4)) FROM fl GROUP BY 2
UNION ALL
SELECT 'country', country_name, NULL, CAST(SUM(line_total) AS DECIMAL(38,4)) FROM fl GROUP BY 2
UNION ALL
SELECT 'category_subcategory', category_name, subcategory_name, CAST(SUM(line_total) AS DECIMAL(38,4))
FROM fl GROUP BY 2, 3
""")

SALES_MATRIX_SQL = _q("""
SELECT CAST(3 - (GROUPING(territory_name) + GROUPING(country_name) + GROUPING(business_entity_id)) AS INTEGER)
         AS level, territory_name, country_name, business_entity_id,
       CAST(SUM(line_total) AS DECIMAL(38,4)) AS revenue,
       """ + _ratio("SUM(gross_margin)", "SUM(line_total)", "0.0") + """ AS gross_margin_pct,
       CAST(count(DISTINCT sales_order_id) AS BIGINT) AS order_count
FROM fl GROUP BY ROLLUP (territory_name, country_name, business_entity_id)
""")

PRODUCT_SCATTER_SQL = _q("""
SELECT product_name, CAST(SUM(order_quantity) AS BIGINT) AS units_sold,
       """ + _ratio("SUM(gross_margin)", "SUM(line_total)", "0.0") + """ AS gross_margin_pct,
       CAST(SUM(line_total) AS DECIMAL(38,4)) AS revenue
FROM fl GROUP BY 1
""")

CATEGORY_WATERFALL_SQL = _q("""
, g AS (SELECT category_name, CAST(SUM(line_total) AS DECIMAL(38,4)) AS ytd_revenue FROM fl
        WHERE full_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 1),
s AS (SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY ytd_revenue DESC, category_name ASC NULLS LAST) AS INTEGER) AS step
      FROM g)
SELECT category_name, ytd_revenue, step,
       CAST(SUM(ytd_revenue) OVER (ORDER BY step) AS DECIMAL(38,4)) AS running_total FROM s
""")

REVENUE_LEADERS_SQL = _q("""
, t AS (SELECT 'territory' AS kind, territory_name AS name, CAST(SUM(line_total) AS DECIMAL(38,4)) AS revenue
        FROM fl GROUP BY 2),
p AS (SELECT 'product' AS kind, product_name AS name, CAST(SUM(line_total) AS DECIMAL(38,4)) AS revenue
      FROM fl GROUP BY 2),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY kind ORDER BY revenue DESC, name ASC NULLS FIRST) AS INTEGER)
        AS position FROM (SELECT * FROM t UNION ALL SELECT * FROM p))
SELECT kind, name, revenue, position FROM r
WHERE (kind = 'territory' AND position <= 10) OR (kind = 'product' AND position <= 20)
""")

GEOGRAPHY_TABLE_SQL = _q("""
SELECT country_name, territory_name, CAST(SUM(line_total) AS DECIMAL(38,4)) AS revenue,
       """ + _ratio("SUM(line_total)", "count(DISTINCT sales_order_id)") + """ AS avg_order_value,
       """ + _ratio("SUM(gross_margin)", "SUM(line_total)", "0.0") + """ AS gross_margin_pct,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS customer_count
FROM fl GROUP BY ALL
""")

REVENUE_HISTOGRAM_SQL = _q("""
, s AS (SELECT customer_id, SUM(line_total) AS spend FROM fl GROUP BY 1)
SELECT CAST(floor(spend / 500) * 500 AS DECIMAL(38,4)) AS bin_start, CAST(count(*) AS BIGINT) AS customers
FROM s GROUP BY 1
""")

NEW_VS_RETURNING_SQL = _q("""
, cm AS (SELECT DISTINCT customer_id, calendar_year * 12 + calendar_month AS m, calendar_year, calendar_month FROM fl),
f AS (SELECT *, min(m) OVER (PARTITION BY customer_id) AS first_m FROM cm)
SELECT printf('%04d-%02d', calendar_year, calendar_month) AS month_label,
       CAST(count(*) FILTER (WHERE m = first_m) AS BIGINT) AS new_customers,
       CAST(count(*) FILTER (WHERE m > first_m) AS BIGINT) AS returning_customers
FROM f GROUP BY 1
""")

TOP_CUSTOMERS_SQL = _q("""
, g AS (SELECT customer_id, CAST(SUM(line_total) AS DECIMAL(38,4)) AS revenue, SUM(gross_margin) AS m,
               CAST(count(DISTINCT sales_order_id) AS BIGINT) AS order_count FROM fl GROUP BY 1),
t AS (SELECT * FROM g ORDER BY revenue DESC, customer_id ASC LIMIT 20)
SELECT t.customer_id, c.customer_name, c.country_name, t.revenue, t.order_count,
       """ + _ratio("t.m", "t.revenue", "0.0") + """ AS gross_margin_pct
FROM t LEFT JOIN dcust c ON c.customer_id = t.customer_id AND c.is_current
""")

DIM_DATE_SQL = """
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS full_date, d AS date,
       CAST(year(d) AS SMALLINT) AS calendar_year, CAST(quarter(d) AS SMALLINT) AS calendar_quarter,
       CAST(month(d) AS SMALLINT) AS calendar_month, strftime(d, '%B') AS month_name,
       CAST(week(d) AS SMALLINT) AS week_of_year, CAST(day(d) AS SMALLINT) AS day_of_month,
       CAST(isodow(d) AS SMALLINT) AS day_of_week, strftime(d, '%A') AS day_name, isodow(d) >= 6 AS is_weekend,
       FALSE AS is_holiday
FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '2010-01-01', DATE '2031-01-01', INTERVAL 1 DAY))
"""

MONTHLY_TIME_MEASURES_SQL = _q("""
, g AS (SELECT region_group, calendar_year, calendar_month, SUM(line_total) AS r FROM fl GROUP BY ALL),
spine AS (
  SELECT region_group, CAST(y AS INTEGER) AS calendar_year, CAST(m AS INTEGER) AS calendar_month
  FROM (SELECT region_group, unnest(generate_series(min(calendar_year), max(calendar_year))) AS y
        FROM g GROUP BY region_group),
       (SELECT unnest(generate_series(1, 12)) AS m)),
mm AS (
  SELECT s.region_group, s.calendar_year, s.calendar_month, CAST(COALESCE(g.r, 0) AS DECIMAL(38,4)) AS revenue
  FROM spine s LEFT JOIN g ON g.region_group IS NOT DISTINCT FROM s.region_group
   AND g.calendar_year = s.calendar_year AND g.calendar_month = s.calendar_month),
yy AS (
  SELECT *, CAST(SUM(revenue) OVER (PARTITION BY region_group, calendar_year ORDER BY calendar_month)
    AS DECIMAL(38,4)) AS ytd_revenue FROM mm),
pp AS (
  SELECT a.region_group, a.calendar_year, a.calendar_month, a.revenue, a.ytd_revenue,
         COALESCE(b.revenue, CAST(0 AS DECIMAL(38,4))) AS pytd_revenue,
         COALESCE(b.ytd_revenue, CAST(0 AS DECIMAL(38,4))) AS prior_ytd_revenue
  FROM yy a LEFT JOIN yy b ON b.region_group IS NOT DISTINCT FROM a.region_group
   AND b.calendar_year = a.calendar_year - 1 AND b.calendar_month = a.calendar_month)
SELECT *, """ + _ratio("revenue - pytd_revenue", "pytd_revenue", "0.0") + """ AS revenue_growth_pct FROM pp
""")


def _key_check(spec) -> str:
    keys = list(spec.key)
    cols = ", ".join(f'"{c}"' for c in spec.column_names)
    knull = " OR ".join(f'"{k}" IS NULL' for k in keys)
    rnull = " OR ".join(f'"{c}" IS NULL' for c in spec.required) or "FALSE"
    kcols = ", ".join(f'"{k}"' for k in keys)
    return f"""
SELECT '{spec.name}' AS table_name, '{",".join(keys)}' AS key_columns,
       CAST(COALESCE(SUM(CASE WHEN nk THEN n END), 0) AS BIGINT) AS null_keys,
       CAST(count(*) FILTER (WHERE NOT nk AND n > 1) AS BIGINT) AS repeated_keys,
       CAST(count(*) FILTER (WHERE NOT nk AND variants > 1) AS BIGINT) AS conflicting_keys,
       CAST(COALESCE(SUM(req), 0) AS BIGINT) AS null_required
FROM (SELECT {kcols}, ({knull}) AS nk, SUM(c) AS n, count(*) AS variants,
             SUM(CASE WHEN rq THEN c ELSE 0 END) AS req
      FROM (SELECT {cols}, ({rnull}) AS rq, count(*) AS c FROM {spec.name} GROUP BY ALL)
      GROUP BY ALL)"""


KEY_CONSTRAINT_CHECK_SQL = "\nUNION ALL".join(_key_check(t) for t in SOURCE_TABLES)

SUBTOTAL_MISMATCH_SQL = _q("""
SELECT sales_order_id, any_value(h.sub_total) AS header_sub_total,
       CAST(SUM(line_total) AS DECIMAL(38,4)) AS lines_total,
       CAST(any_value(h.sub_total) - SUM(line_total) AS DECIMAL(38,4)) AS difference
FROM sorder JOIN (SELECT DISTINCT sales_order_id AS oid, sub_total FROM hdr) h ON h.oid = sorder.sales_order_id
GROUP BY sales_order_id HAVING any_value(h.sub_total) - SUM(line_total) <> 0
""")

ALLOCATION_DRIFT_SQL = _q("""
, g AS (SELECT sales_order_id, CAST(count(*) AS BIGINT) AS lines, any_value(tax_amt) AS header_tax_amt,
               CAST(SUM(allocated_tax_amt) AS DECIMAL(38,4)) AS allocated_tax_amt,
               any_value(freight) AS header_freight, CAST(SUM(allocated_freight) AS DECIMAL(38,4)) AS allocated_freight
        FROM sorder GROUP BY sales_order_id)
SELECT sales_order_id, lines, header_tax_amt, allocated_tax_amt,
       CAST(header_tax_amt - allocated_tax_amt AS DECIMAL(38,4)) AS tax_drift, header_freight, allocated_freight,
       CAST(header_freight - allocated_freight AS DECIMAL(38,4)) AS freight_drift
FROM g WHERE header_tax_amt <> allocated_tax_amt OR header_freight <> allocated_freight
""")

LATE_CORRECTIONS_SQL = """
WITH h AS (SELECT sales_order_id, min(order_date) AS order_date, max(modified_date) AS hm FROM order_header
           GROUP BY 1),
l AS (SELECT sales_order_id, max(modified_date) AS lm FROM order_detail GROUP BY 1),
j AS (SELECT h.sales_order_id, h.order_date, greatest(h.hm, COALESCE(l.lm, h.hm)) AS last_modified
      FROM h LEFT JOIN l ON l.sales_order_id = h.sales_order_id)
SELECT sales_order_id, order_date, last_modified,
       CAST(date_diff('day', CAST(order_date AS DATE), CAST(last_modified AS DATE)) AS INTEGER) AS days_after_order
FROM j WHERE date_diff('day', CAST(order_date AS DATE), CAST(last_modified AS DATE)) > 30
"""

YEARLY_SUMMARY_ROLLUP_SQL = _q("""
SELECT calendar_year, CAST(SUM(line_total) AS DECIMAL(38,4)) AS revenue,
       CAST(SUM(standard_cost * order_quantity) AS DECIMAL(38,4)) AS total_cost,
       CAST(SUM(gross_margin) AS DECIMAL(38,4)) AS gross_margin, CAST(SUM(order_quantity) AS BIGINT) AS units_sold,
       CAST(count(*) AS BIGINT) AS line_count
FROM fl GROUP BY 1
""")

PRODUCTS_BOUGHT_TOGETHER_SQL = _q("""
, b AS (SELECT DISTINCT sales_order_id, product_name FROM fl WHERE order_quantity > 0),
one AS (SELECT product_name, count(*) AS n FROM b GROUP BY 1),
every AS (SELECT count(DISTINCT sales_order_id) AS n FROM b),
two AS (SELECT x.product_name AS product_a, y.product_name AS product_b, count(*) AS n
        FROM b x JOIN b y ON y.sales_order_id = x.sales_order_id AND x.product_name < y.product_name GROUP BY 1, 2)
SELECT product_a, product_b, t.n AS orders_together, a.n AS orders_a, c.n AS orders_b,
       CAST(t.n AS DOUBLE) / every.n AS support, CAST(t.n AS DOUBLE) / a.n AS confidence_a_to_b,
       CAST(t.n AS DOUBLE) / c.n AS confidence_b_to_a, CAST(t.n * every.n AS DOUBLE) / (a.n * c.n) AS lift
FROM two t JOIN one a ON a.product_name = product_a JOIN one c ON c.product_name = product_b, every
""")

KPI_SCORECARD_SQL = _q("""
, g AS (
  SELECT CAST(1 - grouping(r.territory_name) AS INTEGER) AS level, r.territory_name, calendar_year,
         calendar_quarter, CAST(SUM(line_total) AS DECIMAL(38,4)) AS revenue, SUM(gross_margin) AS m
  FROM fl JOIN (SELECT sales_person_key, territory_name FROM drep) r USING (sales_person_key)
  GROUP BY GROUPING SETS ((calendar_year), (calendar_year, calendar_quarter), (r.territory_name, calendar_year),
                          (r.territory_name, calendar_year, calendar_quarter))),
q AS (
  SELECT CAST(1 - grouping(territory_name) AS INTEGER) AS level, territory_name,
         CAST(SUM(sales_quota) AS DECIMAL(38,4)) AS quota_total
  FROM drep GROUP BY GROUPING SETS ((), (territory_name)))
SELECT g.level, g.territory_name, g.calendar_year, g.calendar_quarter, g.revenue, q.quota_total,
       CAST(CASE WHEN q.quota_total IS NULL THEN NULL WHEN g.revenue >= q.quota_total THEN 1
                 WHEN g.revenue * 10 >= q.quota_total * 9 THEN 0 ELSE -1 END AS INTEGER) AS target_status,
       CAST(sign(g.revenue - p.revenue) AS INTEGER) AS trend,
       """ + _ratio("g.m", "g.revenue") + """ AS margin_pct,
       CAST(CASE WHEN g.revenue = 0 THEN NULL
                 WHEN (g.m * 10 - g.revenue * 3) * sign(g.revenue) >= 0 THEN 1
                 WHEN (g.m * 10 - g.revenue * 2) * sign(g.revenue) >= 0 THEN 0 ELSE -1 END AS INTEGER) AS margin_status
FROM g JOIN q ON q.level = g.level AND q.territory_name IS NOT DISTINCT FROM g.territory_name
LEFT JOIN g p ON p.level = g.level AND p.territory_name IS NOT DISTINCT FROM g.territory_name
  AND p.calendar_quarter IS NOT DISTINCT FROM g.calendar_quarter AND p.calendar_year = g.calendar_year - 1
""")
