"""Reference SQL for DuckDB that states independently what core queries return.

Each constant is a complete query over the input tables registered as views
under their own names (order_lines, customer_versions, product_versions). The
tests run the Spark query and its reference over the same Parquet files and
compare the rows as multisets. The SQL is written from the queries' stated
rules, not from the Spark code: versions are bound by a direct interval join
with "largest key wins", keys are numbered with a global ROW_NUMBER, and means
use whole-number rounding half away from zero.
"""

from __future__ import annotations

from itertools import combinations


def _ts(col: str) -> str:
    text = f"trim({col})"
    return (f"CASE WHEN regexp_matches({text}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}$') "
            f"THEN try_strptime({text}, '%m/%d/%Y %H:%M') "
            f"WHEN regexp_matches({text}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
            f"THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END")


def _dec(col: str, precision: int, scale: int) -> str:
    return f"CAST(CAST(CAST({col} AS VARCHAR) AS DECIMAL(38,12)) AS DECIMAL({precision},{scale}))"


def _round_div(num: str, den: str, scale: int, precision: int) -> str:
    n = f"(CAST({num} AS HUGEINT) * {10 ** scale})"
    d = f"CAST({den} AS HUGEINT)"
    return (f"CAST(CASE WHEN {d} > 0 THEN CAST(sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d})) AS DECIMAL(38,0)) "
            f"/ {10 ** scale} END AS DECIMAL({precision},{scale}))")


STAGED = f"""
staged AS (
  SELECT * EXCLUDE (product_description, product_image)
           REPLACE ({_ts('order_date_dateorders')} AS order_date_dateorders,
                    {_ts('shipping_date_dateorders')} AS shipping_date_dateorders)
  FROM order_lines)"""

LINES = """
lines AS (
  SELECT order_item_id, max(COLUMNS(* EXCLUDE (order_item_id, _r))) FROM (
    SELECT *, rank() OVER (PARTITION BY order_item_id
                           ORDER BY extracted_at DESC, order_status DESC NULLS LAST) AS _r
    FROM staged) WHERE _r = 1
  GROUP BY order_item_id)"""

GEO = """
geo AS (
  SELECT row_number() OVER (ORDER BY market NULLS FIRST, order_region NULLS FIRST,
           order_country NULLS FIRST, order_state NULLS FIRST, order_city NULLS FIRST,
           latitude NULLS FIRST, longitude NULLS FIRST) AS geography_id,
         order_city, order_state, order_country, order_region, market, latitude, longitude
  FROM (SELECT DISTINCT order_city, order_state, order_country, order_region, market,
                        latitude, longitude FROM order_lines))"""

SHIP = """
ship AS (
  SELECT row_number() OVER (ORDER BY shipping_mode NULLS FIRST, delivery_status NULLS FIRST,
           days_for_shipment_scheduled NULLS FIRST, days_for_shipping_real NULLS FIRST) AS shipping_id,
         shipping_mode, delivery_status, days_for_shipment_scheduled, days_for_shipping_real,
         days_for_shipping_real - days_for_shipment_scheduled AS delay_days
  FROM (SELECT DISTINCT shipping_mode, delivery_status, days_for_shipment_scheduled,
                        days_for_shipping_real FROM order_lines))"""

DATES = """
dates AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, d AS full_date,
         CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         rpad(monthname(d), 9, ' ') AS month_name, CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(dayofweek(d) AS INTEGER) AS day_of_week, rpad(dayname(d), 9, ' ') AS day_name
  FROM (SELECT DISTINCT CAST(order_date_dateorders AS DATE) AS d FROM staged
        WHERE order_date_dateorders IS NOT NULL))"""

FACT = f"""
bindable AS (
  SELECT *, CAST(order_date_dateorders AS DATE) AS order_day FROM lines
  WHERE customer_id IS NOT NULL AND product_card_id IS NOT NULL
    AND order_date_dateorders IS NOT NULL),
cust_bound AS (
  SELECT b.order_item_id, max(c.customer_sk) AS customer_sk
  FROM bindable b JOIN customer_versions c
    ON b.customer_id = c.customer_id AND c.effective_from <= b.order_day
   AND (c.effective_to IS NULL OR b.order_day <= c.effective_to)
  GROUP BY 1),
prod_bound AS (
  SELECT b.order_item_id, max(p.product_sk) AS product_sk
  FROM bindable b JOIN product_versions p
    ON b.product_card_id = p.product_id AND p.effective_from <= b.order_day
   AND (p.effective_to IS NULL OR b.order_day <= p.effective_to)
  GROUP BY 1),
fact AS (
  SELECT b.order_item_id, b.order_id, cb.customer_sk, pb.product_sk,
         CAST(strftime(b.order_day, '%Y%m%d') AS INTEGER) AS date_id,
         g.geography_id, s.shipping_id,
         CAST(b.order_item_quantity AS INTEGER) AS quantity,
         {_dec('b.order_item_product_price', 10, 2)} AS unit_price,
         {_dec('b.order_item_discount', 10, 2)} AS discount_amount,
         {_dec('b.order_item_discount_rate', 6, 4)} AS discount_rate,
         {_dec('b.order_item_total', 12, 2)} AS line_total,
         {_dec('b.sales', 12, 2)} AS sales,
         {_dec('b.benefit_per_order', 12, 2)} AS benefit,
         {_dec('b.order_profit_per_order', 12, 2)} AS profit,
         {_dec('b.order_item_profit_ratio', 6, 4)} AS profit_ratio,
         CAST(b.late_delivery_risk AS INTEGER) AS late_delivery_risk,
         b.order_status, b.type AS payment_type
  FROM bindable b
  JOIN cust_bound cb ON cb.order_item_id = b.order_item_id
  JOIN prod_bound pb ON pb.order_item_id = b.order_item_id
  LEFT JOIN geo g ON b.order_city = g.order_city AND b.order_country = g.order_country
       AND b.order_region = g.order_region AND b.order_state IS NOT DISTINCT FROM g.order_state
       AND b.market IS NOT DISTINCT FROM g.market AND b.latitude IS NOT DISTINCT FROM g.latitude
       AND b.longitude IS NOT DISTINCT FROM g.longitude
  LEFT JOIN ship s ON b.shipping_mode = s.shipping_mode AND b.delivery_status = s.delivery_status
       AND b.days_for_shipment_scheduled = s.days_for_shipment_scheduled
       AND b.days_for_shipping_real = s.days_for_shipping_real)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


PARSE_TIMESTAMPS_SQL = f"""
SELECT order_item_id, extracted_at, {_ts('order_date_dateorders')} AS order_ts,
       {_ts('shipping_date_dateorders')} AS ship_ts
FROM order_lines"""

DEDUPE_DELIVERIES_SQL = """
SELECT order_item_id, extracted_at, order_status, deliveries FROM (
  SELECT order_item_id, extracted_at, order_status, count(*) OVER (PARTITION BY order_item_id) AS deliveries,
         row_number() OVER (PARTITION BY order_item_id
                            ORDER BY extracted_at DESC, order_status DESC NULLS LAST) AS rn
  FROM order_lines) WHERE rn = 1"""

CHECK_PRIMARY_KEY_SQL = """
SELECT order_item_id, count(*) AS occurrences FROM order_lines
GROUP BY order_item_id HAVING count(*) > 1 OR order_item_id IS NULL"""

DIM_DATE_SQL = _with(STAGED, DATES) + "SELECT * FROM dates"

DIM_GEOGRAPHY_SQL = _with(GEO) + "SELECT * FROM geo"

DIM_SHIPPING_SQL = _with(SHIP) + "SELECT * FROM ship"

FACT_ORDERS_SQL = _with(STAGED, LINES, GEO, SHIP, FACT) + "SELECT * FROM fact"

LOOKUP_GEOGRAPHY_LITERAL_SQL = _with(STAGED, LINES, GEO) + """
SELECT l.order_item_id, g.geography_id FROM lines l LEFT JOIN geo g
  ON l.order_city = g.order_city AND l.order_country = g.order_country
 AND l.order_region = g.order_region"""

MART_DELIVERY_PERFORMANCE_SQL = _with(STAGED, LINES, GEO, SHIP, FACT) + f"""
SELECT market, order_region, shipping_mode, count(*) AS total_orders,
       CAST(sum(late_delivery_risk) AS BIGINT) AS late_orders,
       {_round_div('sum(late_delivery_risk) * 100', 'count(late_delivery_risk)', 1, 10)} AS late_rate_pct,
       {_round_div('sum(delay_days)', 'count(delay_days)', 2, 10)} AS avg_delay_days
FROM fact f JOIN geo g USING (geography_id) JOIN ship s USING (shipping_id)
GROUP BY market, order_region, shipping_mode"""

MART_PRODUCT_PROFITABILITY_SQL = _with(STAGED, LINES, GEO, SHIP, FACT) + f"""
SELECT p.category_name, p.department_name, count(*) AS total_orders,
       CAST(sum(profit) AS DECIMAL(18,2)) AS total_profit,
       {_round_div('sum(profit) * 100', 'count(profit) * 100', 2, 12)} AS avg_profit_per_order,
       CAST(sum(sales) AS DECIMAL(18,2)) AS total_revenue,
       {_round_div('sum(profit_ratio) * 10000', 'count(profit_ratio) * 100', 1, 10)} AS avg_margin_pct
FROM fact f JOIN product_versions p ON p.product_sk = f.product_sk AND p.is_current
GROUP BY p.category_name, p.department_name"""

MART_MONTHLY_REVENUE_SQL = _with(STAGED, LINES, GEO, SHIP, DATES, FACT) + f"""
SELECT d.year, d.month, d.month_name, g.market, count(DISTINCT order_id) AS total_orders,
       CAST(sum(sales) AS DECIMAL(18,2)) AS total_revenue,
       CAST(sum(profit) AS DECIMAL(18,2)) AS total_profit,
       {_round_div('sum(profit_ratio) * 10000', 'count(profit_ratio) * 100', 1, 10)} AS avg_margin_pct
FROM fact f JOIN dates d USING (date_id) JOIN geo g USING (geography_id)
GROUP BY d.year, d.month, d.month_name, g.market"""

LATE_RISK_SHARE_SQL = _with(STAGED, LINES, GEO, SHIP, FACT) + f"""
SELECT count(*) AS total_lines, count(*) FILTER (WHERE late_delivery_risk = 1) AS late_lines,
       {_round_div('count(*) FILTER (WHERE late_delivery_risk = 1) * 100', 'count(*)', 1, 10)} AS late_risk_pct
FROM fact"""

FRAUD_SUMMARY_SQL = _with(STAGED, LINES, GEO, SHIP, FACT) + f"""
SELECT count(*) AS total_lines,
       count(*) FILTER (WHERE order_status = 'SUSPECTED_FRAUD') AS fraud_lines,
       {_round_div("count(*) FILTER (WHERE order_status = 'SUSPECTED_FRAUD') * 100", 'count(*)', 1, 10)} AS fraud_pct,
       {_round_div("sum(profit) FILTER (WHERE order_status = 'SUSPECTED_FRAUD') * 100",
                   "count(profit) FILTER (WHERE order_status = 'SUSPECTED_FRAUD') * 100", 2, 12)} AS fraud_avg_profit,
       {_round_div('sum(profit) * 100', 'count(profit) * 100', 2, 12)} AS overall_avg_profit
FROM fact"""

TOP_MARKETS_SQL = _with(STAGED, LINES, GEO, SHIP, FACT) + """
SELECT position, market, total_revenue FROM (
  SELECT row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, market NULLS FIRST) AS position,
         market, total_revenue
  FROM (SELECT g.market, CAST(sum(sales) AS DECIMAL(18,2)) AS total_revenue
        FROM fact f JOIN geo g USING (geography_id) GROUP BY g.market))
WHERE position <= 2"""

ORPHAN_COUNT_SQL = _with(STAGED, LINES, GEO, SHIP, FACT) + """
SELECT count(*) FILTER (WHERE customer_sk IS NULL OR product_sk IS NULL) AS orphans FROM fact"""

POINT_IN_TIME_JOIN_SQL = _with(STAGED, LINES) + """
SELECT l.order_item_id, c.customer_sk, CAST(l.order_date_dateorders AS DATE) AS order_date
FROM lines l JOIN customer_versions c ON l.customer_id = c.customer_id
 AND c.effective_from <= CAST(l.order_date_dateorders AS DATE)
 AND (c.effective_to IS NULL OR CAST(l.order_date_dateorders AS DATE) <= c.effective_to)"""

LATE_ARRIVALS_SQL = _with(STAGED) + """
SELECT extracted_at, count(*) AS rows,
       count(*) FILTER (WHERE CAST(order_date_dateorders AS DATE)
                        < date_trunc('month', CAST(extracted_at AS DATE)) - INTERVAL 1 MONTH) AS late_rows,
       CAST(max(date_diff('day', CAST(order_date_dateorders AS DATE), CAST(extracted_at AS DATE))) AS INTEGER)
         AS max_lag_days
FROM staged GROUP BY extracted_at"""

SEGMENT_MIGRATION_SQL = """
SELECT from_segment, to_segment, count(DISTINCT customer_id) AS customers, count(*) AS changes FROM (
  SELECT customer_id, lag(segment) OVER w AS from_segment, segment AS to_segment,
         lag(customer_sk) OVER w AS prev_sk
  FROM customer_versions WINDOW w AS (PARTITION BY customer_id ORDER BY effective_from, customer_sk))
WHERE prev_sk IS NOT NULL AND from_segment IS DISTINCT FROM to_segment
GROUP BY from_segment, to_segment"""

ASSIGN_KEYS_SQL = """
SELECT customer_id, (SELECT max(customer_sk) FROM customer_versions)
       + row_number() OVER (ORDER BY customer_id) AS new_sk
FROM (SELECT DISTINCT customer_id FROM order_lines WHERE customer_id IS NOT NULL)"""

CURRENT_ROWS_SQL = "SELECT * FROM customer_versions WHERE is_current"

_CUSTOMER_VARIANT = f"""
batch AS (
  SELECT * FROM staged WHERE extracted_at = (SELECT max(extracted_at) FROM order_lines)
    AND customer_id IS NOT NULL),
variant AS (
  SELECT customer_id, max(customer_name) AS customer_name, max(segment) AS segment, max(city) AS city,
         max(state) AS state, max(country) AS country, max(zipcode) AS zipcode
  FROM (SELECT customer_id, customer_fname || ' ' || customer_lname AS customer_name,
               customer_segment AS segment, customer_city AS city, customer_state AS state,
               customer_country AS country, CAST(CAST(customer_zipcode AS BIGINT) AS VARCHAR) AS zipcode,
               rank() OVER (PARTITION BY customer_id
                 ORDER BY order_date_dateorders IS NULL DESC, order_date_dateorders DESC,
                          order_item_id DESC) AS _r
        FROM batch) WHERE _r = 1
  GROUP BY customer_id),
load AS (SELECT CAST(max(extracted_at) AS DATE) AS load_date FROM order_lines),
unchanged AS (
  SELECT v.customer_id FROM variant v WHERE EXISTS (
    SELECT 1 FROM customer_versions c WHERE c.is_current AND c.customer_id = v.customer_id
      AND c.segment IS NOT DISTINCT FROM v.segment AND c.city IS NOT DISTINCT FROM v.city
      AND c.state IS NOT DISTINCT FROM v.state AND c.country IS NOT DISTINCT FROM v.country
      AND c.zipcode IS NOT DISTINCT FROM v.zipcode)),
changed AS (SELECT * FROM variant WHERE customer_id NOT IN (SELECT customer_id FROM unchanged))"""

SCD2_EXPIRE_SQL = _with(STAGED, _CUSTOMER_VARIANT) + """
SELECT c.customer_sk, c.customer_id, c.customer_name, c.segment, c.city, c.state, c.country, c.zipcode,
       c.effective_from,
       CASE WHEN c.is_current AND c.customer_id IN (SELECT customer_id FROM changed)
            THEN CAST((SELECT load_date FROM load) - INTERVAL 1 DAY AS DATE) ELSE c.effective_to END
         AS effective_to,
       CASE WHEN c.is_current AND c.customer_id IN (SELECT customer_id FROM changed)
            THEN false ELSE c.is_current END AS is_current
FROM customer_versions c"""

SCD2_NEW_VERSIONS_SQL = _with(STAGED, _CUSTOMER_VARIANT) + """
SELECT (SELECT max(customer_sk) FROM customer_versions)
         + row_number() OVER (ORDER BY customer_id) AS customer_sk,
       customer_id, customer_name, segment, city, state, country, zipcode,
       (SELECT load_date FROM load) AS effective_from, CAST(NULL AS DATE) AS effective_to,
       true AS is_current
FROM changed"""

UPSERT_DIM_CUSTOMER_SQL = _with(STAGED, _CUSTOMER_VARIANT) + """
SELECT c.customer_sk, c.customer_id, c.customer_name, c.segment, c.city, c.state, c.country, c.zipcode,
       c.effective_from,
       CASE WHEN c.is_current AND c.customer_id IN (SELECT customer_id FROM changed)
            THEN CAST((SELECT load_date FROM load) - INTERVAL 1 DAY AS DATE) ELSE c.effective_to END
         AS effective_to,
       CASE WHEN c.is_current AND c.customer_id IN (SELECT customer_id FROM changed)
            THEN false ELSE c.is_current END AS is_current
FROM customer_versions c
UNION ALL
SELECT (SELECT max(customer_sk) FROM customer_versions)
         + row_number() OVER (ORDER BY customer_id) AS customer_sk,
       customer_id, customer_name, segment, city, state, country, zipcode,
       (SELECT load_date FROM load) AS effective_from, CAST(NULL AS DATE) AS effective_to,
       true AS is_current
FROM changed"""

DIM_CUSTOMER_SEED_SQL = _with(STAGED) + """
SELECT row_number() OVER (ORDER BY customer_id) AS customer_sk, customer_id, customer_name, segment,
       city, state, country, zipcode, DATE '2019-01-01' AS effective_from,
       CAST(NULL AS DATE) AS effective_to, true AS is_current
FROM (
  SELECT customer_id, max(customer_name) AS customer_name, max(segment) AS segment, max(city) AS city,
         max(state) AS state, max(country) AS country, max(zipcode) AS zipcode
  FROM (SELECT customer_id, customer_fname || ' ' || customer_lname AS customer_name,
               customer_segment AS segment, customer_city AS city, customer_state AS state,
               customer_country AS country, CAST(CAST(customer_zipcode AS BIGINT) AS VARCHAR) AS zipcode,
               rank() OVER (PARTITION BY customer_id
                 ORDER BY order_date_dateorders IS NULL DESC, order_date_dateorders DESC,
                          order_item_id DESC) AS _r
        FROM staged
        WHERE extracted_at = (SELECT min(extracted_at) FROM order_lines) AND customer_id IS NOT NULL)
  WHERE _r = 1 GROUP BY customer_id)"""

DIM_PRODUCT_SEED_SQL = _with(STAGED) + f"""
SELECT row_number() OVER (ORDER BY product_id) AS product_sk, product_id, product_name,
       category_name, department_name, product_price, DATE '2019-01-01' AS effective_from,
       CAST(NULL AS DATE) AS effective_to, true AS is_current
FROM (
  SELECT product_id, max(product_name) AS product_name, max(category_name) AS category_name,
         max(department_name) AS department_name, max(product_price) AS product_price
  FROM (SELECT product_card_id AS product_id, product_name, category_name, department_name,
               {_dec('product_price', 10, 2)} AS product_price,
               rank() OVER (PARTITION BY product_card_id
                 ORDER BY order_date_dateorders IS NULL DESC, order_date_dateorders DESC,
                          order_item_id DESC) AS _r
        FROM staged
        WHERE extracted_at = (SELECT min(extracted_at) FROM order_lines) AND product_card_id IS NOT NULL)
  WHERE _r = 1 GROUP BY product_id)"""

REVENUE_BY_PRODUCT_VERSION_SQL = _with(STAGED, LINES, GEO, SHIP, FACT) + """
SELECT p.product_sk, p.product_id, p.product_price, p.effective_from, count(*) AS lines,
       CAST(sum(f.quantity) AS BIGINT) AS quantity, CAST(sum(f.sales) AS DECIMAL(18,2)) AS revenue
FROM fact f JOIN product_versions p USING (product_sk)
GROUP BY p.product_sk, p.product_id, p.product_price, p.effective_from"""


_FACT_BASE = _with(STAGED, LINES, GEO, SHIP, DATES, FACT)

_DELIVERY_MART = f"""
delivery_mart AS (
  SELECT market, order_region, shipping_mode, count(*) AS total_orders,
         CAST(sum(late_delivery_risk) AS BIGINT) AS late_orders,
         {_round_div('sum(late_delivery_risk) * 100', 'count(late_delivery_risk)', 1, 10)} AS late_rate_pct,
         {_round_div('sum(delay_days)', 'count(delay_days)', 2, 10)} AS avg_delay_days
  FROM fact f JOIN geo g USING (geography_id) JOIN ship s USING (shipping_id)
  GROUP BY market, order_region, shipping_mode)"""

_PRODUCT_MART = f"""
product_mart AS (
  SELECT p.category_name, p.department_name, count(*) AS total_orders,
         CAST(sum(profit) AS DECIMAL(18,2)) AS total_profit,
         {_round_div('sum(profit) * 100', 'count(profit) * 100', 2, 12)} AS avg_profit_per_order,
         {_round_div('sum(profit_ratio) * 10000', 'count(profit_ratio) * 100', 1, 10)} AS avg_margin_pct
  FROM fact f JOIN product_versions p ON p.product_sk = f.product_sk AND p.is_current
  GROUP BY p.category_name, p.department_name)"""

_MONTHLY_MART = f"""
monthly_mart AS (
  SELECT d.year, d.month, g.market, CAST(sum(sales) AS DECIMAL(18,2)) AS total_revenue,
         CAST(sum(profit) AS DECIMAL(18,2)) AS total_profit,
         {_round_div('sum(profit_ratio) * 10000', 'count(profit_ratio) * 100', 1, 10)} AS avg_margin_pct
  FROM fact f JOIN dates d USING (date_id) JOIN geo g USING (geography_id)
  GROUP BY d.year, d.month, g.market)"""

LATE_DELIVERY_RANKING_SQL = "WITH " + ",".join([STAGED, LINES, GEO, SHIP, FACT, _DELIVERY_MART]) + """
SELECT row_number() OVER (ORDER BY late_rate_pct DESC NULLS FIRST, avg_delay_days DESC NULLS FIRST,
         market NULLS FIRST, shipping_mode NULLS FIRST, order_region NULLS FIRST) AS position,
       market, shipping_mode, late_rate_pct, avg_delay_days
FROM delivery_mart"""

CATEGORY_PROFIT_RANKING_SQL = "WITH " + ",".join([STAGED, LINES, GEO, SHIP, FACT, _PRODUCT_MART]) + """
SELECT row_number() OVER (ORDER BY total_profit DESC NULLS FIRST, category_name NULLS FIRST,
         department_name NULLS FIRST) AS position,
       category_name, total_profit, avg_profit_per_order, avg_margin_pct
FROM product_mart"""

MONTHLY_MARKET_TREND_SQL = "WITH " + ",".join([STAGED, LINES, GEO, SHIP, DATES, FACT, _MONTHLY_MART]) + """
SELECT row_number() OVER (ORDER BY year NULLS FIRST, month NULLS FIRST, total_revenue DESC NULLS FIRST,
         market NULLS FIRST) AS position,
       year, month, market, total_revenue, total_profit, avg_margin_pct
FROM monthly_mart"""

MONTH_OVER_MONTH_SQL = "WITH " + ",".join([STAGED, LINES, GEO, SHIP, DATES, FACT, _MONTHLY_MART]) + """
SELECT m.year, m.month, m.market, m.total_revenue, m.total_profit,
       CAST(m.total_revenue - p.total_revenue AS DECIMAL(19,2)) AS revenue_change,
       CAST(m.total_profit - p.total_profit AS DECIMAL(19,2)) AS profit_change
FROM monthly_mart m LEFT JOIN monthly_mart p
  ON p.market IS NOT DISTINCT FROM m.market
 AND p.year * 12 + p.month = m.year * 12 + m.month - 1"""

DELAY_BY_SHIPPING_MODE_SQL = _with(STAGED, LINES, GEO, SHIP, FACT) + f"""
, per_mode AS (
  SELECT s.shipping_mode, count(*) AS lines, sum(delay_days) AS s, count(delay_days) AS c
  FROM fact f JOIN ship s USING (shipping_id) GROUP BY s.shipping_mode),
overall AS (SELECT sum(s) AS s_all, sum(c) AS c_all FROM per_mode)
SELECT shipping_mode, lines, {_round_div('s', 'c', 2, 10)} AS avg_delay_days,
       {_round_div('s * c_all - s_all * c', 'c * c_all', 2, 10)} AS extra_days_vs_all
FROM per_mode, overall"""

CATEGORY_LEADERS_SQL = _with(STAGED, LINES, GEO, SHIP, FACT) + f"""
, per_cat AS (
  SELECT p.category_name, sum(f.profit) AS total, count(f.profit) AS n
  FROM fact f JOIN product_versions p USING (product_sk) GROUP BY p.category_name)
SELECT * FROM (
  SELECT 'total_profit' AS measure, category_name, CAST(total AS DECIMAL(18,2)) AS value
  FROM per_cat ORDER BY total DESC NULLS LAST, category_name NULLS FIRST LIMIT 1)
UNION ALL
SELECT * FROM (
  SELECT 'avg_profit' AS measure, category_name,
         CAST({_round_div('total * 100', 'n * 100', 2, 18)} AS DECIMAL(18,2)) AS value
  FROM per_cat ORDER BY total / n DESC NULLS LAST, category_name NULLS FIRST LIMIT 1)"""

ATTRIBUTES_AT_ORDER_TIME_SQL = _with(STAGED, LINES, GEO, SHIP, FACT) + """
SELECT f.order_item_id, f.order_id, c.segment AS segment_at_order_time
FROM fact f LEFT JOIN customer_versions c USING (customer_sk)"""

STAR_JOIN_SQL = _FACT_BASE + """
SELECT f.order_item_id, d.full_date, g.market, g.order_region, s.shipping_mode, s.delay_days,
       c.segment, p.category_name, f.sales, f.profit
FROM fact f JOIN dates d USING (date_id) JOIN geo g USING (geography_id) JOIN ship s USING (shipping_id)
JOIN customer_versions c USING (customer_sk) JOIN product_versions p USING (product_sk)"""

LOOKUP_GEOGRAPHY_SQL = _with(STAGED, LINES, GEO) + """
SELECT l.order_item_id, g.geography_id FROM lines l LEFT JOIN geo g
  ON l.order_city = g.order_city AND l.order_country = g.order_country
 AND l.order_region = g.order_region AND l.order_state IS NOT DISTINCT FROM g.order_state
 AND l.market IS NOT DISTINCT FROM g.market AND l.latitude IS NOT DISTINCT FROM g.latitude
 AND l.longitude IS NOT DISTINCT FROM g.longitude"""

LOOKUP_SHIPPING_SQL = _with(STAGED, LINES, SHIP) + """
SELECT l.order_item_id, s.shipping_id FROM lines l LEFT JOIN ship s
  ON l.shipping_mode = s.shipping_mode AND l.delivery_status = s.delivery_status
 AND l.days_for_shipment_scheduled = s.days_for_shipment_scheduled
 AND l.days_for_shipping_real = s.days_for_shipping_real"""

CONFORM_SQL = _with(STAGED, LINES) + f"""
SELECT order_item_id, order_id, CAST(strftime(order_date_dateorders, '%Y%m%d') AS INTEGER) AS date_id,
       CAST(order_item_quantity AS INTEGER) AS quantity,
       {_dec('order_item_product_price', 10, 2)} AS unit_price,
       {_dec('order_item_discount', 10, 2)} AS discount_amount,
       {_dec('order_item_discount_rate', 6, 4)} AS discount_rate,
       {_dec('order_item_total', 12, 2)} AS line_total, {_dec('sales', 12, 2)} AS sales,
       {_dec('benefit_per_order', 12, 2)} AS benefit, {_dec('order_profit_per_order', 12, 2)} AS profit,
       {_dec('order_item_profit_ratio', 6, 4)} AS profit_ratio,
       CAST(late_delivery_risk AS INTEGER) AS late_delivery_risk, order_status, type AS payment_type
FROM lines"""

ROW_COUNTS_SQL = _FACT_BASE + """
SELECT * FROM (
  SELECT 'stg_orders' AS table_name, count(*) AS rows FROM order_lines
  UNION ALL SELECT 'dim_date', count(*) FROM dates
  UNION ALL SELECT 'dim_geography', count(*) FROM geo
  UNION ALL SELECT 'dim_shipping', count(*) FROM ship
  UNION ALL SELECT 'dim_customer', count(*) FROM customer_versions
  UNION ALL SELECT 'dim_product', count(*) FROM product_versions
  UNION ALL SELECT 'fact_orders', count(*) FROM fact)"""

CHECK_FOREIGN_KEY_SQL = _FACT_BASE + """
SELECT 'date' AS reference, CAST(date_id AS BIGINT) AS key_value, count(*) AS fact_rows FROM fact
WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dates) GROUP BY date_id
UNION ALL
SELECT 'geography', geography_id, count(*) FROM fact
WHERE geography_id IS NOT NULL AND geography_id NOT IN (SELECT geography_id FROM geo) GROUP BY geography_id
UNION ALL
SELECT 'shipping', shipping_id, count(*) FROM fact
WHERE shipping_id IS NOT NULL AND shipping_id NOT IN (SELECT shipping_id FROM ship) GROUP BY shipping_id
UNION ALL
SELECT 'customer', customer_sk, count(*) FROM fact
WHERE customer_sk IS NOT NULL AND customer_sk NOT IN (SELECT customer_sk FROM customer_versions)
GROUP BY customer_sk
UNION ALL
SELECT 'product', product_sk, count(*) FROM fact
WHERE product_sk IS NOT NULL AND product_sk NOT IN (SELECT product_sk FROM product_versions)
GROUP BY product_sk"""

CHECK_NOT_NULL_SQL = """
SELECT 'customer_versions' AS table_name, customer_sk AS sk, 'customer_id' AS column_name
FROM customer_versions WHERE customer_id IS NULL
UNION ALL SELECT 'customer_versions', customer_sk, 'effective_from' FROM customer_versions WHERE effective_from IS NULL
UNION ALL SELECT 'customer_versions', customer_sk, 'is_current' FROM customer_versions WHERE is_current IS NULL
UNION ALL SELECT 'product_versions', product_sk, 'product_id' FROM product_versions WHERE product_id IS NULL
UNION ALL SELECT 'product_versions', product_sk, 'effective_from' FROM product_versions WHERE effective_from IS NULL
UNION ALL SELECT 'product_versions', product_sk, 'is_current' FROM product_versions WHERE is_current IS NULL"""


def _check_history_sql(table: str, key: str, sk: str) -> str:
    return f"""
WITH v AS (SELECT {key}, {sk}, effective_from, coalesce(effective_to, DATE '9999-12-31') AS e, is_current,
                  effective_to FROM {table}),
ne AS (SELECT * FROM v WHERE effective_to IS NULL OR effective_to >= effective_from),
ov AS (SELECT a.{key}, count(DISTINCT a.{sk}) AS rows FROM ne a JOIN ne b
         ON a.{key} = b.{key} AND a.{sk} <> b.{sk} AND a.effective_from <= b.e AND b.effective_from <= a.e
       GROUP BY a.{key})
SELECT {key}, 'several_current' AS problem, count(*) AS rows FROM v WHERE is_current GROUP BY {key}
  HAVING count(*) > 1
UNION ALL SELECT {key}, 'open_not_current', count(*) FROM v WHERE effective_to IS NULL AND NOT is_current
  GROUP BY {key}
UNION ALL SELECT {key}, 'closed_but_current', count(*) FROM v WHERE effective_to IS NOT NULL AND is_current
  GROUP BY {key}
UNION ALL SELECT {key}, 'overlap', rows FROM ov"""


CHECK_HISTORY_SQL = _check_history_sql("customer_versions", "customer_id", "customer_sk")
CHECK_HISTORY_PRODUCT_SQL = _check_history_sql("product_versions", "product_id", "product_sk")

RECONCILE_FACT_SQL = _FACT_BASE + """
, counts AS (SELECT order_item_id, count(*) AS n FROM fact GROUP BY order_item_id)
SELECT l.order_item_id, CAST(coalesce(c.n, 0) AS BIGINT) AS fact_rows,
       CASE WHEN l.customer_id IS NULL THEN 'no_customer' WHEN l.product_card_id IS NULL THEN 'no_product'
            WHEN l.order_date_dateorders IS NULL THEN 'no_date' WHEN coalesce(c.n, 0) = 0 THEN 'no_version'
            ELSE 'duplicated' END AS reason
FROM lines l LEFT JOIN counts c USING (order_item_id)
WHERE coalesce(c.n, 0) <> 1"""

_BATCH_TUPLES = """
batch_tuples AS (
  SELECT DISTINCT customer_id, customer_segment AS segment, customer_city AS city, customer_state AS state,
         customer_country AS country, CAST(CAST(customer_zipcode AS BIGINT) AS VARCHAR) AS zipcode
  FROM order_lines WHERE extracted_at = (SELECT max(extracted_at) FROM order_lines) AND customer_id IS NOT NULL)"""

CHANGED_KEYS_SQL = "WITH " + _BATCH_TUPLES + """
SELECT c.customer_sk, c.customer_id FROM customer_versions c
WHERE c.is_current AND EXISTS (
  SELECT 1 FROM batch_tuples b WHERE b.customer_id = c.customer_id AND (
    b.segment IS DISTINCT FROM c.segment OR b.city IS DISTINCT FROM c.city OR b.state IS DISTINCT FROM c.state
    OR b.country IS DISTINCT FROM c.country OR b.zipcode IS DISTINCT FROM c.zipcode))"""

UNMATCHED_ROWS_SQL = "WITH " + _BATCH_TUPLES + """
SELECT * FROM batch_tuples b WHERE NOT EXISTS (
  SELECT 1 FROM customer_versions c WHERE c.is_current AND c.customer_id = b.customer_id
    AND c.segment IS NOT DISTINCT FROM b.segment AND c.city IS NOT DISTINCT FROM b.city
    AND c.state IS NOT DISTINCT FROM b.state AND c.country IS NOT DISTINCT FROM b.country
    AND c.zipcode IS NOT DISTINCT FROM b.zipcode)"""

UPSERT_DIM_PRODUCT_SQL = _with(STAGED) + f"""
, variant AS (
  SELECT product_id, max(product_name) AS product_name, max(category_name) AS category_name,
         max(department_name) AS department_name, max(product_price) AS product_price
  FROM (SELECT product_card_id AS product_id, product_name, category_name, department_name,
               {_dec('product_price', 10, 2)} AS product_price,
               rank() OVER (PARTITION BY product_card_id
                 ORDER BY order_date_dateorders IS NULL DESC, order_date_dateorders DESC,
                          order_item_id DESC) AS _r
        FROM staged WHERE extracted_at = (SELECT max(extracted_at) FROM order_lines)
          AND product_card_id IS NOT NULL)
  WHERE _r = 1 GROUP BY product_id),
load AS (SELECT CAST(max(extracted_at) AS DATE) AS load_date FROM order_lines),
changed AS (
  SELECT * FROM variant v WHERE NOT EXISTS (
    SELECT 1 FROM product_versions p WHERE p.is_current AND p.product_id = v.product_id
      AND p.product_name IS NOT DISTINCT FROM v.product_name
      AND p.category_name IS NOT DISTINCT FROM v.category_name
      AND p.department_name IS NOT DISTINCT FROM v.department_name
      AND p.product_price IS NOT DISTINCT FROM v.product_price))
SELECT p.product_sk, p.product_id, p.product_name, p.category_name, p.department_name, p.product_price,
       p.effective_from,
       CASE WHEN p.is_current AND p.product_id IN (SELECT product_id FROM changed)
            THEN CAST((SELECT load_date FROM load) - INTERVAL 1 DAY AS DATE) ELSE p.effective_to END
         AS effective_to,
       CASE WHEN p.is_current AND p.product_id IN (SELECT product_id FROM changed) THEN false
            ELSE p.is_current END AS is_current
FROM product_versions p
UNION ALL
SELECT (SELECT max(product_sk) FROM product_versions) + row_number() OVER (ORDER BY product_id),
       product_id, product_name, category_name, department_name, product_price,
       (SELECT load_date FROM load), CAST(NULL AS DATE), true
FROM changed"""

DIM_PRODUCT_SEED_LITERAL_SQL = _with(STAGED) + f"""
SELECT row_number() OVER (ORDER BY product_id NULLS FIRST, product_name NULLS FIRST,
         category_name NULLS FIRST, department_name NULLS FIRST, product_price NULLS FIRST) AS product_sk,
       product_id, product_name, category_name, department_name, product_price,
       DATE '2019-01-01' AS effective_from, CAST(NULL AS DATE) AS effective_to, true AS is_current
FROM (SELECT DISTINCT product_card_id AS product_id, product_name, category_name, department_name,
             {_dec('product_price', 10, 2)} AS product_price
      FROM staged WHERE extracted_at = (SELECT min(extracted_at) FROM order_lines)
        AND product_card_id IS NOT NULL)"""

MART_PRODUCT_PROFITABILITY_ALL_VERSIONS_SQL = MART_PRODUCT_PROFITABILITY_SQL.replace(
    "ON p.product_sk = f.product_sk AND p.is_current", "ON p.product_sk = f.product_sk")

REVENUE_BY_SEGMENT_THEN_AND_NOW_SQL = _FACT_BASE + """
, now AS (SELECT customer_id, arg_max(segment, customer_sk) AS seg_now FROM customer_versions
          WHERE is_current GROUP BY customer_id),
bound AS (SELECT f.sales, c.segment AS seg_then, n.seg_now FROM fact f JOIN customer_versions c USING (customer_sk)
          LEFT JOIN now n ON n.customer_id = c.customer_id),
segs AS (SELECT seg_then AS segment FROM bound UNION SELECT seg_now FROM bound)
SELECT s.segment,
       CAST(coalesce((SELECT sum(sales) FROM bound b WHERE b.seg_then IS NOT DISTINCT FROM s.segment), 0)
            AS DECIMAL(18,2)) AS revenue_at_order_time,
       CAST(coalesce((SELECT sum(sales) FROM bound b WHERE b.seg_now IS NOT DISTINCT FROM s.segment), 0)
            AS DECIMAL(18,2)) AS revenue_current
FROM segs s"""

DROP_COLUMNS_SQL = "SELECT * EXCLUDE (product_description, product_image) FROM order_lines"

QUARANTINE_BAD_LINES_SQL = _with(STAGED) + """
SELECT order_item_id, extracted_at, 'null_customer' AS reason FROM staged WHERE customer_id IS NULL
UNION ALL SELECT order_item_id, extracted_at, 'null_product' FROM staged WHERE product_card_id IS NULL
UNION ALL SELECT order_item_id, extracted_at, 'bad_order_date' FROM staged WHERE order_date_dateorders IS NULL
UNION ALL SELECT order_item_id, extracted_at, 'bad_quantity' FROM staged
  WHERE order_item_quantity IS NULL OR order_item_quantity < 1
UNION ALL SELECT order_item_id, extracted_at, 'ship_before_order' FROM staged
  WHERE shipping_date_dateorders < order_date_dateorders"""

SCD1_UPSERT_GEOGRAPHY_SQL = """
WITH early AS (
  SELECT order_city, order_state, order_country, order_region, market, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY market, order_region, order_country, order_state, order_city
                                 ORDER BY order_item_id, latitude NULLS FIRST, longitude NULLS FIRST) AS rn
    FROM order_lines WHERE extracted_at < TIMESTAMP '2023-07-01 00:00:00') WHERE rn = 1),
late AS (
  SELECT order_city, order_state, order_country, order_region, market, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY market, order_region, order_country, order_state, order_city
                                 ORDER BY order_item_id DESC, latitude DESC NULLS LAST,
                                          longitude DESC NULLS LAST) AS rn
    FROM order_lines WHERE extracted_at >= TIMESTAMP '2023-07-01 00:00:00') WHERE rn = 1),
base AS (
  SELECT row_number() OVER (ORDER BY market NULLS FIRST, order_region NULLS FIRST, order_country NULLS FIRST,
                                     order_state NULLS FIRST, order_city NULLS FIRST) AS geography_id, *
  FROM early),
fresh AS (
  SELECT * FROM late l WHERE NOT EXISTS (
    SELECT 1 FROM base b WHERE b.market IS NOT DISTINCT FROM l.market
      AND b.order_region IS NOT DISTINCT FROM l.order_region
      AND b.order_country IS NOT DISTINCT FROM l.order_country
      AND b.order_state IS NOT DISTINCT FROM l.order_state AND b.order_city IS NOT DISTINCT FROM l.order_city))
SELECT b.geography_id, b.order_city, b.order_state, b.order_country, b.order_region, b.market,
       CASE WHEN l.matched THEN l.latitude ELSE b.latitude END AS latitude,
       CASE WHEN l.matched THEN l.longitude ELSE b.longitude END AS longitude
FROM base b LEFT JOIN (SELECT *, true AS matched FROM late) l
  ON b.market IS NOT DISTINCT FROM l.market AND b.order_region IS NOT DISTINCT FROM l.order_region
 AND b.order_country IS NOT DISTINCT FROM l.order_country AND b.order_state IS NOT DISTINCT FROM l.order_state
 AND b.order_city IS NOT DISTINCT FROM l.order_city
UNION ALL
SELECT (SELECT max(geography_id) FROM base) + row_number() OVER (ORDER BY market NULLS FIRST,
         order_region NULLS FIRST, order_country NULLS FIRST, order_state NULLS FIRST, order_city NULLS FIRST),
       order_city, order_state, order_country, order_region, market, latitude, longitude
FROM fresh"""

LOAD_HISTORY_STAGING_SQL = _with(STAGED) + "SELECT * FROM staged"

_LITERAL_GEO_JOIN = """LEFT JOIN geo g ON b.order_city = g.order_city AND b.order_country = g.order_country
       AND b.order_region = g.order_region"""
_FULL_GEO_JOIN = FACT[FACT.index("LEFT JOIN geo g"):FACT.index("LEFT JOIN ship s")].rstrip()

MART_DELIVERY_PERFORMANCE_LITERAL_SQL = MART_DELIVERY_PERFORMANCE_SQL.replace(_FULL_GEO_JOIN, _LITERAL_GEO_JOIN)

REPLAY_CUSTOMER_HISTORY_SQL = _with(STAGED) + """
, variants AS (
  SELECT customer_id, extracted_at, max(customer_name) AS customer_name, max(segment) AS segment,
         max(city) AS city, max(state) AS state, max(country) AS country, max(zipcode) AS zipcode
  FROM (SELECT customer_id, extracted_at, customer_fname || ' ' || customer_lname AS customer_name,
               customer_segment AS segment, customer_city AS city, customer_state AS state,
               customer_country AS country, CAST(CAST(customer_zipcode AS BIGINT) AS VARCHAR) AS zipcode,
               rank() OVER (PARTITION BY customer_id, extracted_at
                 ORDER BY order_date_dateorders IS NULL DESC, order_date_dateorders DESC,
                          order_item_id DESC) AS _r
        FROM staged WHERE customer_id IS NOT NULL)
  WHERE _r = 1 GROUP BY customer_id, extracted_at),
first AS (SELECT min(extracted_at) AS b FROM order_lines),
seq AS (
  SELECT v.*, v.extracted_at = (SELECT b FROM first) AS is_seed,
         lag(segment) OVER w AS p_segment, lag(city) OVER w AS p_city, lag(state) OVER w AS p_state,
         lag(country) OVER w AS p_country, lag(zipcode) OVER w AS p_zipcode,
         lag(extracted_at) OVER w AS p_at
  FROM variants v
  WHERE v.customer_id IN (SELECT customer_id FROM variants WHERE extracted_at = (SELECT b FROM first))
     OR v.extracted_at > (SELECT b FROM first)
  WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_at)),
starts AS (
  SELECT * FROM seq
  WHERE p_at IS NULL OR segment IS DISTINCT FROM p_segment OR city IS DISTINCT FROM p_city
     OR state IS DISTINCT FROM p_state OR country IS DISTINCT FROM p_country
     OR zipcode IS DISTINCT FROM p_zipcode),
numbered AS (
  SELECT *, CASE WHEN is_seed THEN DATE '2019-01-01' ELSE CAST(extracted_at AS DATE) END AS effective_from,
         CASE WHEN is_seed THEN row_number() OVER (PARTITION BY is_seed ORDER BY customer_id)
              ELSE (SELECT count(*) FROM variants WHERE extracted_at = (SELECT b FROM first))
                   + row_number() OVER (PARTITION BY is_seed ORDER BY extracted_at, customer_id) END
           AS customer_sk
  FROM starts)
SELECT customer_sk, customer_id, customer_name, segment, city, state, country, zipcode, effective_from,
       CAST(lead(effective_from) OVER (PARTITION BY customer_id ORDER BY extracted_at) - INTERVAL 1 DAY AS DATE)
         AS effective_to,
       lead(effective_from) OVER (PARTITION BY customer_id ORDER BY extracted_at) IS NULL AS is_current
FROM numbered"""

# Query name -> reference SQL, for the queries stated here.
ORDER_TIME_MISMATCHES_SQL = _with(STAGED, LINES, GEO, SHIP, FACT) + f"""
, pairs AS (
  SELECT f.order_item_id, f.customer_sk, f.product_sk, l, c, p FROM fact f JOIN lines l ON l.order_item_id = f.order_item_id
  JOIN customer_versions c ON c.customer_sk = f.customer_sk JOIN product_versions p ON p.product_sk = f.product_sk),
compared AS (
  SELECT order_item_id, 'segment' AS attribute, customer_sk AS version_sk, l.customer_segment AS order_value, c.segment AS version_value FROM pairs
  UNION ALL SELECT order_item_id, 'city', customer_sk, l.customer_city, c.city FROM pairs
  UNION ALL SELECT order_item_id, 'state', customer_sk, l.customer_state, c.state FROM pairs
  UNION ALL SELECT order_item_id, 'country', customer_sk, l.customer_country, c.country FROM pairs
  UNION ALL SELECT order_item_id, 'zipcode', customer_sk, CAST(CAST(l.customer_zipcode AS BIGINT) AS VARCHAR), c.zipcode FROM pairs
  UNION ALL SELECT order_item_id, 'product_name', product_sk, l.product_name, p.product_name FROM pairs
  UNION ALL SELECT order_item_id, 'category_name', product_sk, l.category_name, p.category_name FROM pairs
  UNION ALL SELECT order_item_id, 'department_name', product_sk, l.department_name, p.department_name FROM pairs
  UNION ALL SELECT order_item_id, 'product_price', product_sk, CAST({_dec('l.product_price', 10, 2)} AS VARCHAR),
                   CAST({_dec('p.product_price', 10, 2)} AS VARCHAR) FROM pairs)
SELECT * FROM compared WHERE order_value IS DISTINCT FROM version_value"""

_DRIVERS = ("shipping_mode", "order_region", "category_name", "customer_segment", "type")


def _driver_set(chosen: tuple[str, ...]) -> str:
    values = ", ".join(c if c in chosen else f"CAST(NULL AS VARCHAR) AS {c}" for c in _DRIVERS)
    return (f"SELECT '{'+'.join(chosen)}' AS attributes, {values}, count(*) AS lines, count(*) FILTER (WHERE late_delivery_risk = 1) AS late_lines "
            f"FROM labelled GROUP BY {', '.join(chosen)}")


LATE_DELIVERY_DRIVERS_SQL = _with(STAGED, LINES) + f"""
, labelled AS (SELECT * FROM lines WHERE late_delivery_risk IS NOT NULL),
total AS (SELECT count(*) AS n, count(*) FILTER (WHERE late_delivery_risk = 1) AS late FROM labelled),
summed AS ({" UNION ALL ".join(_driver_set(c) for size in (1, 2, 3) for c in combinations(_DRIVERS, size))})
SELECT attributes, {", ".join(_DRIVERS)}, lines, late_lines, {_round_div('late_lines * 100', 'lines', 1, 10)} AS late_rate_pct,
       {_round_div('(late_lines * total.n - lines * total.late)', 'total.n', 1, 18)} AS excess_late_lines
FROM summed, total"""

CUSTOMER_VALUE_SCORES_SQL = _with(STAGED, LINES, GEO, SHIP, FACT) + """
, totals AS (
  SELECT c.customer_id, CAST(strptime(CAST(max(f.date_id) AS VARCHAR), '%Y%m%d') AS DATE) AS last_order_date,
         count(DISTINCT f.order_id) AS orders, CAST(coalesce(sum(f.sales), 0) AS DECIMAL(18,2)) AS revenue
  FROM fact f JOIN customer_versions c ON c.customer_sk = f.customer_sk GROUP BY c.customer_id)
SELECT t.customer_id, (SELECT v.segment FROM customer_versions v WHERE v.customer_id = t.customer_id AND v.is_current
                       ORDER BY v.customer_sk DESC LIMIT 1) AS segment, last_order_date, orders, revenue,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS revenue_score
FROM totals t"""

LATE_RISK_FEATURES_SQL = _with(STAGED, LINES) + f"""
, asked AS (SELECT order_item_id, order_id, customer_id, order_region, shipping_mode, order_date_dateorders AS t FROM lines
            WHERE customer_id IS NOT NULL AND order_date_dateorders IS NOT NULL),
buyer AS (
  SELECT a.order_item_id,
         count(DISTINCT l.order_id) FILTER (WHERE l.order_date_dateorders < a.t) AS prior_orders,
         sum({_dec('l.sales', 18, 2)}) FILTER (WHERE l.order_date_dateorders < a.t) AS prior_sales,
         max(l.order_date_dateorders) FILTER (WHERE l.order_date_dateorders < a.t) AS last_t,
         avg(l.late_delivery_risk) FILTER (WHERE l.shipping_date_dateorders < a.t) AS customer_late_share
  FROM asked a JOIN lines l ON l.customer_id = a.customer_id AND l.order_id IS DISTINCT FROM a.order_id GROUP BY a.order_item_id),
route AS (
  SELECT a.order_item_id, avg(l.late_delivery_risk) AS route_late_share
  FROM asked a JOIN lines l ON l.order_region = a.order_region AND l.shipping_mode = a.shipping_mode AND l.order_id IS DISTINCT FROM a.order_id
   AND l.shipping_date_dateorders < a.t AND l.shipping_date_dateorders >= a.t - INTERVAL 28 DAY GROUP BY a.order_item_id)
SELECT a.order_item_id, coalesce(prior_orders, 0) AS prior_orders, CAST(coalesce(prior_sales, 0) AS DECIMAL(18,2)) AS prior_sales,
       CAST(date_diff('day', CAST(last_t AS DATE), CAST(t AS DATE)) AS INTEGER) AS days_since_last, customer_late_share, route_late_share
FROM asked a LEFT JOIN buyer USING (order_item_id) LEFT JOIN route USING (order_item_id)"""

MERGE_DESTINATIONS_SQL = _with(STAGED, LINES, GEO, SHIP, FACT) + """
, places AS (SELECT geography_id AS old_id, trim(order_city, ' ') AS order_city, trim(order_state, ' ') AS order_state,
                    trim(order_country, ' ') AS order_country, trim(order_region, ' ') AS order_region, trim(market, ' ') AS market FROM geo),
kept AS (SELECT min(old_id) AS geography_id, order_city, order_state, order_country, order_region, market, count(*) AS merged_rows
         FROM places GROUP BY ALL),
located AS (
  SELECT trim(order_city, ' ') AS c, trim(order_state, ' ') AS s, trim(order_country, ' ') AS o, trim(order_region, ' ') AS r, trim(market, ' ') AS m,
         latitude, longitude
  FROM order_lines WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c, s, o, r, m ORDER BY extracted_at DESC, order_item_id DESC, latitude DESC, longitude DESC) = 1),
used AS (
  SELECT k.geography_id, count(*) AS fact_rows FROM fact f JOIN places p ON f.geography_id = p.old_id
  JOIN kept k ON k.order_city IS NOT DISTINCT FROM p.order_city AND k.order_state IS NOT DISTINCT FROM p.order_state
   AND k.order_country IS NOT DISTINCT FROM p.order_country AND k.order_region IS NOT DISTINCT FROM p.order_region
   AND k.market IS NOT DISTINCT FROM p.market GROUP BY k.geography_id)
SELECT k.geography_id, order_city, order_state, order_country, order_region, market, latitude, longitude, merged_rows,
       coalesce(fact_rows, 0) AS fact_rows
FROM kept k LEFT JOIN located ON c IS NOT DISTINCT FROM order_city AND s IS NOT DISTINCT FROM order_state
  AND o IS NOT DISTINCT FROM order_country AND r IS NOT DISTINCT FROM order_region AND m IS NOT DISTINCT FROM market
LEFT JOIN used u ON u.geography_id = k.geography_id"""

ANONYMIZE_INACTIVE_CUSTOMERS_SQL = _with(STAGED) + """
, active AS (SELECT DISTINCT coalesce(customer_id, order_customer_id) AS id FROM staged
             WHERE coalesce(order_date_dateorders, extracted_at) >= DATE '2021-01-01')
SELECT customer_sk, customer_id, CASE WHEN id IS NOT NULL THEN customer_name END AS customer_name, segment,
       CASE WHEN id IS NOT NULL THEN city END AS city, state, country, CASE WHEN id IS NOT NULL THEN zipcode END AS zipcode,
       effective_from, effective_to, is_current
FROM customer_versions LEFT JOIN active ON id = customer_id"""


REFERENCE_SQL = {
    "parse_timestamps": PARSE_TIMESTAMPS_SQL,
    "dedupe_deliveries": DEDUPE_DELIVERIES_SQL,
    "check_primary_key": CHECK_PRIMARY_KEY_SQL,
    "dim_date": DIM_DATE_SQL,
    "dim_geography": DIM_GEOGRAPHY_SQL,
    "dim_shipping": DIM_SHIPPING_SQL,
    "dim_customer_seed": DIM_CUSTOMER_SEED_SQL,
    "dim_product_seed": DIM_PRODUCT_SEED_SQL,
    "assign_keys": ASSIGN_KEYS_SQL,
    "current_rows": CURRENT_ROWS_SQL,
    "fact_orders": FACT_ORDERS_SQL,
    "lookup_geography_literal": LOOKUP_GEOGRAPHY_LITERAL_SQL,
    "point_in_time_join": POINT_IN_TIME_JOIN_SQL,
    "mart_delivery_performance": MART_DELIVERY_PERFORMANCE_SQL,
    "mart_product_profitability": MART_PRODUCT_PROFITABILITY_SQL,
    "mart_monthly_revenue": MART_MONTHLY_REVENUE_SQL,
    "late_risk_share": LATE_RISK_SHARE_SQL,
    "fraud_summary": FRAUD_SUMMARY_SQL,
    "top_markets": TOP_MARKETS_SQL,
    "orphan_count": ORPHAN_COUNT_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "segment_migration": SEGMENT_MIGRATION_SQL,
    "scd2_expire": SCD2_EXPIRE_SQL,
    "scd2_new_versions": SCD2_NEW_VERSIONS_SQL,
    "upsert_dim_customer": UPSERT_DIM_CUSTOMER_SQL,
    "revenue_by_product_version": REVENUE_BY_PRODUCT_VERSION_SQL,
    "late_delivery_ranking": LATE_DELIVERY_RANKING_SQL,
    "category_profit_ranking": CATEGORY_PROFIT_RANKING_SQL,
    "monthly_market_trend": MONTHLY_MARKET_TREND_SQL,
    "month_over_month": MONTH_OVER_MONTH_SQL,
    "delay_by_shipping_mode": DELAY_BY_SHIPPING_MODE_SQL,
    "category_leaders": CATEGORY_LEADERS_SQL,
    "attributes_at_order_time": ATTRIBUTES_AT_ORDER_TIME_SQL,
    "star_join": STAR_JOIN_SQL,
    "lookup_geography": LOOKUP_GEOGRAPHY_SQL,
    "lookup_shipping": LOOKUP_SHIPPING_SQL,
    "conform": CONFORM_SQL,
    "row_counts": ROW_COUNTS_SQL,
    "check_foreign_key": CHECK_FOREIGN_KEY_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_history": CHECK_HISTORY_SQL,
    "check_history_product": CHECK_HISTORY_PRODUCT_SQL,
    "reconcile_fact": RECONCILE_FACT_SQL,
    "changed_keys": CHANGED_KEYS_SQL,
    "unmatched_rows": UNMATCHED_ROWS_SQL,
    "upsert_dim_product": UPSERT_DIM_PRODUCT_SQL,
    "dim_product_seed_literal": DIM_PRODUCT_SEED_LITERAL_SQL,
    "mart_product_profitability_all_versions": MART_PRODUCT_PROFITABILITY_ALL_VERSIONS_SQL,
    "revenue_by_segment_then_and_now": REVENUE_BY_SEGMENT_THEN_AND_NOW_SQL,
    "drop_columns": DROP_COLUMNS_SQL,
    "quarantine_bad_lines": QUARANTINE_BAD_LINES_SQL,
    "scd1_upsert_geography": SCD1_UPSERT_GEOGRAPHY_SQL,
    "load_history_staging": LOAD_HISTORY_STAGING_SQL,
    "write_table": LOAD_HISTORY_STAGING_SQL,
    "mart_delivery_performance_literal": MART_DELIVERY_PERFORMANCE_LITERAL_SQL,
    "replay_customer_history": REPLAY_CUSTOMER_HISTORY_SQL,
    "order_time_mismatches": ORDER_TIME_MISMATCHES_SQL,
    "late_delivery_drivers": LATE_DELIVERY_DRIVERS_SQL,
    "customer_value_scores": CUSTOMER_VALUE_SCORES_SQL,
    "late_risk_features": LATE_RISK_FEATURES_SQL,
}
