"""Reference SQL (DuckDB dialect) stating what the sales, report and quality
jobs return, over the raw tables registered as views under their own names.
The tests run each statement and compare it with the Spark job."""

# Month/day/year text to a date; other shapes and impossible dates give NULL.
_MDY = "CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({c}, '%m/%d/%Y')::DATE END"

STAGED_SALES = f"""
SELECT customerid AS customer_id, transaction_id, {_MDY.format(c='transaction_date')} AS transaction_date,
       product_sku, product_description, product_category, quantity, avg_price, delivery_charges,
       coupon_status, ingested_at
FROM order_lines
"""

PRICED_SALES = f"""
WITH s AS ({STAGED_SALES}),
disc AS (SELECT product_category, avg(discount_pct::DOUBLE) AS d FROM coupon_offers GROUP BY 1),
p AS (
  SELECT s.*, s.quantity * s.avg_price AS gross,
         CASE WHEN s.coupon_status = 'Used' THEN disc.d END AS dd,
         coalesce(g.gst, 0.0) AS gg
  FROM s LEFT JOIN disc ON s.product_category = disc.product_category
         LEFT JOIN gst_rates g ON s.product_category = g.product_category
),
n AS (
  SELECT p.*, CASE WHEN dd IS NOT NULL THEN gross * (1.0 - dd / 100.0) ELSE gross END AS net FROM p
)
SELECT transaction_id, customer_id, transaction_date, product_sku, product_description, product_category,
       quantity, avg_price, delivery_charges, coupon_status, ingested_at,
       gross AS gross_sales_amount, net AS net_sales_amount,
       net * (gg / 100.0) AS gst_amount,
       net * (1.0 + gg / 100.0) + delivery_charges AS total_amount,
       coalesce(dd, 0.0) AS discount_percentage,
       CASE WHEN dd IS NOT NULL THEN gross * (dd / 100.0) ELSE 0.0 END AS discount_amount,
       CASE WHEN gross < 50 THEN 'Small' WHEN gross BETWEEN 50 AND 200 THEN 'Medium'
            WHEN gross BETWEEN 201 AND 500 THEN 'Large' ELSE 'Extra Large' END AS sale_size_category
FROM n
"""

CUSTOMER_METRICS = f"""
WITH f AS ({PRICED_SALES})
SELECT customer_id, count(DISTINCT transaction_id) AS total_orders, sum(quantity) AS total_quantity,
       sum(total_amount) AS total_revenue, avg(total_amount) AS avg_order_value,
       min(transaction_date) AS first_purchase_date, max(transaction_date) AS last_purchase_date,
       (DATE '2021-01-01' - max(transaction_date))::INTEGER AS days_since_last_purchase,
       (max(transaction_date) - min(transaction_date))::INTEGER AS customer_lifetime_days
FROM f WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_SEGMENTS = f"""
WITH m AS ({CUSTOMER_METRICS})
SELECT s.customer_id, c.location, c.gender, c.tenure_months AS customer_tenure_months, s.segment_id, s.segment_name,
       m.total_orders, m.total_quantity, m.total_revenue, m.first_purchase_date, m.last_purchase_date,
       m.days_since_last_purchase, m.customer_lifetime_days, m.avg_order_value,
       CASE WHEN m.customer_lifetime_days > 0 THEN m.total_revenue / m.customer_lifetime_days ELSE m.total_revenue END
         AS daily_revenue_rate,
       CASE WHEN m.days_since_last_purchase <= 30 THEN 'Active' WHEN m.days_since_last_purchase <= 90 THEN 'Recent'
            WHEN m.days_since_last_purchase <= 180 THEN 'Dormant' ELSE 'Inactive' END AS activity_status
FROM segment_assignments s LEFT JOIN shoppers c ON s.customer_id = c.customerid
LEFT JOIN m ON s.customer_id = m.customer_id
"""

NET_SALES_BY_MONTH = f"""
WITH f AS ({PRICED_SALES})
SELECT strftime(transaction_date, '%Y-%m') AS month, sum(net_sales_amount) AS total_net_sales
FROM f GROUP BY 1 ORDER BY 1
"""

SALES_METRICS_BY_SALE_SIZE = f"""
WITH f AS ({PRICED_SALES})
SELECT sale_size_category, sum(net_sales_amount) AS total_net_sales, sum(gross_sales_amount) AS total_gross_sales,
       sum(quantity) AS total_quantity, sum(gst_amount) AS total_gst, sum(delivery_charges) AS total_delivery_charges,
       sum(discount_amount) AS total_discount_amount, sum(total_amount) AS total_revenue,
       avg(discount_percentage) AS average_discount, avg(total_amount) AS average_order_value,
       count(DISTINCT transaction_id) AS transaction_count
FROM f GROUP BY 1 ORDER BY 1
"""

FILTERED_SALES_METRIC = f"""
WITH f AS ({PRICED_SALES})
SELECT product_sku, sum(total_amount) AS total_revenue FROM f
WHERE coupon_status IN ('Used', 'Clicked') AND transaction_date BETWEEN DATE '2019-03-01' AND DATE '2019-06-30'
GROUP BY 1 ORDER BY 1
"""

SALES_METRIC_FOR_MONTH = f"""
WITH f AS ({PRICED_SALES})
SELECT coupon_status, sum(quantity) AS total_quantity FROM f
WHERE transaction_date >= DATE '2019-11-01' AND transaction_date < DATE '2019-12-01'
GROUP BY 1 ORDER BY 1
"""

TOP_CUSTOMERS_BY_REVENUE = f"""
WITH f AS ({PRICED_SALES})
SELECT customer_id, sum(total_amount) AS total_revenue FROM f GROUP BY 1
ORDER BY total_revenue DESC NULLS LAST, customer_id NULLS FIRST LIMIT 10
"""

CUSTOMER_METRICS_BY_SEGMENT = f"""
WITH c AS ({CUSTOMER_SEGMENTS})
SELECT segment_name, count(DISTINCT customer_id) AS total_customers, avg(total_revenue) AS avg_revenue_per_customer,
       avg(total_revenue) AS customer_profitability, avg(total_orders) AS avg_order_count,
       avg(days_since_last_purchase) AS avg_days_since_purchase, sum(total_revenue) AS total_customer_revenue
FROM c GROUP BY 1 ORDER BY 1
"""

DIM_PRODUCTS = f"""
WITH s AS ({STAGED_SALES}), d AS (SELECT DISTINCT product_sku, product_description, product_category FROM s)
SELECT d.product_sku, d.product_description, d.product_category, coalesce(g.gst, 0.0) AS gst_rate,
  CASE WHEN d.product_category IN ('Nest-USA', 'Nest-Canada', 'Nest', 'Google', 'Android', 'Waze') THEN 'Technology'
       WHEN d.product_category IN ('Apparel', 'Accessories', 'Headgear') THEN 'Fashion & Apparel'
       WHEN d.product_category IN ('Bags', 'Backpacks', 'More Bags') THEN 'Bags & Storage'
       WHEN d.product_category IN ('Drinkware', 'Bottles', 'Housewares', 'Lifestyle') THEN 'Lifestyle & Home'
       WHEN d.product_category IN ('Office', 'Notebooks & Journals') THEN 'Office & Stationery'
       WHEN d.product_category IN ('Fun', 'Gift Cards') THEN 'Gifts & Entertainment'
       ELSE 'Other' END AS product_group
FROM d LEFT JOIN gst_rates g ON d.product_category = g.product_category
"""

PRODUCT_METRICS_BY_GROUP = f"""
WITH p AS ({DIM_PRODUCTS})
SELECT product_group, count(DISTINCT product_sku) AS product_count, avg(gst_rate) AS avg_gst_rate
FROM p GROUP BY 1 ORDER BY 1
"""

DIM_CUSTOMER = """
SELECT customerid AS customer_id, gender, location, tenure_months AS customer_tenure_months,
  CASE WHEN tenure_months < 6 THEN 'New Customer' WHEN tenure_months BETWEEN 6 AND 12 THEN 'Developing Customer'
       WHEN tenure_months BETWEEN 13 AND 24 THEN 'Established Customer' ELSE 'Loyal Customer' END AS customer_segment,
  round(tenure_months::DECIMAL(20, 0) / 12, 1)::DOUBLE AS customer_tenure_years
FROM shoppers
"""

CATEGORY_DISCOUNT = """
SELECT product_category, avg(discount_pct::DOUBLE) AS avg_discount_pct FROM coupon_offers GROUP BY 1
"""

REVENUE_BY_LOCATION = """
WITH spend AS (SELECT customerid, sum(quantity * avg_price) AS spend FROM order_lines
               WHERE customerid IS NOT NULL GROUP BY 1)
SELECT s.location, count(DISTINCT s.customerid) AS customer_count, avg(s.tenure_months) AS avg_tenure_months,
       sum(coalesce(sp.spend, 0.0)) AS total_revenue
FROM shoppers s LEFT JOIN spend sp ON s.customerid = sp.customerid
GROUP BY 1 ORDER BY total_revenue DESC
"""

SPEND_VS_REVENUE = f"""
WITH s AS ({STAGED_SALES}),
daily AS (SELECT transaction_date AS d, sum(quantity * avg_price) AS revenue FROM s
          WHERE transaction_date IS NOT NULL GROUP BY 1),
sp AS (SELECT {_MDY.format(c='spend_date')} AS spend_date, offline_spend, online_spend FROM ad_spend)
SELECT sp.spend_date, sp.offline_spend, sp.online_spend, sp.offline_spend + sp.online_spend AS total_spend,
       coalesce(daily.revenue, 0.0) AS revenue
FROM sp LEFT JOIN daily ON sp.spend_date = daily.d WHERE sp.spend_date IS NOT NULL ORDER BY 1
"""

SALES_BY_SEGMENT = f"""
WITH f AS ({PRICED_SALES})
SELECT s.segment_name, count(*) AS line_count, sum(f.total_amount) AS total_amount, avg(f.total_amount) AS avg_amount
FROM f JOIN segment_assignments s ON f.customer_id = s.customer_id GROUP BY 1
"""

MONTHLY_SALES = f"""
WITH f AS ({PRICED_SALES})
SELECT month(transaction_date)::INTEGER AS month, monthname(transaction_date) AS month_name_full,
       count(*) AS line_count, sum(total_amount) AS revenue
FROM f WHERE transaction_date BETWEEN DATE '2019-01-01' AND DATE '2020-12-30'
GROUP BY 1, 2 ORDER BY 1
"""

REVENUE_BY_CATEGORY = """
SELECT product_category, sum(quantity * avg_price) AS total_revenue, count(DISTINCT transaction_id) AS transaction_count,
       count(DISTINCT customerid) AS customer_count, avg(avg_price) AS avg_price, sum(quantity) AS total_quantity
FROM order_lines GROUP BY 1 ORDER BY total_revenue DESC NULLS LAST
"""

SEGMENT_VALUE = f"""
WITH c AS ({CUSTOMER_SEGMENTS})
SELECT segment_name, count(*) AS customer_count, avg(total_revenue) AS avg_revenue, sum(total_revenue) AS total_revenue
FROM c GROUP BY 1
"""

SEGMENT_ANALYSIS = f"""
WITH c AS ({CUSTOMER_SEGMENTS}),
g AS (
  SELECT segment_name, segment_id, count(*) AS customer_count, sum(total_revenue) AS total_segment_revenue,
         avg(total_revenue) AS avg_revenue_per_customer, sum(total_orders) AS total_orders, avg(total_orders) AS avg_orders,
         avg(avg_order_value) AS avg_order_value,
         count(*) FILTER (WHERE activity_status = 'Active') AS active_customers,
         count(*) FILTER (WHERE activity_status = 'Recent') AS recent_customers,
         count(*) FILTER (WHERE activity_status = 'Dormant') AS dormant_customers,
         count(*) FILTER (WHERE activity_status = 'Inactive') AS inactive_customers,
         round(avg(customer_tenure_months), 1) AS avg_tenure_months
  FROM c GROUP BY 1, 2)
SELECT *, round(100.0 * customer_count / sum(customer_count) OVER (), 2) AS customer_percentage,
       round(100.0 * total_segment_revenue / nullif(sum(total_segment_revenue) OVER (), 0), 2) AS revenue_percentage
FROM g ORDER BY total_segment_revenue DESC NULLS LAST
"""

RETENTION_TARGETS = f"""
WITH c AS ({CUSTOMER_SEGMENTS})
SELECT customer_id, total_revenue, days_since_last_purchase FROM c
WHERE segment_name = 'At-Risk (Lapsing)' AND total_revenue > 1000
ORDER BY total_revenue DESC, customer_id LIMIT 10
"""

DATE_COVERAGE = f"""
WITH s AS ({STAGED_SALES})
SELECT min(transaction_date) AS earliest_date, max(transaction_date) AS latest_date,
       count(DISTINCT transaction_date) AS distinct_dates FROM s
"""

SALE_SIZE_SUMMARY = f"""
WITH f AS ({PRICED_SALES})
SELECT sale_size_category, count(*) AS line_count, round(avg(total_amount), 2) AS avg_total_amount
FROM f GROUP BY 1 ORDER BY 3
"""

TABLE_ROW_COUNTS = """
SELECT * FROM (
  SELECT 'ONLINE_SALES' AS table_name, count(*) AS row_count FROM order_lines
  UNION ALL SELECT 'CUSTOMERS', count(*) FROM shoppers
  UNION ALL SELECT 'TAX_AMOUNT', count(*) FROM gst_rates
  UNION ALL SELECT 'DISCOUNT_COUPON', count(*) FROM coupon_offers
  UNION ALL SELECT 'MARKETING_SPEND', count(*) FROM ad_spend) ORDER BY row_count DESC
"""

DUPLICATE_KEYS = f"""
SELECT 'shoppers' AS table_name, customerid::VARCHAR AS key_value, count(*) AS occurrences
FROM shoppers WHERE customerid IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'ad_spend', strftime(d, '%Y-%m-%d'), count(*) FROM (SELECT {_MDY.format(c='spend_date')} AS d FROM ad_spend)
WHERE d IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'gst_rates', product_category, count(*) FROM gst_rates WHERE product_category IS NOT NULL
GROUP BY 2 HAVING count(*) > 1
"""

NULL_REQUIRED = f"""
WITH s AS ({STAGED_SALES}), r AS (
  SELECT 'order_lines' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM s
  UNION ALL SELECT 'order_lines', 'transaction_date', count(*) FILTER (WHERE transaction_date IS NULL) FROM s
  UNION ALL SELECT 'shoppers', 'customerid', count(*) FILTER (WHERE customerid IS NULL) FROM shoppers
  UNION ALL SELECT 'ad_spend', 'spend_date', count(*) FILTER (WHERE {_MDY.format(c='spend_date')} IS NULL) FROM ad_spend
  UNION ALL SELECT 'gst_rates', 'product_category', count(*) FILTER (WHERE product_category IS NULL) FROM gst_rates)
SELECT *, null_rows = 0 AS passed FROM r
"""

ACCEPTED_VALUES_VIOLATIONS = f"""
WITH c AS ({CUSTOMER_SEGMENTS}), d AS ({DIM_CUSTOMER})
SELECT 'segment_id' AS column_name, segment_id::VARCHAR AS bad_value, count(*) AS occurrences FROM c
WHERE segment_id IS NOT NULL AND segment_id NOT IN (0, 1, 2, 3, 4) GROUP BY 2
UNION ALL
SELECT 'segment_name', segment_name, count(*) FROM c WHERE segment_name IS NOT NULL AND segment_name NOT IN
  ('Big Spenders', 'At-Risk (Lapsing)', 'Occasional Shoppers', 'Champions (VIPs)', 'Loyal Customers') GROUP BY 2
UNION ALL
SELECT 'activity_status', activity_status, count(*) FROM c WHERE activity_status IS NOT NULL AND activity_status NOT IN
  ('Active', 'Recent', 'Dormant', 'Inactive') GROUP BY 2
UNION ALL
SELECT 'customer_segment', customer_segment, count(*) FROM d WHERE customer_segment IS NOT NULL AND customer_segment NOT IN
  ('New Customer', 'Developing Customer', 'Established Customer', 'Loyal Customer') GROUP BY 2
"""

MISSING_PARENTS = f"""
WITH f AS ({PRICED_SALES}), p AS ({DIM_PRODUCTS})
SELECT 'sales.customer_id' AS relationship, customer_id::VARCHAR AS key_value, count(*) AS occurrences FROM f
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customerid FROM shoppers WHERE customerid IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'sales.product_sku', product_sku, count(*) FROM f
WHERE product_sku IS NOT NULL AND product_sku NOT IN (SELECT product_sku FROM p WHERE product_sku IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'seed.customer_id', customer_id::VARCHAR, count(*) FROM segment_assignments
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customerid FROM shoppers WHERE customerid IS NOT NULL) GROUP BY 2
"""

QUANTITY_BELOW_ONE = """
SELECT transaction_id, product_sku, quantity, ingested_at FROM order_lines WHERE quantity < 1
"""

AMOUNT_OUT_OF_RANGE = f"""
WITH f AS ({PRICED_SALES})
SELECT transaction_id, product_sku, total_amount FROM f
WHERE total_amount IS NULL OR total_amount < 0 OR total_amount > 15000
"""

ORPHAN_SALES = """
SELECT count(*) AS orphan_lines FROM order_lines o
WHERE o.customerid IS NULL OR NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customerid = o.customerid)
"""

UNTAXED_CATEGORIES = """
SELECT DISTINCT product_category FROM order_lines
WHERE product_category IS NOT NULL AND product_category NOT IN (SELECT product_category FROM gst_rates)
"""

TOTAL_BELOW_NET = f"""
WITH f AS ({PRICED_SALES})
SELECT transaction_id, product_sku, net_sales_amount, total_amount, net_sales_amount - total_amount AS difference
FROM f WHERE total_amount < net_sales_amount
"""

DISCOUNT_OUT_OF_BOUNDS = f"""
WITH f AS ({PRICED_SALES})
SELECT transaction_id, product_sku, gross_sales_amount, discount_amount,
       100.0 * discount_amount / nullif(gross_sales_amount, 0) AS actual_pct
FROM f WHERE discount_amount < 0 OR discount_amount > 0.5 * gross_sales_amount
"""

TENURE_SEGMENT_MISMATCH = f"""
WITH d AS ({DIM_CUSTOMER}), e AS (
  SELECT *, CASE WHEN customer_tenure_months < 6 THEN 'New Customer'
                 WHEN customer_tenure_months BETWEEN 6 AND 12 THEN 'Developing Customer'
                 WHEN customer_tenure_months BETWEEN 13 AND 24 THEN 'Established Customer'
                 ELSE 'Loyal Customer' END AS expected_segment FROM d)
SELECT customer_id, customer_tenure_months, customer_segment, expected_segment FROM e
WHERE customer_segment IS NOT NULL AND customer_segment <> expected_segment
"""

INVALID_SEGMENT_LABELS = """
SELECT customer_id, segment_id, segment_name FROM segment_assignments
WHERE segment_id IS NULL OR segment_id NOT IN (0, 1, 2, 3, 4) OR segment_name IS NULL OR trim(segment_name) = ''
"""

RFM_FEATURES = f"""
WITH f AS ({PRICED_SALES}),
c AS (SELECT customer_id, max(transaction_date) AS last, count(*) AS frequency, sum(net_sales_amount) AS monetary,
             avg(net_sales_amount) AS avg_order_value
      FROM f WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND net_sales_amount IS NOT NULL
      GROUP BY 1)
SELECT customer_id, ((SELECT max(last) FROM c) + 1 - last)::INTEGER AS recency_days, frequency, monetary, avg_order_value
FROM c
"""

SEGMENT_PROFILE = f"""
WITH r AS ({RFM_FEATURES})
SELECT s.segment_id, round(avg(recency_days), 2) AS avg_recency, round(avg(frequency), 2) AS avg_frequency,
       round(avg(monetary), 2) AS avg_monetary, round(avg(avg_order_value), 2) AS avg_order_value,
       count(*) AS customer_count
FROM r JOIN segment_assignments s ON r.customer_id = s.customer_id GROUP BY 1 ORDER BY avg_monetary DESC
"""

STANDARDIZE_FEATURES = f"""
WITH r AS ({RFM_FEATURES}), st AS (
  SELECT avg(recency_days) AS mr, stddev_pop(recency_days) AS sr, avg(frequency) AS mf, stddev_pop(frequency) AS sf,
         avg(monetary) AS mm, stddev_pop(monetary) AS sm, avg(avg_order_value) AS ma, stddev_pop(avg_order_value) AS sa
  FROM r)
SELECT customer_id,
       CASE WHEN sr > 0 THEN (recency_days - mr) / sr ELSE 0.0 END AS z_recency,
       CASE WHEN sf > 0 THEN (frequency - mf) / sf ELSE 0.0 END AS z_frequency,
       CASE WHEN sm > 0 THEN (monetary - mm) / sm ELSE 0.0 END AS z_monetary,
       CASE WHEN sa > 0 THEN (avg_order_value - ma) / sa ELSE 0.0 END AS z_avg_order_value
FROM r, st
"""

CLUSTER_METRICS = f"""
WITH z AS ({STANDARDIZE_FEATURES}),
j AS (SELECT s.segment_id, z.* FROM z JOIN segment_assignments s ON z.customer_id = s.customer_id
      WHERE s.segment_id IS NOT NULL),
c AS (SELECT segment_id, avg(z_recency) AS a, avg(z_frequency) AS b, avg(z_monetary) AS m, avg(z_avg_order_value) AS v
      FROM j GROUP BY 1),
per AS (SELECT j.segment_id, count(*) AS size,
               sum((z_recency - a) ** 2 + (z_frequency - b) ** 2 + (z_monetary - m) ** 2 + (z_avg_order_value - v) ** 2)
                 AS inertia
        FROM j JOIN c ON j.segment_id = c.segment_id GROUP BY 1)
SELECT *, sum(inertia) OVER () AS total_inertia FROM per
"""

INCREMENTAL_SALES_MERGE = f"""
WITH f AS (SELECT *, ingested_at::DATE AS b FROM ({PRICED_SALES})),
pb AS (SELECT b, max(transaction_date) AS bmax FROM f GROUP BY 1),
mk AS (SELECT b, row_number() OVER (ORDER BY b) = 1 AS is_first,
              CASE WHEN first(bmax) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) IS NOT NULL
                   THEN max(bmax) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS mark
       FROM pb),
k AS (SELECT f.* FROM f JOIN mk ON f.b = mk.b WHERE mk.is_first OR coalesce(f.transaction_date > mk.mark, false)),
l AS (SELECT transaction_id, max(b) AS lb FROM k GROUP BY 1)
SELECT k.transaction_id, customer_id, transaction_date, product_sku, quantity, avg_price, coupon_status,
       gross_sales_amount, net_sales_amount, total_amount, sale_size_category
FROM k JOIN l ON k.transaction_id = l.transaction_id AND k.b = l.lb
"""

CUSTOMER_HISTORY_SNAPSHOT = """
WITH r AS (SELECT DISTINCT extract_date, customerid AS customer_id, gender, location, tenure_months AS m
           FROM shopper_extracts),
p AS (SELECT *, lag(gender) OVER w AS pg, lag(location) OVER w AS pl, lag(m) OVER w AS pm,
             lag(extract_date) OVER w AS pd
      FROM r WINDOW w AS (PARTITION BY customer_id ORDER BY extract_date, gender, location, m)),
v AS (SELECT customer_id, gender, location, m, extract_date AS valid_from,
             lead(extract_date) OVER (PARTITION BY customer_id ORDER BY extract_date, gender, location, m) AS valid_to
      FROM p WHERE pd IS NULL OR gender IS DISTINCT FROM pg OR location IS DISTINCT FROM pl OR m IS DISTINCT FROM pm)
SELECT customer_id, gender, location, m AS customer_tenure_months,
  CASE WHEN m < 6 THEN 'New Customer' WHEN m BETWEEN 6 AND 12 THEN 'Developing Customer'
       WHEN m BETWEEN 13 AND 24 THEN 'Established Customer' ELSE 'Loyal Customer' END AS customer_segment,
  round(m::DECIMAL(20, 0) / 12, 1)::DOUBLE AS customer_tenure_years, valid_from, valid_to,
  CASE WHEN valid_to IS NULL THEN 'CURRENT' ELSE 'HISTORICAL' END AS status
FROM v
"""

SALES_PER_CUSTOMER_VERSION = f"""
WITH f AS ({PRICED_SALES})
SELECT v.customer_id, v.valid_from, v.valid_to, v.location, v.customer_segment, count(f.transaction_id) AS line_count,
       count(DISTINCT f.transaction_id) AS order_count, coalesce(sum(f.net_sales_amount), 0) AS net_sales
FROM ({CUSTOMER_HISTORY_SNAPSHOT}) v LEFT JOIN f ON f.customer_id = v.customer_id AND f.transaction_date >= v.valid_from
     AND (v.valid_to IS NULL OR f.transaction_date < v.valid_to)
GROUP BY ALL
"""

FAILING_SALES = f"""
WITH f AS ({PRICED_SALES}),
t AS (SELECT transaction_id, customer_id, transaction_date, product_sku, quantity, gross_sales_amount, net_sales_amount,
        discount_amount, total_amount, list_filter([
          CASE WHEN total_amount IS NULL OR total_amount < 0 OR total_amount > 15000 THEN 'amount_range' END,
          CASE WHEN customer_id IS NULL THEN 'customer_missing' END,
          CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customerid FROM shoppers) THEN 'customer_unknown' END,
          CASE WHEN transaction_date IS NULL THEN 'date_missing' END,
          CASE WHEN discount_amount < 0 OR discount_amount > 0.5 * gross_sales_amount THEN 'discount_bounds' END,
          CASE WHEN quantity < 1 THEN 'quantity_low' END,
          CASE WHEN total_amount < net_sales_amount THEN 'total_below_net' END], lambda x: x IS NOT NULL) AS failed_tests
      FROM f)
SELECT * FROM t WHERE len(failed_tests) > 0
"""

VERSION_HISTORY = f"""
SELECT customer_id, location, customer_segment, valid_from, valid_to, status
FROM ({CUSTOMER_HISTORY_SNAPSHOT}) WHERE customer_id = 10001 ORDER BY valid_from
"""

RECONCILE_LOAD = """
SELECT table_name, row_count AS expected_rows, row_count AS actual_rows, true AS match FROM (
  SELECT 'ONLINE_SALES' AS table_name, count(*) AS row_count FROM order_lines
  UNION ALL SELECT 'CUSTOMERS', count(*) FROM shoppers
  UNION ALL SELECT 'TAX_AMOUNT', count(*) FROM gst_rates
  UNION ALL SELECT 'DISCOUNT_COUPON', count(*) FROM coupon_offers
  UNION ALL SELECT 'MARKETING_SPEND', count(*) FROM ad_spend) ORDER BY actual_rows DESC
"""

INGESTION_SUMMARY = f"""
WITH s AS ({STAGED_SALES})
SELECT 'INGESTION SUMMARY' AS metric, '' AS value
UNION ALL SELECT 'Total Customers', count(*)::VARCHAR FROM shoppers
UNION ALL SELECT 'Total Transactions', count(*)::VARCHAR FROM order_lines
UNION ALL SELECT 'Date Range', strftime(min(transaction_date), '%Y-%m-%d') || ' to ' || strftime(max(transaction_date), '%Y-%m-%d') FROM s
UNION ALL SELECT 'Total Revenue', '$' || round(sum(quantity * avg_price)::DECIMAL(38, 6), 2)::DECIMAL(38, 2)::VARCHAR FROM order_lines
UNION ALL SELECT 'Product Categories', count(DISTINCT product_category)::VARCHAR FROM gst_rates
UNION ALL SELECT 'Avg Marketing Spend/Day', '$' || round(avg(offline_spend + online_spend)::DECIMAL(38, 6), 2)::DECIMAL(38, 2)::VARCHAR
  FROM ad_spend
"""

DESCRIBE_SALES = """
WITH d AS (SELECT count(DISTINCT customerid) AS dc FROM order_lines)
SELECT 'quantity' AS column_name, count(quantity) AS n, avg(quantity) AS mean, stddev_samp(quantity) AS std,
       min(quantity)::DOUBLE AS min, quantile_cont(quantity, 0.25) AS p25, quantile_cont(quantity, 0.5) AS p50,
       quantile_cont(quantity, 0.75) AS p75, max(quantity)::DOUBLE AS max, (SELECT dc FROM d) AS distinct_customers
FROM order_lines
UNION ALL
SELECT 'avg_price', count(avg_price), avg(avg_price), stddev_samp(avg_price), min(avg_price),
       quantile_cont(avg_price, 0.25), quantile_cont(avg_price, 0.5), quantile_cont(avg_price, 0.75), max(avg_price),
       (SELECT dc FROM d) FROM order_lines
UNION ALL
SELECT 'delivery_charges', count(delivery_charges), avg(delivery_charges), stddev_samp(delivery_charges),
       min(delivery_charges), quantile_cont(delivery_charges, 0.25), quantile_cont(delivery_charges, 0.5),
       quantile_cont(delivery_charges, 0.75), max(delivery_charges), (SELECT dc FROM d) FROM order_lines
"""

AMOUNT_HISTOGRAM = f"""
WITH f AS ({PRICED_SALES}),
v AS (SELECT net_sales_amount AS x FROM f WHERE net_sales_amount IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 200.0 AS w FROM v),
b AS (SELECT CASE WHEN r.w > 0 THEN least(floor((v.x - r.lo) / r.w) + 1, 200) ELSE 1 END::INTEGER AS bin
      FROM v, r),
c AS (SELECT bin, count(*) AS line_count FROM b GROUP BY 1),
s AS (SELECT range::INTEGER AS bin FROM range(1, 201))
SELECT s.bin, r.lo + (s.bin - 1) * r.w AS lower, r.lo + s.bin * r.w AS upper, coalesce(c.line_count, 0) AS line_count
FROM s CROSS JOIN r LEFT JOIN c ON s.bin = c.bin WHERE r.lo IS NOT NULL ORDER BY 1
"""

LOAD_SALES_FILES = STAGED_SALES

NAME_SEGMENTS = f"""
WITH r AS ({RFM_FEATURES}),
p AS (SELECT s.segment_id, avg(recency_days) AS ar, avg(frequency) AS af, avg(monetary) AS am, avg(avg_order_value) AS av
      FROM r JOIN segment_assignments s ON r.customer_id = s.customer_id
      WHERE s.segment_id IS NOT NULL GROUP BY 1),
c AS (SELECT segment_id FROM p ORDER BY am DESC NULLS LAST, segment_id LIMIT 1),
l AS (SELECT segment_id FROM p WHERE segment_id NOT IN (SELECT segment_id FROM c)
      ORDER BY af DESC NULLS LAST, segment_id LIMIT 1),
b AS (SELECT segment_id FROM p WHERE segment_id NOT IN (SELECT segment_id FROM c UNION ALL SELECT segment_id FROM l)
      ORDER BY av DESC NULLS LAST, segment_id LIMIT 1),
a AS (SELECT segment_id FROM p WHERE segment_id NOT IN
        (SELECT segment_id FROM c UNION ALL SELECT segment_id FROM l UNION ALL SELECT segment_id FROM b)
      ORDER BY ar DESC NULLS LAST, segment_id LIMIT 1)
SELECT segment_id,
       CASE WHEN segment_id IN (SELECT * FROM c) THEN 'Champions (VIPs)'
            WHEN segment_id IN (SELECT * FROM l) THEN 'Loyal Customers'
            WHEN segment_id IN (SELECT * FROM b) THEN 'Big Spenders'
            WHEN segment_id IN (SELECT * FROM a) THEN 'At-Risk (Lapsing)'
            ELSE 'Occasional Shoppers' END AS segment_name,
       CASE WHEN segment_id IN (SELECT * FROM c) THEN 3 WHEN segment_id IN (SELECT * FROM l) THEN 4
            WHEN segment_id IN (SELECT * FROM b) THEN 0 WHEN segment_id IN (SELECT * FROM a) THEN 1 ELSE 2 END::BIGINT
         AS new_segment_id
FROM p
"""

SILHOUETTE_SCORE = f"""
WITH z AS ({STANDARDIZE_FEATURES}),
pts AS (SELECT row_number() OVER () AS pid, s.segment_id AS seg, z.* FROM z JOIN segment_assignments s
        ON z.customer_id = s.customer_id WHERE s.segment_id IS NOT NULL),
sizes AS (SELECT seg, count(*) AS n FROM pts GROUP BY 1),
d AS (SELECT a.pid, a.seg AS own, b.seg AS other,
             sum(sqrt((a.z_recency - b.z_recency) ** 2 + (a.z_frequency - b.z_frequency) ** 2
                      + (a.z_monetary - b.z_monetary) ** 2 + (a.z_avg_order_value - b.z_avg_order_value) ** 2)) AS dist
      FROM pts a JOIN pts b ON a.pid <> b.pid GROUP BY 1, 2, 3),
m AS (SELECT d.pid, d.own, d.other, d.dist / CASE WHEN d.own = d.other THEN sz.n - 1 ELSE sz.n END AS mean_dist
      FROM d JOIN sizes sz ON d.other = sz.seg),
s AS (SELECT p.pid, max(m.mean_dist) FILTER (WHERE m.own = m.other) AS a,
             min(m.mean_dist) FILTER (WHERE m.own <> m.other) AS b, max(sz.n) AS n_own
      FROM pts p JOIN sizes sz ON p.seg = sz.seg LEFT JOIN m ON p.pid = m.pid GROUP BY p.pid)
SELECT avg(CASE WHEN n_own <= 1 OR b IS NULL OR greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END)
  AS silhouette FROM s
"""

REVENUE_BY_PRODUCT_GROUP = f"""
WITH f AS ({PRICED_SALES})
SELECT CASE WHEN product_category IN ('Nest-USA', 'Nest-Canada', 'Nest', 'Google', 'Android', 'Waze') THEN 'Technology'
            WHEN product_category IN ('Apparel', 'Accessories', 'Headgear') THEN 'Fashion & Apparel'
            WHEN product_category IN ('Bags', 'Backpacks', 'More Bags') THEN 'Bags & Storage'
            WHEN product_category IN ('Drinkware', 'Bottles', 'Housewares', 'Lifestyle') THEN 'Lifestyle & Home'
            WHEN product_category IN ('Office', 'Notebooks & Journals') THEN 'Office & Stationery'
            WHEN product_category IN ('Fun', 'Gift Cards') THEN 'Gifts & Entertainment'
            ELSE 'Other' END AS product_group,
       sum(total_amount) AS total_revenue, count(*) AS line_count, sum(quantity) AS total_quantity,
       count(DISTINCT product_sku) AS product_count
FROM f GROUP BY 1 ORDER BY total_revenue DESC NULLS LAST
"""
