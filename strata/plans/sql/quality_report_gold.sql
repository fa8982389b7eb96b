-- Check suites on the five gold tables with their natural keys (at least 1 row, at most 100 percent NULLs).
-- Shares in messages are rounded half up from their shortest decimal form, as Java formats them.
WITH rbr AS (SELECT region_id AS region, SUM(amt) AS revenue FROM enriched_facts GROUP BY region_id),
tp AS (SELECT product_id, SUM(amt) AS revenue FROM enriched_facts GROUP BY product_id
       ORDER BY revenue DESC NULLS LAST, product_id ASC NULLS LAST LIMIT 20),
clv AS (SELECT customer_id, COUNT(*) AS order_count, SUM(amt) AS total_revenue FROM enriched_facts
        GROUP BY customer_id),
oc AS (SELECT COUNT(*) AS total_orders, COUNT(DISTINCT customer_id) AS unique_customers FROM orders_enriched),
obd AS (SELECT day AS order_date, COUNT(*) AS order_count, SUM(amt) AS revenue FROM enriched_facts GROUP BY day),
s AS (
    SELECT 1 AS pos, 'gold_revenue_by_region' AS dataset, 'region' AS key, COUNT(*) AS n,
           COUNT(DISTINCT COALESCE(CAST(region AS VARCHAR), '<null>')) AS k,
           greatest(COUNT(*) - COUNT(region), COUNT(*) - COUNT(revenue)) AS worst FROM rbr
    UNION ALL
    SELECT 2, 'gold_top_products', 'product_id', COUNT(*), COUNT(DISTINCT COALESCE(product_id, '<null>')),
           greatest(COUNT(*) - COUNT(product_id), COUNT(*) - COUNT(revenue)) FROM tp
    UNION ALL
    SELECT 3, 'gold_customer_lifetime_value', 'customer_id', COUNT(*), COUNT(DISTINCT COALESCE(customer_id, '<null>')),
           greatest(COUNT(*) - COUNT(customer_id), COUNT(*) - COUNT(order_count), COUNT(*) - COUNT(total_revenue))
    FROM clv
    UNION ALL
    SELECT 4, 'gold_order_counts', NULL, COUNT(*), NULL,
           greatest(COUNT(*) - COUNT(total_orders), COUNT(*) - COUNT(unique_customers)) FROM oc
    UNION ALL
    SELECT 5, 'gold_orders_by_date', 'order_date', COUNT(*),
           COUNT(DISTINCT COALESCE(CAST(order_date AS VARCHAR), '<null>')),
           greatest(COUNT(*) - COUNT(order_date), COUNT(*) - COUNT(order_count), COUNT(*) - COUNT(revenue))
    FROM obd)
SELECT dataset, check_name, passed, value, message FROM (
    SELECT pos, 1 AS step, dataset, 'row_count' AS check_name, n >= 1 AS passed, CAST(n AS DOUBLE) AS value,
           printf('row count %d, minimum %d', n, 1) AS message FROM s
    UNION ALL
    SELECT pos, 2, dataset, 'nulls', COALESCE(worst * 100 / n <= 100.0, TRUE),
           CASE WHEN n > 0 THEN worst * 100 / n END,
           CASE WHEN n > 0 THEN printf('worst NULL share %.2f%%, limit %.2f%%',
                                       round(CAST(CAST(worst * 100 / n AS VARCHAR) AS DECIMAL(38,10)), 2), 100.0)
                ELSE 'no rows' END FROM s
    UNION ALL
    SELECT pos, 3, dataset, 'duplicates', n - k = 0, CAST(n - k AS DOUBLE),
           printf('%d surplus rows on key [%s]', n - k, key) FROM s WHERE key IS NOT NULL) checks
ORDER BY pos, step
