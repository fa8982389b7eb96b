-- Check suites on silver customers (key customer_id) and enriched orders (key order_id):
-- at least 0 rows, at most 100 percent NULLs, every column checked (lineage columns are never NULL).
-- Shares in messages are rounded half up from their shortest decimal form, as Java formats them.
WITH c AS (
    SELECT COUNT(*) AS n,
           COUNT(DISTINCT COALESCE(customer_id, '<null>')) AS k,
           greatest(COUNT(*) - COUNT(customer_id), COUNT(*) - COUNT(name), COUNT(*) - COUNT(email),
                    COUNT(*) - COUNT(country), COUNT(*) - COUNT(segment), COUNT(*) - COUNT(address),
                    COUNT(*) - COUNT(created_at), COUNT(*) - COUNT(updated_at)) AS worst
    FROM silver_customers),
e AS (
    SELECT COUNT(*) AS n, COUNT(DISTINCT order_id) AS k,
           greatest(COUNT(*) - COUNT(order_id), COUNT(*) - COUNT(customer_id), COUNT(*) - COUNT(product_id),
                    COUNT(*) - COUNT(region_id), COUNT(*) - COUNT(quantity), COUNT(*) - COUNT(amount),
                    COUNT(*) - COUNT(order_date), COUNT(*) - COUNT(status), COUNT(*) - COUNT(channel),
                    COUNT(*) - COUNT(note), COUNT(*) - COUNT(updated_at), COUNT(*) - COUNT(customer_name),
                    COUNT(*) - COUNT(email), COUNT(*) - COUNT(country), COUNT(*) - COUNT(segment),
                    COUNT(*) - COUNT(product_name), COUNT(*) - COUNT(brand), COUNT(*) - COUNT(category),
                    COUNT(*) - COUNT(list_price), COUNT(*) - COUNT(region_name)) AS worst
    FROM orders_enriched),
s AS (
    SELECT 1 AS pos, 'silver_customers' AS dataset, 'customer_id' AS key, * FROM c
    UNION ALL
    SELECT 2, 'silver_orders_enriched', 'order_id', * FROM e)
SELECT dataset, check_name, passed, value, message FROM (
    SELECT pos, 1 AS step, dataset, 'row_count' AS check_name, n >= 0 AS passed, CAST(n AS DOUBLE) AS value,
           printf('row count %d, minimum %d', n, 0) AS message FROM s
    UNION ALL
    SELECT pos, 2, dataset, 'nulls', COALESCE(worst * 100 / n <= 100.0, TRUE),
           CASE WHEN n > 0 THEN worst * 100 / n END,
           CASE WHEN n > 0 THEN printf('worst NULL share %.2f%%, limit %.2f%%',
                                 round(CAST(CAST(worst * 100 / n AS VARCHAR) AS DECIMAL(38,10)), 2), 100.0)
                ELSE 'no rows' END FROM s
    UNION ALL
    SELECT pos, 3, dataset, 'duplicates', n - k = 0, CAST(n - k AS DOUBLE),
           printf('%d surplus rows on key [%s]', n - k, key) FROM s) checks
ORDER BY pos, step
