-- Row-count, NULL and duplicate checks of the orders feed (minimum 1 row, 50 percent NULLs).
-- Shares in messages are rounded half up from their shortest decimal form, as Java formats them.
WITH c AS (
    SELECT COUNT(*) AS n, COUNT(DISTINCT order_id) AS k,
           greatest(COUNT(*) - COUNT(order_id), COUNT(*) - COUNT(customer_id),
                    COUNT(*) - COUNT(product_id), COUNT(*) - COUNT(region_id),
                    COUNT(*) - COUNT(quantity), COUNT(*) - COUNT(amount),
                    COUNT(*) - COUNT(order_date), COUNT(*) - COUNT(status),
                    COUNT(*) - COUNT(channel), COUNT(*) - COUNT(note),
                    COUNT(*) - COUNT(updated_at)) AS worst
    FROM raw_orders)
SELECT 'raw_orders' AS dataset, 'row_count' AS check_name, n >= 1 AS passed, CAST(n AS DOUBLE) AS value,
       printf('row count %d, minimum %d', n, 1) AS message FROM c
UNION ALL
SELECT 'raw_orders', 'nulls', COALESCE(worst * 100 / n <= 50.0, TRUE),
       CASE WHEN n > 0 THEN worst * 100 / n END,
       CASE WHEN n > 0 THEN printf('worst NULL share %.2f%%, limit %.2f%%',
                                 round(CAST(CAST(worst * 100 / n AS VARCHAR) AS DECIMAL(38,10)), 2), 50.0)
            ELSE 'no rows' END FROM c
UNION ALL
SELECT 'raw_orders', 'duplicates', n - k = 0, CAST(n - k AS DOUBLE),
       printf('%d surplus rows on key [%s]', n - k, 'order_id') FROM c
