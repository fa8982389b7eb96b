-- Surplus rows on order_id of the orders feed.
SELECT 'duplicates' AS check_name, COUNT(*) - COUNT(DISTINCT order_id) = 0 AS passed,
       COUNT(*) - COUNT(DISTINCT order_id) AS value,
       printf('%d surplus rows on key [%s]', COUNT(*) - COUNT(DISTINCT order_id), 'order_id') AS message
FROM raw_orders
