-- Row count of the orders feed against a minimum of 1.
SELECT 'row_count' AS check_name, COUNT(*) >= 1 AS passed, COUNT(*) AS value,
       printf('row count %d, minimum %d', COUNT(*), 1) AS message
FROM raw_orders
