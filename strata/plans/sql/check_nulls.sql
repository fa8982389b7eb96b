-- NULL count and share per column of the customers feed, limit 1 percent.
WITH counts AS (
    SELECT COUNT(*) AS n, COUNT(*) - COUNT(customer_id) AS c1, COUNT(*) - COUNT(name) AS c2,
           COUNT(*) - COUNT(email) AS c3, COUNT(*) - COUNT(country) AS c4,
           COUNT(*) - COUNT(segment) AS c5, COUNT(*) - COUNT(address) AS c6,
           COUNT(*) - COUNT(created_at) AS c7, COUNT(*) - COUNT(updated_at) AS c8
    FROM raw_customers),
cols AS (
    SELECT 1 AS pos, 'customer_id' AS column_name, c1 AS null_count, n FROM counts UNION ALL
    SELECT 2, 'name', c2, n FROM counts UNION ALL
    SELECT 3, 'email', c3, n FROM counts UNION ALL
    SELECT 4, 'country', c4, n FROM counts UNION ALL
    SELECT 5, 'segment', c5, n FROM counts UNION ALL
    SELECT 6, 'address', c6, n FROM counts UNION ALL
    SELECT 7, 'created_at', c7, n FROM counts UNION ALL
    SELECT 8, 'updated_at', c8, n FROM counts)
SELECT column_name, null_count, null_count * 100 / n AS null_pct, null_count * 100 / n <= 1.0 AS passed
FROM cols WHERE n > 0 ORDER BY pos
