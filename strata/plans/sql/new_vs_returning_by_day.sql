-- New and returning customers and their orders per order day.
WITH daily AS (
    SELECT customer_id, day, COUNT(*) AS n FROM order_facts
    WHERE customer_id IS NOT NULL AND day IS NOT NULL GROUP BY customer_id, day),
tagged AS (SELECT day, n, day = min(day) OVER (PARTITION BY customer_id) AS is_new FROM daily)
SELECT day AS order_date, COUNT(*) FILTER (WHERE is_new) AS new_customers,
       COUNT(*) FILTER (WHERE NOT is_new) AS returning_customers,
       CAST(COALESCE(SUM(n) FILTER (WHERE is_new), 0) AS BIGINT) AS new_orders,
       CAST(COALESCE(SUM(n) FILTER (WHERE NOT is_new), 0) AS BIGINT) AS returning_orders
FROM tagged GROUP BY day
