-- Daily orders and revenue over the merged orders.
SELECT day AS order_date, COUNT(*) AS order_count, SUM(amt) AS revenue
FROM merged_facts GROUP BY day ORDER BY day ASC NULLS FIRST
