-- Orders and revenue per order day, NULL day first.
SELECT day AS order_date, COUNT(*) AS order_count, SUM(amt) AS revenue
FROM enriched_facts GROUP BY day ORDER BY day ASC NULLS FIRST
