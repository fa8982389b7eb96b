-- Daily orders and revenue before and after the later delivery, and what new orders and corrections changed.
WITH before_days AS (
    SELECT day, COUNT(*) AS n, SUM(COALESCE(amt, 0)) AS revenue FROM order_facts GROUP BY day),
after_days AS (
    SELECT day, COUNT(*) AS n, SUM(COALESCE(amt, 0)) AS revenue,
           COALESCE(SUM(COALESCE(amt, 0)) FILTER (WHERE order_id NOT IN (SELECT order_id FROM raw_orders)), 0) AS new_revenue
    FROM merged_facts GROUP BY day)
SELECT COALESCE(a.day, b.day) AS order_date, COALESCE(b.n, 0) AS orders_before, COALESCE(a.n, 0) AS orders_after,
       COALESCE(b.revenue, 0) AS revenue_before, COALESCE(a.revenue, 0) AS revenue_after,
       COALESCE(a.new_revenue, 0) AS new_revenue,
       COALESCE(a.revenue, 0) - COALESCE(b.revenue, 0) - COALESCE(a.new_revenue, 0) AS corrected_revenue
FROM before_days b FULL JOIN after_days a ON a.day IS NOT DISTINCT FROM b.day
