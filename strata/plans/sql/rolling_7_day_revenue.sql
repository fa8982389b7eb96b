-- Daily and trailing seven-day revenue and orders over a gap-free calendar.
WITH daily AS (
    SELECT day, COALESCE(SUM(amt), 0) AS day_revenue, COUNT(*) AS orders
    FROM order_facts WHERE day IS NOT NULL GROUP BY day),
calendar AS (
    SELECT CAST(d AS DATE) AS day
    FROM (SELECT min(day) AS lo, max(day) AS hi FROM daily) b,
         generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) s(d))
SELECT c.day AS order_date, CAST(COALESCE(d.day_revenue, 0) AS DECIMAL(28,2)) AS day_revenue,
       CAST(SUM(COALESCE(d.day_revenue, 0)) OVER w AS DECIMAL(38,2)) AS revenue_7d,
       CAST(SUM(COALESCE(d.orders, 0)) OVER w AS BIGINT) AS orders_7d
FROM calendar c LEFT JOIN daily d ON c.day = d.day
WINDOW w AS (ORDER BY c.day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
