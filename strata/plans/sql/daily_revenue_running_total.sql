-- Per region, daily revenue and its running total.
SELECT region_id, day AS order_date, day_revenue,
       CAST(SUM(day_revenue) OVER (PARTITION BY region_id ORDER BY day ROWS UNBOUNDED PRECEDING)
            AS DECIMAL(38,2)) AS running_revenue
FROM (SELECT region_id, day, CAST(COALESCE(SUM(amt), 0) AS DECIMAL(28,2)) AS day_revenue
      FROM order_facts WHERE day IS NOT NULL GROUP BY region_id, day) g
