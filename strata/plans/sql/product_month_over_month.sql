-- Per product and month: revenue, previous calendar month's revenue, growth in percent.
WITH m AS (
    SELECT product_id, CAST(date_trunc('month', day) AS DATE) AS month, SUM(amt) AS revenue
    FROM order_facts WHERE product_id IS NOT NULL AND day IS NOT NULL
    GROUP BY product_id, CAST(date_trunc('month', day) AS DATE))
SELECT a.product_id, a.month, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0
            THEN CAST(a.revenue - b.revenue AS DOUBLE) * 100.0 / CAST(b.revenue AS DOUBLE) END AS growth_pct
FROM m a LEFT JOIN m b ON a.product_id = b.product_id AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
