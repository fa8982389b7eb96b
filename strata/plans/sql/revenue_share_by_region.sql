-- Revenue per region and its share of the total in percent.
SELECT region_id, revenue,
       CASE WHEN SUM(revenue) OVER () <> 0
            THEN CAST(revenue AS DOUBLE) * 100.0 / CAST(SUM(revenue) OVER () AS DOUBLE) END AS share_pct
FROM (SELECT region_id, SUM(amt) AS revenue FROM order_facts GROUP BY region_id) g
