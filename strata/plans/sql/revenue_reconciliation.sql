-- Region, customer and daily report totals against the silver orders' revenue.
WITH t AS (
    SELECT (SELECT CAST(SUM(amt) AS DECIMAL(38,2)) FROM order_facts) AS orders_total,
           (SELECT CAST(SUM(revenue) AS DECIMAL(38,2))
              FROM (SELECT SUM(amt) AS revenue FROM enriched_facts GROUP BY region_id)) AS region_total,
           (SELECT CAST(SUM(revenue) AS DECIMAL(38,2))
              FROM (SELECT SUM(amt) AS revenue FROM enriched_facts GROUP BY customer_id)) AS customer_total,
           (SELECT CAST(SUM(revenue) AS DECIMAL(38,2))
              FROM (SELECT SUM(amt) AS revenue FROM enriched_facts GROUP BY day)) AS daily_total,
           (SELECT COUNT(*) FROM silver_orders) AS order_rows,
           (SELECT COUNT(*) FROM enriched_facts) AS daily_rows)
SELECT *, region_total IS NOT DISTINCT FROM orders_total AND customer_total IS NOT DISTINCT FROM orders_total
          AND daily_total IS NOT DISTINCT FROM orders_total AND order_rows = daily_rows AS passed
FROM t
