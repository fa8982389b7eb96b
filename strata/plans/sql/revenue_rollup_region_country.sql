-- Revenue by region and country, by region, and in total.
SELECT CASE GROUPING(o.region_id, upper(c.country)) WHEN 0 THEN 'region_country' WHEN 1 THEN 'region'
            ELSE 'total' END AS level,
       o.region_id, upper(c.country) AS country, COUNT(*) AS orders, SUM(o.amt) AS revenue
FROM order_facts o LEFT JOIN silver_customers c ON o.customer_id = c.customer_id
GROUP BY ROLLUP (o.region_id, upper(c.country))
