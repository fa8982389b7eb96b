-- Monthly orders and revenue per region with the region name.
SELECT g.region_id, g.month, r.region_name, g.order_count, g.revenue
FROM (SELECT region_id, CAST(date_trunc('month', day) AS DATE) AS month, COUNT(*) AS order_count,
             SUM(amt) AS revenue
      FROM order_facts GROUP BY region_id, CAST(date_trunc('month', day) AS DATE)) g
LEFT JOIN silver_regions r ON g.region_id = r.region_id
