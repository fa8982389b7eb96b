-- Orders, units and revenue per lower-case product category.
SELECT lower(p.category) AS category, COUNT(*) AS order_count, SUM(o.quantity) AS units, SUM(o.amt) AS revenue
FROM order_facts o LEFT JOIN silver_products p ON o.product_id = p.product_id
GROUP BY lower(p.category)
