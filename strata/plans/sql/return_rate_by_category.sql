-- Orders, returned orders and return rate per lower-case category.
SELECT lower(p.category) AS category, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE lower(o.status) = 'returned') AS returned_orders,
       COUNT(*) FILTER (WHERE lower(o.status) = 'returned') / COUNT(*) AS return_rate
FROM order_facts o LEFT JOIN silver_products p ON o.product_id = p.product_id
GROUP BY lower(p.category)
