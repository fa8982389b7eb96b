-- Orders and exact distinct customers.
SELECT COUNT(*) AS total_orders, COUNT(DISTINCT customer_id) AS unique_customers FROM orders_enriched
