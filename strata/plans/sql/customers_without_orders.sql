-- Customers that no order refers to.
SELECT customer_id, name, created_at FROM silver_customers c
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.customer_id = c.customer_id)
