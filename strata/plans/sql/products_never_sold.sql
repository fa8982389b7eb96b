-- Products that no order refers to.
SELECT product_id, name, category, list_price FROM silver_products p
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.product_id = p.product_id)
