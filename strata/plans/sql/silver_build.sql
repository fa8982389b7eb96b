-- Rows of each silver table.
SELECT 'silver_customers' AS table_name, COUNT(*) AS rows FROM silver_customers
UNION ALL SELECT 'silver_products', COUNT(*) FROM silver_products
UNION ALL SELECT 'silver_regions', COUNT(*) FROM silver_regions
UNION ALL SELECT 'silver_orders', COUNT(*) FROM silver_orders
UNION ALL SELECT 'silver_orders_enriched', COUNT(*) FROM orders_enriched
