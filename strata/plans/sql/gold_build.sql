-- Rows of each gold table.
SELECT 'gold_revenue_by_region' AS table_name, COUNT(DISTINCT COALESCE(CAST(region_id AS VARCHAR), '<null>')) AS rows
FROM orders_enriched
UNION ALL SELECT 'gold_top_products', LEAST(20, COUNT(DISTINCT COALESCE(product_id, '<null>'))) FROM orders_enriched
UNION ALL SELECT 'gold_customer_lifetime_value', COUNT(DISTINCT COALESCE(customer_id, '<null>')) FROM orders_enriched
UNION ALL SELECT 'gold_order_counts', 1
UNION ALL SELECT 'gold_orders_by_date', COUNT(*) FROM (SELECT DISTINCT day FROM enriched_facts)
