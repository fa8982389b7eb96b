-- The 14 tables of a refresh under a deployment's own names.
SELECT 'bronze' AS layer, 'customers' AS entity, 'landing_customers' AS table_name, (SELECT COUNT(*) FROM raw_customers) AS rows
UNION ALL SELECT 'bronze', 'orders', 'landing_orders', (SELECT COUNT(*) FROM raw_orders)
UNION ALL SELECT 'bronze', 'products', 'landing_products', (SELECT COUNT(*) FROM raw_products)
UNION ALL SELECT 'bronze', 'regions', 'landing_regions', (SELECT COUNT(*) FROM raw_regions)
UNION ALL SELECT 'silver', 'customers', 'core_customers', (SELECT COUNT(*) FROM silver_customers)
UNION ALL SELECT 'silver', 'orders', 'core_orders', (SELECT COUNT(*) FROM silver_orders)
UNION ALL SELECT 'silver', 'products', 'core_products', (SELECT COUNT(*) FROM silver_products)
UNION ALL SELECT 'silver', 'regions', 'core_regions', (SELECT COUNT(*) FROM silver_regions)
UNION ALL SELECT 'silver', 'orders_enriched', 'core_orders_enriched', (SELECT COUNT(*) FROM silver_orders)
UNION ALL SELECT 'gold', 'revenue_by_region', 'mart_revenue_by_region', COUNT(DISTINCT COALESCE(region_id, -1)) FROM order_facts
UNION ALL SELECT 'gold', 'top_products', 'mart_top_products', LEAST(20, COUNT(DISTINCT COALESCE(product_id, ''))) FROM order_facts
UNION ALL SELECT 'gold', 'customer_lifetime_value', 'mart_customer_lifetime_value', COUNT(DISTINCT COALESCE(customer_id, '')) FROM order_facts
UNION ALL SELECT 'gold', 'order_counts', 'mart_order_counts', 1
UNION ALL SELECT 'gold', 'orders_by_date', 'mart_orders_by_date', COUNT(DISTINCT COALESCE(day, DATE '0001-01-01')) FROM order_facts
