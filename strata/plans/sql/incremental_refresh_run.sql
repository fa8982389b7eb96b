-- Rows and revenue of the five gold tables over both deliveries.
WITH products AS (
    SELECT product_id, SUM(amt) AS revenue FROM merged_facts GROUP BY product_id
    ORDER BY revenue DESC NULLS LAST, product_id ASC NULLS LAST LIMIT 20)
SELECT 'gold_revenue_by_region' AS table_name, COUNT(DISTINCT COALESCE(region_id, -1)) AS rows, SUM(amt) AS revenue FROM merged_facts
UNION ALL SELECT 'gold_top_products', COUNT(*), SUM(revenue) FROM products
UNION ALL SELECT 'gold_customer_lifetime_value', COUNT(DISTINCT COALESCE(customer_id, '')), SUM(amt) FROM merged_facts
UNION ALL SELECT 'gold_order_counts', 1, NULL
UNION ALL SELECT 'gold_orders_by_date', COUNT(DISTINCT COALESCE(day, DATE '0001-01-01')), SUM(amt) FROM merged_facts
