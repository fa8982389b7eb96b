-- NULL and unmatched foreign keys of the silver orders.
SELECT 'customer_id' AS foreign_key, COUNT(*) AS orders, COUNT(*) FILTER (WHERE o.customer_id IS NULL) AS null_keys,
       COUNT(*) FILTER (WHERE o.customer_id IS NOT NULL AND c.customer_id IS NULL) AS orphan_keys,
       COUNT(DISTINCT CASE WHEN o.customer_id IS NOT NULL AND c.customer_id IS NULL THEN o.customer_id END)
           AS distinct_orphans
FROM silver_orders o LEFT JOIN silver_customers c ON o.customer_id = c.customer_id
UNION ALL
SELECT 'product_id', COUNT(*), COUNT(*) FILTER (WHERE o.product_id IS NULL),
       COUNT(*) FILTER (WHERE o.product_id IS NOT NULL AND p.product_id IS NULL),
       COUNT(DISTINCT CASE WHEN o.product_id IS NOT NULL AND p.product_id IS NULL THEN o.product_id END)
FROM silver_orders o LEFT JOIN silver_products p ON o.product_id = p.product_id
UNION ALL
SELECT 'region_id', COUNT(*), COUNT(*) FILTER (WHERE o.region_id IS NULL),
       COUNT(*) FILTER (WHERE o.region_id IS NOT NULL AND r.region_id IS NULL),
       COUNT(DISTINCT CASE WHEN o.region_id IS NOT NULL AND r.region_id IS NULL THEN o.region_id END)
FROM silver_orders o LEFT JOIN silver_regions r ON o.region_id = r.region_id
