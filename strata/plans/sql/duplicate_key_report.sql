-- Repeated rows and repeated (trimmed) business keys per raw feed.
SELECT 'raw_customers' AS table_name, COUNT(*) AS rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM raw_customers)) AS exact_copies,
       COUNT(DISTINCT COALESCE(CAST(NULLIF(trim(customer_id, ' '), '') AS VARCHAR), '<null>')) AS distinct_keys,
       COUNT(*) - COUNT(DISTINCT COALESCE(CAST(NULLIF(trim(customer_id, ' '), '') AS VARCHAR), '<null>')) AS surplus_keys,
       (SELECT COUNT(*) FROM (SELECT NULLIF(trim(customer_id, ' '), '') AS k FROM (SELECT DISTINCT * FROM raw_customers) GROUP BY 1 HAVING COUNT(*) >= 2))
           AS versioned_keys
FROM raw_customers
UNION ALL
SELECT 'raw_products' AS table_name, COUNT(*) AS rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM raw_products)) AS exact_copies,
       COUNT(DISTINCT COALESCE(CAST(NULLIF(trim(product_id, ' '), '') AS VARCHAR), '<null>')) AS distinct_keys,
       COUNT(*) - COUNT(DISTINCT COALESCE(CAST(NULLIF(trim(product_id, ' '), '') AS VARCHAR), '<null>')) AS surplus_keys,
       (SELECT COUNT(*) FROM (SELECT NULLIF(trim(product_id, ' '), '') AS k FROM (SELECT DISTINCT * FROM raw_products) GROUP BY 1 HAVING COUNT(*) >= 2))
           AS versioned_keys
FROM raw_products
UNION ALL
SELECT 'raw_regions' AS table_name, COUNT(*) AS rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM raw_regions)) AS exact_copies,
       COUNT(DISTINCT COALESCE(CAST(region_id AS VARCHAR), '<null>')) AS distinct_keys,
       COUNT(*) - COUNT(DISTINCT COALESCE(CAST(region_id AS VARCHAR), '<null>')) AS surplus_keys,
       (SELECT COUNT(*) FROM (SELECT region_id AS k FROM (SELECT DISTINCT * FROM raw_regions) GROUP BY 1 HAVING COUNT(*) >= 2))
           AS versioned_keys
FROM raw_regions
UNION ALL
SELECT 'raw_orders' AS table_name, COUNT(*) AS rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM raw_orders)) AS exact_copies,
       COUNT(DISTINCT COALESCE(CAST(order_id AS VARCHAR), '<null>')) AS distinct_keys,
       COUNT(*) - COUNT(DISTINCT COALESCE(CAST(order_id AS VARCHAR), '<null>')) AS surplus_keys,
       (SELECT COUNT(*) FROM (SELECT order_id AS k FROM (SELECT DISTINCT * FROM raw_orders) GROUP BY 1 HAVING COUNT(*) >= 2))
           AS versioned_keys
FROM raw_orders
UNION ALL
SELECT 'raw_order_updates' AS table_name, COUNT(*) AS rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM raw_order_updates)) AS exact_copies,
       COUNT(DISTINCT COALESCE(CAST(order_id AS VARCHAR), '<null>')) AS distinct_keys,
       COUNT(*) - COUNT(DISTINCT COALESCE(CAST(order_id AS VARCHAR), '<null>')) AS surplus_keys,
       (SELECT COUNT(*) FROM (SELECT order_id AS k FROM (SELECT DISTINCT * FROM raw_order_updates) GROUP BY 1 HAVING COUNT(*) >= 2))
           AS versioned_keys
FROM raw_order_updates
