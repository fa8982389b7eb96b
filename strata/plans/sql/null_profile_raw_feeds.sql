-- Per raw feed and column: rows, NULLs, blank text, space-padded text and exact distinct values.
SELECT 'raw_customers' AS table_name, 'customer_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("customer_id") AS null_count,
       COUNT(*) FILTER (WHERE trim("customer_id", ' ') = '') AS blank_count, COUNT(*) FILTER (WHERE trim("customer_id", ' ') <> '' AND ("customer_id" LIKE ' %' OR "customer_id" LIKE '% ')) AS padded_count, COUNT(DISTINCT "customer_id") AS distinct_count FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'name' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("name") AS null_count,
       COUNT(*) FILTER (WHERE trim("name", ' ') = '') AS blank_count, COUNT(*) FILTER (WHERE trim("name", ' ') <> '' AND ("name" LIKE ' %' OR "name" LIKE '% ')) AS padded_count, COUNT(DISTINCT "name") AS distinct_count FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'email' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("email") AS null_count,
       COUNT(*) FILTER (WHERE trim("email", ' ') = '') AS blank_count, COUNT(*) FILTER (WHERE trim("email", ' ') <> '' AND ("email" LIKE ' %' OR "email" LIKE '% ')) AS padded_count, COUNT(DISTINCT "email") AS distinct_count FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'country' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("country") AS null_count,
       COUNT(*) FILTER (WHERE trim("country", ' ') = '') AS blank_count, COUNT(*) FILTER (WHERE trim("country", ' ') <> '' AND ("country" LIKE ' %' OR "country" LIKE '% ')) AS padded_count, COUNT(DISTINCT "country") AS distinct_count FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'segment' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("segment") AS null_count,
       COUNT(*) FILTER (WHERE trim("segment", ' ') = '') AS blank_count, COUNT(*) FILTER (WHERE trim("segment", ' ') <> '' AND ("segment" LIKE ' %' OR "segment" LIKE '% ')) AS padded_count, COUNT(DISTINCT "segment") AS distinct_count FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'address' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("address") AS null_count,
       COUNT(*) FILTER (WHERE trim("address", ' ') = '') AS blank_count, COUNT(*) FILTER (WHERE trim("address", ' ') <> '' AND ("address" LIKE ' %' OR "address" LIKE '% ')) AS padded_count, COUNT(DISTINCT "address") AS distinct_count FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'created_at' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("created_at") AS null_count,
       0 AS blank_count, 0 AS padded_count, COUNT(DISTINCT "created_at") AS distinct_count FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'updated_at' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("updated_at") AS null_count,
       0 AS blank_count, 0 AS padded_count, COUNT(DISTINCT "updated_at") AS distinct_count FROM raw_customers
UNION ALL
SELECT 'raw_products' AS table_name, 'product_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("product_id") AS null_count,
       COUNT(*) FILTER (WHERE trim("product_id", ' ') = '') AS blank_count, COUNT(*) FILTER (WHERE trim("product_id", ' ') <> '' AND ("product_id" LIKE ' %' OR "product_id" LIKE '% ')) AS padded_count, COUNT(DISTINCT "product_id") AS distinct_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'name' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("name") AS null_count,
       COUNT(*) FILTER (WHERE trim("name", ' ') = '') AS blank_count, COUNT(*) FILTER (WHERE trim("name", ' ') <> '' AND ("name" LIKE ' %' OR "name" LIKE '% ')) AS padded_count, COUNT(DISTINCT "name") AS distinct_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'brand' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("brand") AS null_count,
       COUNT(*) FILTER (WHERE trim("brand", ' ') = '') AS blank_count, COUNT(*) FILTER (WHERE trim("brand", ' ') <> '' AND ("brand" LIKE ' %' OR "brand" LIKE '% ')) AS padded_count, COUNT(DISTINCT "brand") AS distinct_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'category' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("category") AS null_count,
       COUNT(*) FILTER (WHERE trim("category", ' ') = '') AS blank_count, COUNT(*) FILTER (WHERE trim("category", ' ') <> '' AND ("category" LIKE ' %' OR "category" LIKE '% ')) AS padded_count, COUNT(DISTINCT "category") AS distinct_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'list_price' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("list_price") AS null_count,
       0 AS blank_count, 0 AS padded_count, COUNT(DISTINCT "list_price") AS distinct_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'updated_at' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("updated_at") AS null_count,
       0 AS blank_count, 0 AS padded_count, COUNT(DISTINCT "updated_at") AS distinct_count FROM raw_products
UNION ALL
SELECT 'raw_regions' AS table_name, 'region_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("region_id") AS null_count,
       0 AS blank_count, 0 AS padded_count, COUNT(DISTINCT "region_id") AS distinct_count FROM raw_regions
UNION ALL
SELECT 'raw_regions' AS table_name, 'region_name' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("region_name") AS null_count,
       COUNT(*) FILTER (WHERE trim("region_name", ' ') = '') AS blank_count, COUNT(*) FILTER (WHERE trim("region_name", ' ') <> '' AND ("region_name" LIKE ' %' OR "region_name" LIKE '% ')) AS padded_count, COUNT(DISTINCT "region_name") AS distinct_count FROM raw_regions
UNION ALL
SELECT 'raw_regions' AS table_name, 'updated_at' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("updated_at") AS null_count,
       0 AS blank_count, 0 AS padded_count, COUNT(DISTINCT "updated_at") AS distinct_count FROM raw_regions
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("order_id") AS null_count,
       0 AS blank_count, 0 AS padded_count, COUNT(DISTINCT "order_id") AS distinct_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'customer_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("customer_id") AS null_count,
       COUNT(*) FILTER (WHERE trim("customer_id", ' ') = '') AS blank_count, COUNT(*) FILTER (WHERE trim("customer_id", ' ') <> '' AND ("customer_id" LIKE ' %' OR "customer_id" LIKE '% ')) AS padded_count, COUNT(DISTINCT "customer_id") AS distinct_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'product_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("product_id") AS null_count,
       COUNT(*) FILTER (WHERE trim("product_id", ' ') = '') AS blank_count, COUNT(*) FILTER (WHERE trim("product_id", ' ') <> '' AND ("product_id" LIKE ' %' OR "product_id" LIKE '% ')) AS padded_count, COUNT(DISTINCT "product_id") AS distinct_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'region_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("region_id") AS null_count,
       0 AS blank_count, 0 AS padded_count, COUNT(DISTINCT "region_id") AS distinct_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'quantity' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("quantity") AS null_count,
       0 AS blank_count, 0 AS padded_count, COUNT(DISTINCT "quantity") AS distinct_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'amount' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("amount") AS null_count,
       COUNT(*) FILTER (WHERE trim("amount", ' ') = '') AS blank_count, COUNT(*) FILTER (WHERE trim("amount", ' ') <> '' AND ("amount" LIKE ' %' OR "amount" LIKE '% ')) AS padded_count, COUNT(DISTINCT "amount") AS distinct_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_date' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("order_date") AS null_count,
       COUNT(*) FILTER (WHERE trim("order_date", ' ') = '') AS blank_count, COUNT(*) FILTER (WHERE trim("order_date", ' ') <> '' AND ("order_date" LIKE ' %' OR "order_date" LIKE '% ')) AS padded_count, COUNT(DISTINCT "order_date") AS distinct_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'status' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("status") AS null_count,
       COUNT(*) FILTER (WHERE trim("status", ' ') = '') AS blank_count, COUNT(*) FILTER (WHERE trim("status", ' ') <> '' AND ("status" LIKE ' %' OR "status" LIKE '% ')) AS padded_count, COUNT(DISTINCT "status") AS distinct_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'channel' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("channel") AS null_count,
       COUNT(*) FILTER (WHERE trim("channel", ' ') = '') AS blank_count, COUNT(*) FILTER (WHERE trim("channel", ' ') <> '' AND ("channel" LIKE ' %' OR "channel" LIKE '% ')) AS padded_count, COUNT(DISTINCT "channel") AS distinct_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'note' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("note") AS null_count,
       COUNT(*) FILTER (WHERE trim("note", ' ') = '') AS blank_count, COUNT(*) FILTER (WHERE trim("note", ' ') <> '' AND ("note" LIKE ' %' OR "note" LIKE '% ')) AS padded_count, COUNT(DISTINCT "note") AS distinct_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'updated_at' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("updated_at") AS null_count,
       0 AS blank_count, 0 AS padded_count, COUNT(DISTINCT "updated_at") AS distinct_count FROM raw_orders
UNION ALL
SELECT 'raw_order_updates' AS table_name, 'order_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("order_id") AS null_count,
       0 AS blank_count, 0 AS padded_count, COUNT(DISTINCT "order_id") AS distinct_count FROM raw_order_updates
UNION ALL
SELECT 'raw_order_updates' AS table_name, 'customer_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("customer_id") AS null_count,
       COUNT(*) FILTER (WHERE trim("customer_id", ' ') = '') AS blank_count, COUNT(*) FILTER (WHERE trim("customer_id", ' ') <> '' AND ("customer_id" LIKE ' %' OR "customer_id" LIKE '% ')) AS padded_count, COUNT(DISTINCT "customer_id") AS distinct_count FROM raw_order_updates
UNION ALL
SELECT 'raw_order_updates' AS table_name, 'product_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("product_id") AS null_count,
       COUNT(*) FILTER (WHERE trim("product_id", ' ') = '') AS blank_count, COUNT(*) FILTER (WHERE trim("product_id", ' ') <> '' AND ("product_id" LIKE ' %' OR "product_id" LIKE '% ')) AS padded_count, COUNT(DISTINCT "product_id") AS distinct_count FROM raw_order_updates
UNION ALL
SELECT 'raw_order_updates' AS table_name, 'region_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("region_id") AS null_count,
       0 AS blank_count, 0 AS padded_count, COUNT(DISTINCT "region_id") AS distinct_count FROM raw_order_updates
UNION ALL
SELECT 'raw_order_updates' AS table_name, 'quantity' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("quantity") AS null_count,
       0 AS blank_count, 0 AS padded_count, COUNT(DISTINCT "quantity") AS distinct_count FROM raw_order_updates
UNION ALL
SELECT 'raw_order_updates' AS table_name, 'amount' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("amount") AS null_count,
       COUNT(*) FILTER (WHERE trim("amount", ' ') = '') AS blank_count, COUNT(*) FILTER (WHERE trim("amount", ' ') <> '' AND ("amount" LIKE ' %' OR "amount" LIKE '% ')) AS padded_count, COUNT(DISTINCT "amount") AS distinct_count FROM raw_order_updates
UNION ALL
SELECT 'raw_order_updates' AS table_name, 'order_date' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("order_date") AS null_count,
       COUNT(*) FILTER (WHERE trim("order_date", ' ') = '') AS blank_count, COUNT(*) FILTER (WHERE trim("order_date", ' ') <> '' AND ("order_date" LIKE ' %' OR "order_date" LIKE '% ')) AS padded_count, COUNT(DISTINCT "order_date") AS distinct_count FROM raw_order_updates
UNION ALL
SELECT 'raw_order_updates' AS table_name, 'status' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("status") AS null_count,
       COUNT(*) FILTER (WHERE trim("status", ' ') = '') AS blank_count, COUNT(*) FILTER (WHERE trim("status", ' ') <> '' AND ("status" LIKE ' %' OR "status" LIKE '% ')) AS padded_count, COUNT(DISTINCT "status") AS distinct_count FROM raw_order_updates
UNION ALL
SELECT 'raw_order_updates' AS table_name, 'channel' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("channel") AS null_count,
       COUNT(*) FILTER (WHERE trim("channel", ' ') = '') AS blank_count, COUNT(*) FILTER (WHERE trim("channel", ' ') <> '' AND ("channel" LIKE ' %' OR "channel" LIKE '% ')) AS padded_count, COUNT(DISTINCT "channel") AS distinct_count FROM raw_order_updates
UNION ALL
SELECT 'raw_order_updates' AS table_name, 'note' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("note") AS null_count,
       COUNT(*) FILTER (WHERE trim("note", ' ') = '') AS blank_count, COUNT(*) FILTER (WHERE trim("note", ' ') <> '' AND ("note" LIKE ' %' OR "note" LIKE '% ')) AS padded_count, COUNT(DISTINCT "note") AS distinct_count FROM raw_order_updates
UNION ALL
SELECT 'raw_order_updates' AS table_name, 'updated_at' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("updated_at") AS null_count,
       0 AS blank_count, 0 AS padded_count, COUNT(DISTINCT "updated_at") AS distinct_count FROM raw_order_updates
