-- Cleaned products: latest version per product_id.
SELECT product_id, name, brand, category, list_price, updated_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY product_id
        ORDER BY updated_at DESC NULLS LAST, name DESC NULLS LAST, brand DESC NULLS LAST,
                 category DESC NULLS LAST, list_price DESC NULLS LAST) AS rn
    FROM (
        SELECT NULLIF(trim(product_id, ' '), '') AS product_id, NULLIF(trim(name, ' '), '') AS name,
               NULLIF(trim(brand, ' '), '') AS brand, NULLIF(trim(category, ' '), '') AS category,
               list_price, updated_at
        FROM raw_products) cleaned) ranked
WHERE rn = 1
