-- Each order with the attributes of the last customer and product version before the end of its day.
WITH customer_rows AS (
    SELECT NULLIF(trim(customer_id, ' '), '') AS customer_id, NULLIF(trim(name, ' '), '') AS name,
           NULLIF(trim(email, ' '), '') AS email, NULLIF(trim(country, ' '), '') AS country,
           NULLIF(trim(segment, ' '), '') AS segment, NULLIF(trim(address, ' '), '') AS address, created_at, updated_at
    FROM raw_customers),
product_rows AS (
    SELECT NULLIF(trim(product_id, ' '), '') AS product_id, NULLIF(trim(name, ' '), '') AS name,
           NULLIF(trim(brand, ' '), '') AS brand, NULLIF(trim(category, ' '), '') AS category, list_price, updated_at
    FROM raw_products),
by_customer AS (
    SELECT o.order_id, c.segment, c.country, row_number() OVER (
        PARTITION BY o.order_id
        ORDER BY c.updated_at DESC NULLS LAST, c.name DESC NULLS LAST, c.email DESC NULLS LAST, c.country DESC NULLS LAST,
                 c.segment DESC NULLS LAST, c.address DESC NULLS LAST, c.created_at DESC NULLS LAST) AS rn
    FROM order_facts o JOIN customer_rows c
      ON o.customer_id = c.customer_id AND c.updated_at::TIMESTAMP < o.day + INTERVAL 1 DAY),
by_product AS (
    SELECT o.order_id, p.category, p.list_price, row_number() OVER (
        PARTITION BY o.order_id
        ORDER BY p.updated_at DESC NULLS LAST, p.name DESC NULLS LAST, p.brand DESC NULLS LAST,
                 p.category DESC NULLS LAST, p.list_price DESC NULLS LAST) AS rn
    FROM order_facts o JOIN product_rows p
      ON o.product_id = p.product_id AND p.updated_at::TIMESTAMP < o.day + INTERVAL 1 DAY)
SELECT o.order_id, o.customer_id, o.product_id, o.day AS order_date, c.segment, c.country, p.category, p.list_price
FROM order_facts o
LEFT JOIN by_customer c ON o.order_id = c.order_id AND c.rn = 1
LEFT JOIN by_product p ON o.order_id = p.order_id AND p.rn = 1
