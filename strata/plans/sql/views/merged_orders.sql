-- Orders after merging the later delivery: latest version per order over both deliveries.
SELECT order_id, customer_id, product_id, region_id, quantity, amount, order_date, status, channel,
       note, updated_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_at DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
                 region_id DESC NULLS LAST, quantity DESC NULLS LAST, amount DESC NULLS LAST,
                 order_date DESC NULLS LAST, status DESC NULLS LAST, channel DESC NULLS LAST,
                 note DESC NULLS LAST) AS rn
    FROM (SELECT * FROM clean_orders UNION ALL SELECT * FROM clean_order_updates) both_deliveries) ranked
WHERE rn = 1
