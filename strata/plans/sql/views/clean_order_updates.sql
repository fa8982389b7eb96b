-- Every row of the later order delivery, cleaned like the first.
SELECT order_id, NULLIF(trim(customer_id, ' '), '') AS customer_id,
       NULLIF(trim(product_id, ' '), '') AS product_id, region_id, quantity,
       NULLIF(trim(amount, ' '), '') AS amount, NULLIF(trim(order_date, ' '), '') AS order_date,
       NULLIF(trim(status, ' '), '') AS status, NULLIF(trim(channel, ' '), '') AS channel,
       NULLIF(trim(note, ' '), '') AS note, updated_at
FROM raw_order_updates
