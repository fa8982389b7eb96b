-- The orders feed with the amount text read as a double.
SELECT order_id, customer_id, product_id, region_id, quantity, TRY_CAST(trim(amount) AS DOUBLE) AS amount,
       order_date, status, channel, note, updated_at
FROM raw_orders
