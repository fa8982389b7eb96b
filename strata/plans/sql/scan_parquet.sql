-- The orders feed as stored.
SELECT * FROM raw_orders
