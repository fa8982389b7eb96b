-- The orders feed files matched by the pattern.
SELECT * FROM raw_orders
