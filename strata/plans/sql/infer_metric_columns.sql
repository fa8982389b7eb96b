-- The first present amount-like and date-like column of the orders feed, in preference order.
WITH cols AS (SELECT column_name FROM information_schema.columns WHERE table_name = 'raw_orders'),
amounts(c, p) AS (VALUES ('amount', 1), ('total_amount', 2), ('revenue', 3), ('order_amount', 4), ('quantity', 5)),
dates(c, p) AS (VALUES ('order_date', 1), ('date', 2), ('created_at', 3), ('order_ts', 4))
SELECT (SELECT c FROM amounts WHERE c IN (SELECT column_name FROM cols) ORDER BY p LIMIT 1) AS amount_column,
       (SELECT c FROM dates WHERE c IN (SELECT column_name FROM cols) ORDER BY p LIMIT 1) AS date_column
