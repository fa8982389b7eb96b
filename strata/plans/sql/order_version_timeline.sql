-- Per order, distinct versions over both deliveries with first and last status and time.
WITH v AS (
    SELECT DISTINCT order_id, updated_at, lower(trim(status, ' ')) AS status FROM raw_orders
    UNION
    SELECT DISTINCT order_id, updated_at, lower(trim(status, ' ')) AS status FROM raw_order_updates)
SELECT order_id, COUNT(*) AS versions, min(updated_at) AS first_ts, max(updated_at) AS last_ts,
       arg_min(status, (updated_at, status)) AS first_status,
       arg_min(status, (-epoch_us(updated_at), status)) AS last_status
FROM v GROUP BY order_id
