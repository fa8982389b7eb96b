-- Status changes between consecutive versions of each order over both deliveries.
WITH v AS (
    SELECT DISTINCT order_id, updated_at, lower(trim(status, ' ')) AS status FROM raw_orders
    UNION
    SELECT DISTINCT order_id, updated_at, lower(trim(status, ' ')) AS status FROM raw_order_updates),
steps AS (
    SELECT order_id, lag(status) OVER (PARTITION BY order_id ORDER BY updated_at, status) AS from_status,
           status AS to_status
    FROM v)
SELECT from_status, to_status, COUNT(*) AS transitions, COUNT(DISTINCT order_id) AS orders
FROM steps WHERE from_status IS NOT NULL AND from_status IS DISTINCT FROM to_status
GROUP BY from_status, to_status
