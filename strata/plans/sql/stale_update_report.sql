-- Rows of the later delivery not newer than the first delivery's latest for the order.
SELECT u.order_id, u.updated_at AS update_ts, c.current_ts, lower(trim(u.status, ' ')) AS status
FROM raw_order_updates u
JOIN (SELECT order_id, max(updated_at) AS current_ts FROM raw_orders GROUP BY order_id) c
  ON u.order_id = c.order_id
WHERE u.updated_at <= c.current_ts
