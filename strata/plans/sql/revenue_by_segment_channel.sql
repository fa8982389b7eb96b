-- Orders, revenue and average order value per lower-case segment and channel.
SELECT lower(c.segment) AS segment, o.channel, COUNT(*) AS order_count, SUM(o.amt) AS revenue,
       CASE WHEN COUNT(o.amt) > 0 THEN CAST(SUM(o.amt) AS DOUBLE) / COUNT(o.amt) END AS avg_order_value
FROM order_facts o LEFT JOIN silver_customers c ON o.customer_id = c.customer_id
GROUP BY lower(c.segment), o.channel
