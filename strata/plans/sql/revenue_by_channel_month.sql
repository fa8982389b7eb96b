-- Monthly orders and revenue per sales channel.
SELECT channel, CAST(date_trunc('month', day) AS DATE) AS month, COUNT(*) AS order_count, SUM(amt) AS revenue
FROM order_facts GROUP BY channel, CAST(date_trunc('month', day) AS DATE)
