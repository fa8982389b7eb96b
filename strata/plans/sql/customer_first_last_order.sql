-- First and last order day, active days, orders and span per customer.
SELECT customer_id, min(day) AS first_order_date, max(day) AS last_order_date,
       COUNT(DISTINCT day) AS active_days, COUNT(*) AS orders,
       CAST(date_diff('day', min(day), max(day)) AS INTEGER) AS span_days
FROM order_facts WHERE customer_id IS NOT NULL AND day IS NOT NULL GROUP BY customer_id
