-- Recency, frequency and monetary value per customer as of 2026-01-01.
SELECT customer_id, max(day) AS last_order_date,
       CAST(date_diff('day', max(day), DATE '2026-01-01') AS INTEGER) AS recency_days,
       COUNT(*) AS frequency, SUM(amt) AS monetary
FROM order_facts WHERE customer_id IS NOT NULL AND day IS NOT NULL GROUP BY customer_id
