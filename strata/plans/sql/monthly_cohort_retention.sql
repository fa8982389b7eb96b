-- Share of each first-order month's customers ordering k months later.
WITH active AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', day) AS DATE) AS month
    FROM order_facts WHERE customer_id IS NOT NULL AND day IS NOT NULL),
tagged AS (
    SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM active),
counts AS (
    SELECT cohort_month,
           CAST((year(month) * 12 + month(month)) - (year(cohort_month) * 12 + month(cohort_month)) AS INTEGER)
               AS month_offset,
           COUNT(*) AS active_customers
    FROM tagged GROUP BY 1, 2)
SELECT c.cohort_month, c.month_offset, s.active_customers AS cohort_size, c.active_customers,
       c.active_customers / s.active_customers AS retention
FROM counts c JOIN counts s ON s.cohort_month = c.cohort_month AND s.month_offset = 0
