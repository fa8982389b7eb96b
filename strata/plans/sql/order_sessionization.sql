-- Customer shopping sessions separated by more than seven days without an order.
WITH daily AS (
    SELECT customer_id, day, COUNT(*) AS n, SUM(amt) AS revenue FROM order_facts
    WHERE customer_id IS NOT NULL AND day IS NOT NULL GROUP BY customer_id, day),
starts AS (
    SELECT *, CASE WHEN lag(day) OVER (PARTITION BY customer_id ORDER BY day) IS NULL
                     OR date_diff('day', lag(day) OVER (PARTITION BY customer_id ORDER BY day), day) > 7
                   THEN 1 ELSE 0 END AS is_new
    FROM daily),
numbered AS (
    SELECT *, CAST(SUM(is_new) OVER (PARTITION BY customer_id ORDER BY day ROWS UNBOUNDED PRECEDING) AS INTEGER)
              AS session
    FROM starts)
SELECT customer_id, session, min(day) AS start_date, max(day) AS end_date, COUNT(*) AS active_days,
       SUM(n) AS orders, SUM(revenue) AS revenue
FROM numbered GROUP BY customer_id, session
