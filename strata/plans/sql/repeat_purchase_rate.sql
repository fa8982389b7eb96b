-- Share of buying customers (cancelled orders aside) with two or more orders.
WITH per AS (
    SELECT customer_id, COUNT(*) AS n FROM order_facts
    WHERE customer_id IS NOT NULL AND NOT COALESCE(lower(status) = 'cancelled', FALSE)
    GROUP BY customer_id)
SELECT COUNT(*) AS customers, COUNT(*) FILTER (WHERE n >= 2) AS repeat_customers,
       CASE WHEN COUNT(*) > 0 THEN COUNT(*) FILTER (WHERE n >= 2) / COUNT(*) END AS repeat_rate
FROM per
