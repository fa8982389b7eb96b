-- Orders and revenue to date per customer.
SELECT customer_id, COUNT(*) AS order_count, SUM(amt) AS total_revenue
FROM enriched_facts GROUP BY customer_id
