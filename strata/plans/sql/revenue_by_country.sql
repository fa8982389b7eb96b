-- Orders, distinct buyers and revenue per upper-case customer country.
SELECT upper(c.country) AS country, COUNT(*) AS order_count, COUNT(DISTINCT o.customer_id) AS customers,
       SUM(o.amt) AS revenue
FROM order_facts o LEFT JOIN silver_customers c ON o.customer_id = c.customer_id
GROUP BY upper(c.country)
