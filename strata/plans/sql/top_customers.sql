-- The 100 customers with the highest revenue, ranked, with their names.
SELECT CAST(row_number() OVER (ORDER BY t.revenue DESC, t.customer_id ASC) AS INTEGER) AS rank,
       t.customer_id, c.name, t.order_count, t.revenue
FROM (SELECT customer_id, COUNT(*) AS order_count, SUM(amt) AS revenue FROM order_facts
      WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING SUM(amt) IS NOT NULL
      ORDER BY revenue DESC, customer_id ASC LIMIT 100) t
LEFT JOIN silver_customers c ON t.customer_id = c.customer_id
