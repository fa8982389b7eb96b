-- Product pairs bought by one customer on one day, in at least two such baskets (guest account aside).
WITH items AS (
    SELECT DISTINCT customer_id, day, product_id FROM order_facts
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND day IS NOT NULL
      AND customer_id <> 'C0000000000')
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS baskets,
       COUNT(DISTINCT a.customer_id) AS customers
FROM items a JOIN items b
  ON a.customer_id = b.customer_id AND a.day = b.day AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id
HAVING COUNT(*) >= 2
