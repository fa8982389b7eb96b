-- The 20 products with the highest revenue; ties by product_id, NULL last.
SELECT product_id, SUM(amt) AS revenue FROM enriched_facts GROUP BY product_id
ORDER BY revenue DESC NULLS LAST, product_id ASC NULLS LAST LIMIT 20
