-- The three highest-revenue products per region, ties by product_id.
SELECT region_id, rank, product_id, revenue FROM (
    SELECT region_id, product_id, revenue,
           CAST(row_number() OVER (PARTITION BY region_id ORDER BY revenue DESC, product_id ASC) AS INTEGER) AS rank
    FROM (SELECT region_id, product_id, SUM(amt) AS revenue FROM order_facts
          WHERE product_id IS NOT NULL GROUP BY region_id, product_id) g
    WHERE revenue IS NOT NULL) r
WHERE rank <= 3
