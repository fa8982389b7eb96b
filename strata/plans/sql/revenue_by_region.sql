-- Revenue per region id of the enriched orders.
SELECT region_id AS region, SUM(amt) AS revenue FROM enriched_facts GROUP BY region_id
