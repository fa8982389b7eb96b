-- After a full refresh: gold revenue per region id, as computed from the raw feeds.
SELECT region_id AS region, SUM(amt) AS revenue FROM enriched_facts GROUP BY region_id
