SELECT * FROM silver_regions
