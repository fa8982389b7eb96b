-- Cleaned regions: latest version per region_id.
SELECT region_id, region_name, updated_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY region_id ORDER BY updated_at DESC NULLS LAST, region_name DESC NULLS LAST) AS rn
    FROM (SELECT region_id, NULLIF(trim(region_name, ' '), '') AS region_name, updated_at
          FROM raw_regions) cleaned) ranked
WHERE rn = 1
