-- Tracked columns that differ between consecutive customer versions.
WITH pairs AS (
    SELECT n.customer_id, n.updated_at AS changed_at,
           o.name AS o_name, n.name AS n_name, o.email AS o_email, n.email AS n_email,
           o.country AS o_country, n.country AS n_country, o.segment AS o_segment, n.segment AS n_segment,
           o.address AS o_address, n.address AS n_address
    FROM customer_versions n JOIN customer_versions o
      ON o.customer_id = n.customer_id AND o.version + 1 = n.version)
SELECT customer_id, changed_at, 'name' AS column_name, o_name AS old_value, n_name AS new_value
  FROM pairs WHERE o_name IS DISTINCT FROM n_name
UNION ALL SELECT customer_id, changed_at, 'email', o_email, n_email FROM pairs WHERE o_email IS DISTINCT FROM n_email
UNION ALL SELECT customer_id, changed_at, 'country', o_country, n_country FROM pairs WHERE o_country IS DISTINCT FROM n_country
UNION ALL SELECT customer_id, changed_at, 'segment', o_segment, n_segment FROM pairs WHERE o_segment IS DISTINCT FROM n_segment
UNION ALL SELECT customer_id, changed_at, 'address', o_address, n_address FROM pairs WHERE o_address IS DISTINCT FROM n_address
