-- Customer ids grouped by chains of shared (trimmed, case-folded) e-mails; cluster id is the group's smallest id.
WITH RECURSIVE rows_ AS (
    SELECT NULLIF(trim(customer_id, ' '), '') AS id, lower(NULLIF(trim(email, ' '), '')) AS email
    FROM raw_customers),
ids AS (SELECT DISTINCT id FROM rows_ WHERE id IS NOT NULL),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM rows_ a JOIN rows_ b ON a.email = b.email
          WHERE a.id IS NOT NULL AND b.id IS NOT NULL AND a.id <> b.id),
reach(id, other) AS (
    SELECT id, id FROM ids
    UNION
    SELECT r.id, l.b FROM reach r JOIN links l ON r.other = l.a),
clusters AS (SELECT id, min(other) AS cluster_id FROM reach GROUP BY id)
SELECT id AS customer_id, cluster_id, COUNT(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clusters
