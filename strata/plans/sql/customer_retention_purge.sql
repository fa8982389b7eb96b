-- Silver customers with the personal data of those inactive since before 2024 erased.
WITH active AS (
    SELECT customer_id FROM order_facts WHERE customer_id IS NOT NULL AND (day IS NULL OR day >= DATE '2024-01-01')),
marked AS (
    SELECT *, customer_id IS NOT NULL AND created_at::TIMESTAMP < TIMESTAMP '2024-01-01'
              AND customer_id NOT IN (SELECT customer_id FROM active) AS erased
    FROM silver_customers)
SELECT customer_id, CASE WHEN NOT erased THEN name END AS name, CASE WHEN NOT erased THEN email END AS email, country, segment,
       CASE WHEN NOT erased THEN address END AS address, created_at, updated_at, erased
FROM marked
