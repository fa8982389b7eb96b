-- Latest customer version per stored key, ties by the remaining columns, greatest first.
SELECT customer_id, name, email, country, segment, address, created_at, updated_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY updated_at DESC NULLS LAST, name DESC NULLS LAST, email DESC NULLS LAST,
                 country DESC NULLS LAST, segment DESC NULLS LAST, address DESC NULLS LAST,
                 created_at DESC NULLS LAST) AS rn
    FROM raw_customers) ranked
WHERE rn = 1
