-- Cleaned customers: text trimmed of spaces, blanks NULL, latest version per customer_id.
SELECT customer_id, name, email, country, segment, address, created_at, updated_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY updated_at DESC NULLS LAST, name DESC NULLS LAST, email DESC NULLS LAST,
                 country DESC NULLS LAST, segment DESC NULLS LAST, address DESC NULLS LAST,
                 created_at DESC NULLS LAST) AS rn
    FROM (
        SELECT NULLIF(trim(customer_id, ' '), '') AS customer_id, NULLIF(trim(name, ' '), '') AS name,
               NULLIF(trim(email, ' '), '') AS email, NULLIF(trim(country, ' '), '') AS country,
               NULLIF(trim(segment, ' '), '') AS segment, NULLIF(trim(address, ' '), '') AS address,
               created_at, updated_at
        FROM raw_customers) cleaned) ranked
WHERE rn = 1
