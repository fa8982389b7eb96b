-- Cleaned customer rows with a key, one per (customer_id, updated_at), numbered in time order.
SELECT *, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY updated_at) AS INTEGER) AS version,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to
FROM (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id, updated_at
            ORDER BY name DESC NULLS LAST, email DESC NULLS LAST, country DESC NULLS LAST,
                     segment DESC NULLS LAST, address DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
        FROM (
            SELECT NULLIF(trim(customer_id, ' '), '') AS customer_id, NULLIF(trim(name, ' '), '') AS name,
                   NULLIF(trim(email, ' '), '') AS email, NULLIF(trim(country, ' '), '') AS country,
                   NULLIF(trim(segment, ' '), '') AS segment, NULLIF(trim(address, ' '), '') AS address,
                   created_at, updated_at
            FROM raw_customers) cleaned
        WHERE customer_id IS NOT NULL) ranked
    WHERE rn = 1) collapsed
