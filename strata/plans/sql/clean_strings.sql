-- Every text column of the customers feed trimmed of spaces, blanks NULL.
SELECT NULLIF(trim(customer_id, ' '), '') AS customer_id, NULLIF(trim(name, ' '), '') AS name,
       NULLIF(trim(email, ' '), '') AS email, NULLIF(trim(country, ' '), '') AS country,
       NULLIF(trim(segment, ' '), '') AS segment, NULLIF(trim(address, ' '), '') AS address,
       created_at, updated_at
FROM raw_customers
