-- Type 2 history of customers.
SELECT customer_id, version, name, email, country, segment, address, updated_at AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM customer_versions
