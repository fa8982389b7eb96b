-- Enriched orders with the parsed amount and order day.
SELECT *, TRY_CAST(amount AS DECIMAL(18,2)) AS amt,
       CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(order_date AS DATE) END AS day
FROM orders_enriched
