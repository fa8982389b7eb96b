-- The orders feed's columns against its declared schema, with Spark's type names.
WITH found AS (
    SELECT column_name,
           CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                          WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                          WHEN 'DATE' THEN 'date' WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(data_type) END AS found_type,
           ordinal_position AS pos
    FROM information_schema.columns WHERE table_name = 'raw_orders'),
declared(column_name, declared_type, pos) AS (VALUES
    ('order_id', 'bigint', 1), ('customer_id', 'string', 2), ('product_id', 'string', 3), ('region_id', 'int', 4),
    ('quantity', 'int', 5), ('amount', 'string', 6), ('order_date', 'string', 7), ('status', 'string', 8),
    ('channel', 'string', 9), ('note', 'string', 10), ('updated_at', 'timestamp', 11))
SELECT COALESCE(d.column_name, f.column_name) AS column_name, d.declared_type, f.found_type,
       CASE WHEN f.column_name IS NULL THEN 'missing' WHEN d.column_name IS NULL THEN 'extra'
            WHEN d.declared_type = f.found_type THEN 'ok' ELSE 'type_changed' END AS status
FROM declared d FULL OUTER JOIN found f ON d.column_name = f.column_name
