WITH texts AS (
    SELECT 'raw_customers' AS table_name, COLUMNS(*)::VARCHAR FROM raw_customers
    UNION ALL BY NAME SELECT 'raw_products' AS table_name, COLUMNS(*)::VARCHAR FROM raw_products
    UNION ALL BY NAME SELECT 'raw_locations' AS table_name, COLUMNS(*)::VARCHAR FROM raw_locations
    UNION ALL BY NAME
    SELECT 'raw_transactions' AS table_name, COLUMNS(*)::VARCHAR FROM raw_transactions
    UNION ALL BY NAME
    SELECT 'raw_transaction_items' AS table_name, COLUMNS(*)::VARCHAR FROM raw_transaction_items
), counts AS (
    SELECT table_name, column_name, value, count(*) AS n
    FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
    GROUP BY ALL
)
SELECT table_name, column_name, ordinal_position::INT AS position,
       CASE WHEN data_type LIKE '%INT%' THEN 'integer'
            WHEN data_type LIKE 'DECIMAL%' THEN 'decimal'
            WHEN data_type = 'VARCHAR' THEN 'text'
            ELSE lower(data_type) END AS type_family,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count,
       CASE WHEN data_type IN ('VARCHAR', 'BOOLEAN') AND count(value) < 10
            THEN string_agg(value, '|' ORDER BY value) END AS value_list
FROM information_schema.columns LEFT JOIN counts USING (table_name, column_name)
WHERE table_name IN ('raw_customers', 'raw_products', 'raw_locations', 'raw_transactions',
                     'raw_transaction_items')
GROUP BY table_name, column_name, ordinal_position, data_type
