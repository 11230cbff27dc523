WITH texts AS (
    SELECT 'raw_customers' AS table_name, COLUMNS(*)::VARCHAR FROM raw_customers
    UNION ALL BY NAME SELECT 'raw_products' AS table_name, COLUMNS(*)::VARCHAR FROM raw_products
    UNION ALL BY NAME SELECT 'raw_locations' AS table_name, COLUMNS(*)::VARCHAR FROM raw_locations
    UNION ALL BY NAME
    SELECT 'raw_transactions' AS table_name, COLUMNS(*)::VARCHAR FROM raw_transactions
), counts AS (
    SELECT table_name, column_name, value, count(*) AS n
    FROM texts UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
    GROUP BY ALL
)
SELECT table_name, column_name,
       coalesce(sum(n), 0)::BIGINT AS value_count,
       count(n) AS distinct_count,
       first(value ORDER BY n DESC, value) AS top_value,
       max(n) AS top_count
FROM information_schema.columns LEFT JOIN counts USING (table_name, column_name)
WHERE table_name IN ('raw_customers', 'raw_products', 'raw_locations', 'raw_transactions')
  AND data_type IN ('VARCHAR', 'BOOLEAN')
GROUP BY ALL
