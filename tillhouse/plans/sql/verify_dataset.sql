WITH texts AS (
    SELECT 'raw_customers' AS entity, COLUMNS(*)::VARCHAR FROM raw_customers
    UNION ALL BY NAME SELECT 'raw_products' AS entity, COLUMNS(*)::VARCHAR FROM raw_products
    UNION ALL BY NAME SELECT 'raw_locations' AS entity, COLUMNS(*)::VARCHAR FROM raw_locations
    UNION ALL BY NAME SELECT 'raw_transactions' AS entity, COLUMNS(*)::VARCHAR FROM raw_transactions
    UNION ALL BY NAME
    SELECT 'raw_transaction_items' AS entity, COLUMNS(*)::VARCHAR FROM raw_transaction_items
), cells AS (
    FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE entity)))
), declared AS (
    SELECT table_name AS entity, column_name, ordinal_position = 1 AS is_id
    FROM information_schema.columns
    WHERE table_name IN ('raw_customers', 'raw_products', 'raw_locations', 'raw_transactions',
                         'raw_transaction_items')
), parents AS (
    SELECT DISTINCT column_name, value, true AS has_parent
    FROM cells JOIN declared USING (entity, column_name) WHERE is_id
), checks AS (
    SELECT entity, column_name, unnest([
        if(is_id OR column_name LIKE '%key' OR column_name IN (
            'created_at', 'updated_at', 'product_name', 'unit_price', 'total_amount', 'quantity',
            'line_total'), 'not_null', NULL),
        if(is_id OR column_name LIKE '%key' OR column_name = 'email', 'unique', NULL),
        if(NOT is_id AND column_name IN ('customer_id', 'transaction_id', 'product_id'),
           'reference', NULL),
        if(column_name = 'quantity', 'positive', NULL),
        if(entity = 'raw_transactions' AND column_name LIKE '%amount', 'non_negative', NULL)
    ]) AS check_name
    FROM declared
), findings AS (
    SELECT entity, check_name, column_name,
           if(check_name = 'non_negative', 'warning', 'error') AS severity,
           CASE check_name
               WHEN 'not_null' THEN count(cells.entity) - count(value)
               WHEN 'unique' THEN count(value) - count(DISTINCT value)
               WHEN 'reference' THEN count(cells.entity) - count(has_parent)
               WHEN 'positive' THEN count(*) FILTER (TRY_CAST(value AS DOUBLE) <= 0)
               ELSE count(*) FILTER (TRY_CAST(value AS DOUBLE) < 0)
           END AS offending,
           count(cells.entity) AS record_count
    FROM checks
    LEFT JOIN cells USING (entity, column_name)
    LEFT JOIN parents USING (column_name, value)
    WHERE check_name IS NOT NULL
    GROUP BY entity, check_name, column_name
)
SELECT *,
       bool_and(severity = 'warning' OR offending = 0) OVER (PARTITION BY entity) AS entity_passed,
       bool_and(severity = 'warning' OR offending = 0) OVER () AS run_passed
FROM findings
