WITH keyed(table_name, column_name, key_value, whole_row) AS (
    SELECT 'raw_customers', unnest(['customer_id', 'customer_key', 'email']),
           unnest([customer_id::VARCHAR, customer_key, email]), to_json(t) FROM raw_customers t
    UNION ALL
    SELECT 'raw_products', unnest(['product_id', 'product_key']),
           unnest([product_id::VARCHAR, product_key]), to_json(t) FROM raw_products t
    UNION ALL
    SELECT 'raw_locations', 'location_id', location_id::VARCHAR, to_json(t) FROM raw_locations t
    UNION ALL
    SELECT 'raw_transactions', unnest(['transaction_id', 'transaction_key']),
           unnest([transaction_id::VARCHAR, transaction_key]), to_json(t) FROM raw_transactions t
    UNION ALL
    SELECT 'raw_transaction_items', 'transaction_item_id', transaction_item_id::VARCHAR, to_json(t)
    FROM raw_transaction_items t
)
SELECT table_name, column_name, key_value,
       count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
