WITH links(child_table, column_name, child_id, is_null, is_known) AS (
    SELECT 'raw_transactions', 'customer_id', transaction_id, customer_id IS NULL,
           customer_id IN (SELECT customer_id FROM raw_customers) FROM raw_transactions
    UNION ALL
    SELECT 'raw_transactions', 'location_id', transaction_id, location_id IS NULL,
           location_id IN (SELECT location_id FROM raw_locations) FROM raw_transactions
    UNION ALL
    SELECT 'raw_transactions', 'created_at', transaction_id, created_at IS NULL,
           year(created_at) BETWEEN 2023 AND 2025 FROM raw_transactions
    UNION ALL
    SELECT 'raw_transaction_items', 'transaction_id', transaction_item_id, transaction_id IS NULL,
           transaction_id IN (SELECT transaction_id FROM raw_transactions) FROM raw_transaction_items
    UNION ALL
    SELECT 'raw_transaction_items', 'product_id', transaction_item_id, product_id IS NULL,
           product_id IN (SELECT product_id FROM raw_products) FROM raw_transaction_items
    UNION ALL
    SELECT 'raw_inventory', 'product_id', inventory_id, product_id IS NULL,
           product_id IN (SELECT product_id FROM raw_products) FROM raw_inventory
    UNION ALL
    SELECT 'raw_inventory', 'location_id', inventory_id, location_id IS NULL,
           location_id IN (SELECT location_id FROM raw_locations) FROM raw_inventory
    UNION ALL
    SELECT 'raw_inventory', 'count_date', inventory_id, count_date IS NULL,
           year(count_date) BETWEEN 2023 AND 2025 FROM raw_inventory
)
SELECT child_table, column_name, child_id, if(is_null, 'null', 'unknown') AS reason,
       count(*) AS copies
FROM links
WHERE is_null OR NOT is_known
GROUP BY ALL
