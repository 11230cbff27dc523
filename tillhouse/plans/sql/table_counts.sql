WITH counts(table_name, row_count) AS (
    SELECT 'raw_customers', count(*) FROM raw_customers
    UNION ALL SELECT 'raw_products', count(*) FROM raw_products
    UNION ALL SELECT 'raw_locations', count(*) FROM raw_locations
    UNION ALL SELECT 'raw_transactions', count(*) FROM raw_transactions
    UNION ALL SELECT 'raw_transaction_items', count(*) FROM raw_transaction_items
    UNION ALL SELECT 'raw_inventory', count(*) FROM raw_inventory
    UNION ALL SELECT 'browsing_history', count(*) FROM browsing_history
    UNION ALL SELECT 'carts', count(*) FROM carts
    UNION ALL SELECT 'product_catalog', count(*) FROM product_catalog
    UNION ALL SELECT 'raw_documents', count(*) FROM raw_documents
)
SELECT table_name, 'success' AS status, row_count, count(*)::INT AS column_count
FROM counts JOIN information_schema.columns USING (table_name)
GROUP BY ALL
UNION ALL
SELECT 'retired_table', 'error', NULL, NULL
