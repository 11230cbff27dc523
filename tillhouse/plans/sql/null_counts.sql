WITH wide AS (
    SELECT 'raw_customers' AS table_name, count(*) - count(COLUMNS('(.*)')) AS "\1"
    FROM raw_customers
    UNION ALL BY NAME
    SELECT 'raw_products' AS table_name, count(*) - count(COLUMNS('(.*)')) AS "\1"
    FROM raw_products
    UNION ALL BY NAME
    SELECT 'raw_locations' AS table_name, count(*) - count(COLUMNS('(.*)')) AS "\1"
    FROM raw_locations
    UNION ALL BY NAME
    SELECT 'raw_transactions' AS table_name, count(*) - count(COLUMNS('(.*)')) AS "\1"
    FROM raw_transactions
    UNION ALL BY NAME
    SELECT 'raw_transaction_items' AS table_name, count(*) - count(COLUMNS('(.*)')) AS "\1"
    FROM raw_transaction_items
    UNION ALL BY NAME
    SELECT 'raw_inventory' AS table_name, count(*) - count(COLUMNS('(.*)')) AS "\1"
    FROM raw_inventory
    UNION ALL BY NAME
    SELECT 'browsing_history' AS table_name, count(*) - count(COLUMNS('(.*)')) AS "\1"
    FROM browsing_history
    UNION ALL BY NAME
    SELECT 'carts' AS table_name, count(*) - count(COLUMNS('(.*)')) AS "\1"
    FROM carts
    UNION ALL BY NAME
    SELECT 'product_catalog' AS table_name, count(*) - count(COLUMNS('(.*)')) AS "\1"
    FROM product_catalog
    UNION ALL BY NAME
    SELECT 'raw_documents' AS table_name, count(*) - count(COLUMNS('(.*)')) AS "\1"
    FROM raw_documents
)
SELECT table_name, column_name, null_count
FROM wide UNPIVOT (null_count FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
WHERE null_count > 0
