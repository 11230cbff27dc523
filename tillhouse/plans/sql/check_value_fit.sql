WITH texts AS (
    SELECT 'raw_customers' AS table_name, customer_id AS row_id,
           customer_key, first_name, last_name, email, phone FROM raw_customers
    UNION ALL BY NAME
    SELECT 'raw_products' AS table_name, product_id AS row_id,
           product_key, product_name, category, subcategory, brand, supplier FROM raw_products
    UNION ALL BY NAME
    SELECT 'raw_locations' AS table_name, location_id AS row_id,
           country, region, state, city, postal_code FROM raw_locations
    UNION ALL BY NAME
    SELECT 'raw_transactions' AS table_name, transaction_id AS row_id,
           transaction_key, payment_method, channel FROM raw_transactions
)
SELECT DISTINCT table_name, row_id, column_name,
       length(value)::INT AS actual_length,
       CASE WHEN column_name IN ('phone', 'postal_code') THEN 20
            WHEN column_name LIKE '%key' OR column_name IN ('payment_method', 'channel') THEN 50
            WHEN column_name IN ('email', 'product_name') THEN 255
            ELSE 100 END AS max_length,
       column_name = 'phone' AND actual_length <= 50 AS fits_staging
FROM texts UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_id))))
WHERE actual_length > max_length
