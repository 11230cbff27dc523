WITH offered(collection_name, source_id, natural_key, created_at, email, is_valid) AS (
    SELECT 'customers', customer_id, customer_key, created_at, email,
           customer_key IS NOT NULL AND created_at IS NOT NULL
    FROM raw_customers
    UNION ALL
    SELECT 'products', product_id, product_key, created_at, NULL,
           product_key IS NOT NULL AND created_at IS NOT NULL AND product_name IS NOT NULL
    FROM raw_products
), keyed AS (
    SELECT *, is_valid AND source_id = min(source_id) OVER (
        PARTITION BY collection_name, is_valid, natural_key) AS owns_key
    FROM offered
)
SELECT collection_name, source_id, natural_key, created_at,
       CASE WHEN NOT is_valid THEN 'invalid'
            WHEN NOT owns_key THEN 'duplicate_key'
            WHEN email IS NOT NULL AND source_id > min(source_id) OVER (PARTITION BY owns_key, email)
                THEN 'duplicate_email'
            ELSE 'inserted' END AS outcome
FROM keyed
