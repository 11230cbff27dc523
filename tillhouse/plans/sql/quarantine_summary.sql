WITH parents AS (
    SELECT 'raw_customers' AS table_name, customer_id AS id, customer_key AS key, CASE
        WHEN customer_key IS NULL OR created_at IS NULL OR updated_at IS NULL THEN 'missing_value'
        WHEN greatest(length(customer_key) - 50, length(first_name) - 100, length(last_name) - 100,
                      length(email) - 255, length(phone) - 20) > 0 THEN 'too_long' END AS fault
    FROM raw_customers
    UNION ALL SELECT 'raw_products', product_id, product_key, CASE
        WHEN product_key IS NULL OR product_name IS NULL OR unit_price IS NULL
          OR created_at IS NULL OR updated_at IS NULL THEN 'missing_value'
        WHEN least(unit_price, cost_price) < 0 THEN 'negative_price'
        WHEN greatest(length(product_key) - 50, length(product_name) - 255, length(category) - 100,
                      length(subcategory) - 100, length(brand) - 100, length(supplier) - 100) > 0
            THEN 'too_long' END
    FROM raw_products
    UNION ALL
    SELECT 'raw_locations', location_id, to_json([country, region, state, city, postal_code])::VARCHAR,
        CASE WHEN created_at IS NULL OR updated_at IS NULL THEN 'missing_value'
        WHEN greatest(length(postal_code) - 20, length(country) - 100, length(region) - 100,
                      length(state) - 100, length(city) - 100) > 0 THEN 'too_long' END
    FROM raw_locations
), dimensions AS (
    SELECT table_name, id, bool_or(fault IS NULL) OVER (PARTITION BY table_name, key) AS resolves,
           coalesce(fault, if(row_number() OVER (PARTITION BY table_name, key, fault) = 1,
                              'loaded', 'merged')) AS outcome
    FROM parents
), screened AS (
    SELECT *, CASE
        WHEN transaction_key IS NULL OR total_amount IS NULL OR created_at IS NULL THEN 'missing_value'
        WHEN greatest(length(transaction_key), length(payment_method), length(channel)) > 50
            THEN 'too_long'
        WHEN year(created_at) NOT BETWEEN 2023 AND 2025 THEN 'outside_calendar'
        WHEN customer_id IS NOT NULL AND customer_id NOT IN (
            SELECT id FROM dimensions WHERE resolves AND table_name = 'raw_customers')
            THEN 'unknown_customer'
        WHEN location_id IS NOT NULL AND location_id NOT IN (
            SELECT id FROM dimensions WHERE resolves AND table_name = 'raw_locations')
            THEN 'unknown_location' END AS fault
    FROM (SELECT DISTINCT * FROM raw_transactions)
), orders AS (
    SELECT transaction_id, coalesce(fault, if(row_number() OVER (
        PARTITION BY transaction_key, fault ORDER BY received_at, transaction_id) = 1,
        'loaded', 'duplicate_key')) AS outcome
    FROM screened
), outcomes AS (
    SELECT table_name, outcome FROM dimensions
    UNION ALL SELECT 'raw_transactions',
        if(row_number() OVER (PARTITION BY transaction_id) > 1, 'redelivered', outcome)
    FROM raw_transactions JOIN orders USING (transaction_id)
    UNION ALL SELECT 'raw_transaction_items', CASE
        WHEN row_number() OVER (PARTITION BY transaction_item_id) > 1 THEN 'redelivered'
        WHEN quantity IS NULL OR unit_price IS NULL OR line_total IS NULL OR created_at IS NULL
            THEN 'missing_value'
        WHEN quantity <= 0 THEN 'bad_quantity'
        WHEN unit_price < 0 THEN 'negative_price'
        WHEN orders.outcome IS DISTINCT FROM 'loaded' THEN 'unknown_transaction'
        WHEN resolves IS NOT TRUE THEN 'unknown_product'
        ELSE 'loaded' END
    FROM raw_transaction_items LEFT JOIN orders USING (transaction_id)
    LEFT JOIN dimensions ON table_name = 'raw_products' AND id = product_id
)
SELECT table_name, outcome, count(*) AS row_count,
       (sum(count(*)) OVER (PARTITION BY table_name))::BIGINT AS extract_rows
FROM outcomes
GROUP BY table_name, outcome
