WITH runs(run, since) AS (
    VALUES (1, TIMESTAMP '0001-01-01'), (2, '2025-07-01'), (3, '2025-12-31'), (4, '2026-01-01')
), parents AS (
    SELECT 'dim_customer' AS table_name, customer_id AS id, customer_key AS key, created_at,
           updated_at, received_at,
           greatest(length(customer_key) - 50, length(first_name) - 100, length(last_name) - 100,
                    length(email) - 255, length(phone) - 20) <= 0 AS fits
    FROM raw_customers
    UNION ALL SELECT 'dim_product', product_id, product_key, created_at, updated_at, received_at,
           product_name IS NOT NULL AND unit_price >= 0 AND coalesce(cost_price, 0) >= 0
           AND greatest(length(product_key) - 50, length(product_name) - 255, length(category) - 100,
                        length(subcategory) - 100, length(brand) - 100, length(supplier) - 100) <= 0
    FROM raw_products
    UNION ALL SELECT 'dim_location', location_id,
           to_json([country, region, state, city, postal_code])::VARCHAR,
           created_at, updated_at, received_at,
           greatest(0, length(postal_code) - 20, length(country) - 100, length(region) - 100,
                    length(state) - 100, length(city) - 100) = 0
    FROM raw_locations
), versions AS (
    SELECT *, fits AND key IS NOT NULL AND created_at IS NOT NULL AND updated_at IS NOT NULL AS sound,
           min(if(sound, run, 99)) OVER (PARTITION BY table_name, key) AS first_run,
           greatest(run, first_run) AS usable
    FROM parents ASOF JOIN runs ON received_at >= since
), orders AS (
    SELECT transaction_id, total_amount, greatest(
        t.run, if(customer_id IS NULL, 1, coalesce(c.usable, 99)),
        if(location_id IS NULL, 1, coalesce(l.usable, 99))) AS loads
    FROM (FROM raw_transactions ASOF JOIN runs ON received_at >= since) t
    LEFT JOIN versions c ON c.table_name = 'dim_customer' AND c.id = customer_id
    LEFT JOIN versions l ON l.table_name = 'dim_location' AND l.id = location_id
    WHERE transaction_key IS NOT NULL AND total_amount IS NOT NULL
      AND year(t.created_at) BETWEEN 2023 AND 2025
      AND greatest(length(transaction_key), length(payment_method), length(channel)) <= 50
    QUALIFY row_number() OVER (
        PARTITION BY transaction_key ORDER BY loads, t.received_at, transaction_id) = 1
), facts AS (
    SELECT 'fact_transaction' AS table_name, loads, total_amount AS amount FROM orders
    UNION ALL SELECT 'fact_transaction_item', greatest(loads, usable), line_total
    FROM (SELECT DISTINCT * FROM raw_transaction_items) i JOIN orders USING (transaction_id)
    JOIN versions ON table_name = 'dim_product' AND id = product_id
    WHERE quantity > 0 AND unit_price >= 0 AND line_total IS NOT NULL AND i.created_at IS NOT NULL
), stored AS (
    SELECT runs.run, table_name, first_run = runs.run AS is_new, NULL::DECIMAL(22, 2) AS amount,
           v.run = runs.run AND NOT is_new AND table_name != 'dim_location' AS is_updated
    FROM runs JOIN versions v ON sound AND v.run <= runs.run
    QUALIFY row_number() OVER (
        PARTITION BY runs.run, table_name, key ORDER BY updated_at DESC, id DESC) = 1
    UNION ALL SELECT run, table_name, loads = run, amount, false FROM runs JOIN facts ON loads <= run
), reported AS (
    SELECT run, unnest(['dim_customer', 'dim_product', 'dim_location', 'fact_transaction',
                        'fact_transaction_item']) AS table_name
    FROM runs
)
SELECT run AS run_number, table_name, count(is_new) AS row_count,
       count(*) FILTER (is_new) AS inserted, count(*) FILTER (is_updated) AS updated,
       sum(amount)::DECIMAL(22, 2) AS amount
FROM reported LEFT JOIN stored USING (run, table_name)
GROUP BY ALL
