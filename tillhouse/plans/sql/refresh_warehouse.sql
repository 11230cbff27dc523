WITH customers AS (
    SELECT DISTINCT customer_key FROM raw_customers
    WHERE customer_key IS NOT NULL AND created_at IS NOT NULL AND updated_at IS NOT NULL
      AND greatest(length(customer_key) - 50, length(first_name) - 100, length(last_name) - 100,
                   length(email) - 255, length(phone) - 20) <= 0
), products AS (
    SELECT DISTINCT product_key FROM raw_products
    WHERE product_key IS NOT NULL AND product_name IS NOT NULL
      AND created_at IS NOT NULL AND updated_at IS NOT NULL
      AND unit_price >= 0 AND coalesce(cost_price, 0) >= 0
      AND greatest(length(product_key) - 50, length(product_name) - 255, length(category) - 100,
                   length(subcategory) - 100, length(brand) - 100, length(supplier) - 100) <= 0
), places AS (
    SELECT *, to_json([country, region, state, city, postal_code]) AS address FROM raw_locations
), addresses AS (
    SELECT DISTINCT address FROM places
    WHERE created_at IS NOT NULL AND updated_at IS NOT NULL
      AND greatest(0, length(postal_code) - 20, length(country) - 100, length(region) - 100,
                   length(state) - 100, length(city) - 100) = 0
), orders AS (
    SELECT * FROM raw_transactions
    WHERE transaction_key IS NOT NULL AND total_amount IS NOT NULL
      AND year(created_at) BETWEEN 2023 AND 2025
      AND greatest(length(transaction_key), length(payment_method), length(channel)) <= 50
      AND (customer_id IS NULL OR customer_id IN (
          SELECT customer_id FROM raw_customers JOIN customers USING (customer_key)))
      AND (location_id IS NULL OR location_id IN (
          SELECT location_id FROM places JOIN addresses USING (address)))
    QUALIFY row_number() OVER (PARTITION BY transaction_key ORDER BY received_at, transaction_id) = 1
), lines AS (
    SELECT DISTINCT * FROM raw_transaction_items
    WHERE quantity > 0 AND unit_price >= 0 AND line_total IS NOT NULL AND created_at IS NOT NULL
      AND transaction_id IN (SELECT transaction_id FROM orders)
      AND product_id IN (SELECT product_id FROM raw_products JOIN products USING (product_key))
)
SELECT 'dim_customer' AS table_name, count(*) AS row_count, NULL::DECIMAL(22, 2) AS amount
FROM customers
UNION ALL SELECT 'dim_product', count(*), NULL FROM products
UNION ALL SELECT 'dim_location', count(*), NULL FROM addresses
UNION ALL SELECT 'dim_date', DATE '2026-01-01' - DATE '2023-01-01', NULL
UNION ALL SELECT 'fact_transaction', count(*), sum(total_amount)::DECIMAL(22, 2) FROM orders
UNION ALL SELECT 'fact_transaction_item', count(*), sum(line_total)::DECIMAL(22, 2) FROM lines
