WITH counts(check_name, actual_count, expected) AS (
    SELECT 'num_customers', count(*), 1500 FROM raw_customers
    UNION ALL SELECT 'num_products', count(*), 500 FROM raw_products
    UNION ALL SELECT 'num_locations', count(*), 390 FROM raw_locations
), checks AS (
    SELECT check_name, actual_count,
           abs(actual_count - expected) <= greatest(5, 0.05 * expected) AS passed
    FROM counts
    UNION ALL BY NAME
    SELECT 'price_range' AS check_name, min(unit_price) AS min_price, max(unit_price) AS max_price,
           coalesce(min_price >= 5 AND max_price <= 500, false) AS passed
    FROM raw_products
    UNION ALL BY NAME
    SELECT 'transaction_date_range' AS check_name,
           min(created_at) AS earliest, max(created_at) AS latest,
           coalesce(earliest >= '2024-01-01' AND latest <= '2025-12-31', false) AS passed
    FROM raw_transactions
)
SELECT check_name, actual_count, min_price, max_price, earliest, latest, passed,
       bool_and(passed) OVER () AS all_passed
FROM checks
