WITH products AS (
    SELECT product_id, product_key, dense_rank() OVER (ORDER BY product_key) AS product_sk
    FROM raw_products WHERE product_key IS NOT NULL
), places AS (
    SELECT * EXCLUDE (created_at, updated_at), dense_rank() OVER (
        ORDER BY country NULLS FIRST, region NULLS FIRST, state NULLS FIRST, city NULLS FIRST,
                 postal_code NULLS FIRST) AS location_sk
    FROM raw_locations
)
SELECT inventory_id, product_sk, location_sk, strftime(count_date, '%Y%m%d')::INT AS date_id,
       product_key, country, region, state, city, postal_code, quantity_on_hand, quantity_reserved,
       quantity_on_hand::BIGINT - quantity_reserved AS quantity_available,
       reorder_point, reorder_quantity, updated_at
FROM raw_inventory JOIN products USING (product_id) JOIN places USING (location_id)
WHERE year(count_date) BETWEEN 2023 AND 2025
  AND quantity_on_hand IS NOT NULL AND created_at IS NOT NULL AND updated_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_sk, location_sk, count_date ORDER BY updated_at DESC, inventory_id DESC) = 1
