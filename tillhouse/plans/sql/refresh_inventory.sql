WITH products AS (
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
)
SELECT product_key, country, region, state, city, postal_code,
       strftime(count_date, '%Y%m%d')::INT AS date_id,
       quantity_on_hand, quantity_on_hand::BIGINT - quantity_reserved AS quantity_available
FROM raw_inventory i
JOIN raw_products USING (product_id) JOIN products USING (product_key)
JOIN places USING (location_id) JOIN addresses USING (address)
WHERE year(count_date) BETWEEN 2023 AND 2025
  AND quantity_on_hand IS NOT NULL AND i.created_at IS NOT NULL AND i.updated_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_key, address, count_date ORDER BY i.updated_at DESC, inventory_id DESC) = 1
