WITH latest AS (
    SELECT *, min(received_at) OVER (PARTITION BY product_key) >= '2025-01-01' AS is_new
    FROM raw_products
    WHERE product_key IS NOT NULL AND product_name IS NOT NULL
      AND created_at IS NOT NULL AND updated_at IS NOT NULL
      AND unit_price >= 0 AND coalesce(cost_price, 0) >= 0
      AND greatest(length(product_key) - 50, length(product_name) - 255, length(category) - 100,
                   length(subcategory) - 100, length(brand) - 100, length(supplier) - 100) <= 0
    QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY updated_at DESC, product_id DESC) = 1
)
SELECT product_key, row_number() OVER (ORDER BY is_new, product_key) AS product_sk,
       product_name, description, category, subcategory, brand, supplier, unit_price, cost_price,
       created_at, updated_at, is_active,
       CASE WHEN is_new THEN 'inserted'
            WHEN received_at >= '2025-01-01' THEN 'updated'
            ELSE 'unchanged' END AS last_change
FROM latest
