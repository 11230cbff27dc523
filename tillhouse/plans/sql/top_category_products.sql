SELECT product_id, product_key, product_name, category, unit_price
FROM raw_products
WHERE category IN (
    SELECT category FROM raw_products WHERE category IS NOT NULL
    GROUP BY category ORDER BY count(*) DESC, category LIMIT 5)
