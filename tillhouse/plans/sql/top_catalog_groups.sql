WITH named AS (
    SELECT 'category' AS dimension, category AS name FROM raw_products
    UNION ALL
    SELECT 'brand', brand FROM raw_products
)
SELECT dimension,
       row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, name)::INT AS position,
       name,
       count(*) AS product_count
FROM named
WHERE name IS NOT NULL
GROUP BY dimension, name
QUALIFY position <= 10
