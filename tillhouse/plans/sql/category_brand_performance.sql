WITH named AS (
    SELECT product_id, 'category' AS dimension, category AS name FROM raw_products
    UNION ALL
    SELECT product_id, 'brand', brand FROM raw_products
)
SELECT dimension, name,
       count(*) AS times_sold,
       coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       coalesce(sum(line_total), 0)::DECIMAL(22, 2) AS total_revenue,
       row_number() OVER (PARTITION BY dimension ORDER BY total_revenue DESC, name)::INT
           AS revenue_rank,
       revenue_rank <= 10 AS top_ten
FROM raw_transaction_items JOIN named USING (product_id)
WHERE name IS NOT NULL
GROUP BY dimension, name
