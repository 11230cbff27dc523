WITH observations AS (
    SELECT category, product_id, date_trunc('month', i.created_at) AS month,
           ln(sum(quantity * i.unit_price)::DOUBLE / sum(quantity)) AS x, ln(sum(quantity)) AS y
    FROM (SELECT DISTINCT * FROM raw_transaction_items) i JOIN raw_products USING (product_id)
    WHERE quantity > 0 AND i.unit_price > 0 AND i.created_at IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
), centred AS (
    SELECT category, product_id, x - avg(x) OVER product AS dx, y - avg(y) OVER product AS dy
    FROM observations
    WINDOW product AS (PARTITION BY product_id)
    QUALIFY count(*) OVER product >= 2
)
SELECT category,
       count(DISTINCT product_id) AS product_count,
       count(*) AS observation_count,
       CASE WHEN sum(dx * dx) >= 1e-9 THEN sum(dx * dy) / sum(dx * dx) END AS elasticity
FROM centred
GROUP BY category
