SELECT year(t.created_at)::INT AS year, quarter(t.created_at)::INT AS quarter,
       dayofweek(t.created_at) IN (0, 6) AS is_weekend,
       coalesce(country, 'unknown') AS country, coalesce(category, 'unknown') AS category,
       count(DISTINCT transaction_id) AS order_count, count(*) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(line_total), 0)::DECIMAL(22, 2) AS revenue
FROM (SELECT DISTINCT * FROM raw_transaction_items)
JOIN (SELECT DISTINCT * FROM raw_transactions) t USING (transaction_id)
LEFT JOIN raw_locations USING (location_id)
LEFT JOIN raw_products USING (product_id)
WHERE year(t.created_at) BETWEEN 2023 AND 2025
GROUP BY 1, 2, 3, 4, 5
