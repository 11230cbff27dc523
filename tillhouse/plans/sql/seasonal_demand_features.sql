WITH sold AS (
    SELECT category, i.created_at::DATE AS sale_date, sum(quantity) AS quantity
    FROM (SELECT DISTINCT * FROM raw_transaction_items) i JOIN raw_products USING (product_id)
    WHERE quantity > 0 AND year(i.created_at) IN (2024, 2025) AND category IS NOT NULL
    GROUP BY ALL
), every_day AS (
    SELECT category, DATE '2024-01-01' + range::INT AS sale_date
    FROM (SELECT DISTINCT category FROM sold), range(731)
)
SELECT category, sale_date,
       coalesce(quantity, 0)::BIGINT AS units,
       lag(units, 7) OVER by_day AS units_lag_7,
       lag(units, 364) OVER by_day AS units_lag_364,
       CASE WHEN sale_date >= '2024-01-29'
            THEN avg(units) OVER (by_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END
           AS mean_prior_28,
       dayofweek(sale_date)::INT AS day_of_week,
       month(sale_date)::INT AS month_number,
       day_of_week IN (0, 6) AS is_weekend
FROM every_day LEFT JOIN sold USING (category, sale_date)
WINDOW by_day AS (PARTITION BY category ORDER BY sale_date)
