WITH latest AS (
    SELECT * FROM raw_products
    WHERE product_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_key ORDER BY updated_at DESC NULLS LAST, product_id DESC) = 1
), sales AS (
    SELECT product_key, sum(quantity) AS units, sum(line_total) AS amount
    FROM (SELECT DISTINCT * FROM raw_transaction_items) JOIN raw_products USING (product_id)
    WHERE quantity > 0
    GROUP BY product_key
), seen AS (
    SELECT product_key, count(DISTINCT view_id) AS times FROM browsing_history GROUP BY product_key
), rated AS (
    SELECT product_key, count(*) AS ratings, avg(rating) AS avg_rating
    FROM (SELECT product_key, unnest(reviews, recursive := true) FROM product_catalog)
    WHERE rating BETWEEN 1 AND 5
    GROUP BY product_key
)
SELECT product_key, category,
       coalesce(units, 0)::BIGINT AS units_sold,
       coalesce(amount, 0)::DECIMAL(22, 2) AS revenue,
       (revenue - units_sold * cost_price)::DECIMAL(22, 2) AS profit,
       coalesce(times, 0) AS view_count,
       coalesce(ratings, 0) AS review_count,
       avg_rating,
       rank() OVER (PARTITION BY category ORDER BY units_sold DESC) AS popularity_rank
FROM latest
LEFT JOIN sales USING (product_key)
LEFT JOIN seen USING (product_key)
LEFT JOIN rated USING (product_key)
