WITH versions AS (
    SELECT * FROM raw_products
    WHERE product_key IS NOT NULL AND product_name IS NOT NULL AND unit_price >= 0
      AND created_at IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY product_id = max(product_id) OVER (PARTITION BY product_key, updated_at)
), applied AS (
    SELECT v.*, (round(abs(unit_price::DOUBLE - coalesce(
        lag(unit_price::DOUBLE) OVER (PARTITION BY product_key ORDER BY v.updated_at),
        c.price.current_price)), 9) <= 0.005) IS NOT TRUE AS is_new_price
    FROM versions v LEFT JOIN product_catalog c USING (product_key)
    WHERE (v.updated_at <= coalesce(c.updated_at, c.created_at)) IS NOT TRUE
), updates AS (
    SELECT *, sum(is_new_price::INT) OVER product AS appended,
           max(if(is_new_price, updated_at, NULL)) OVER product AS last_appended
    FROM applied WINDOW product AS (PARTITION BY product_key)
    QUALIFY updated_at = max(updated_at) OVER product
)
SELECT product_key,
       CASE WHEN c.product_key IS NULL THEN 'inserted'
            WHEN u.product_key IS NULL THEN 'unchanged' ELSE 'updated' END AS outcome,
       coalesce(u.product_name, c.product_name) AS product_name,
       if(u.product_key IS NULL, c.category, u.category) AS category,
       if(u.product_key IS NULL, c.brand, u.brand) AS brand,
       coalesce(unit_price::DOUBLE, price.current_price) AS current_price,
       coalesce(u.updated_at, c.updated_at) AS updated_at,
       (coalesce(len(price.history), 0) + coalesce(appended, 0))::INT AS history_length,
       greatest(list_max([one.effective_date FOR one IN price.history]), last_appended)
           AS last_effective_date,
       coalesce(len(reviews), 0)::INT AS review_count
FROM product_catalog c FULL JOIN updates u USING (product_key)
