SELECT customer_key,
       row_number() OVER (PARTITION BY customer_key ORDER BY max(viewed_at) DESC, product_key)::INT
           AS position,
       product_key,
       max(viewed_at) AS last_viewed_at,
       count(DISTINCT view_id) AS view_count
FROM browsing_history
GROUP BY customer_key, product_key
QUALIFY position <= 5
