WITH buyers AS (
    SELECT customer_key,
           count(*) AS orders,
           count(*) FILTER (is_return) AS returned,
           coalesce(sum(total_amount), 0) AS spend,
           (DATE '2026-01-01' - max(t.created_at)::DATE)::INT AS recency_days
    FROM (SELECT DISTINCT * FROM raw_transactions) t JOIN raw_customers USING (customer_id)
    WHERE year(t.created_at) IN (2024, 2025) AND customer_key IS NOT NULL
    GROUP BY customer_key
), scored AS (
    SELECT *,
           1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r,
           1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS f,
           1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS m
    FROM buyers
)
SELECT customer_key,
       coalesce(orders, 0) AS order_count,
       coalesce(returned, 0) AS return_count,
       coalesce(spend, 0)::DECIMAL(22, 2) AS total_spend,
       recency_days, r::INT AS r_score, f::INT AS f_score, m::INT AS m_score,
       (SELECT count(DISTINCT view_id) FROM browsing_history v
        WHERE v.customer_key = c.customer_key) AS view_count,
       (SELECT count(*) FROM carts
        WHERE carts.customer_key = c.customer_key AND status = 'abandoned') AS abandoned_carts
FROM (SELECT DISTINCT customer_key FROM raw_customers WHERE customer_key IS NOT NULL) c
LEFT JOIN scored USING (customer_key)
