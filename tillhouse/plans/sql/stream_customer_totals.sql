SELECT customer_id,
       count(*) AS order_count,
       coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS total_spend,
       min(created_at) AS first_purchase,
       max(created_at) AS last_purchase,
       (list(channel ORDER BY created_at, transaction_id) FILTER (created_at IS NOT NULL))[-1]
           AS last_channel
FROM (SELECT DISTINCT * FROM raw_transactions)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
