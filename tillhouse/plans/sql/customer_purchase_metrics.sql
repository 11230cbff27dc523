SELECT customer_id,
       count(*) AS transaction_count,
       coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS total_spend,
       (100 * total_spend)::BIGINT / (100 * transaction_count) AS avg_transaction_value,
       min(created_at) AS first_purchase,
       max(created_at) AS last_purchase,
       (DATE '2026-01-01' - first_purchase::DATE)::INT AS days_since_first_purchase,
       (DATE '2026-01-01' - last_purchase::DATE)::INT AS days_since_last_purchase,
       ((epoch_us(last_purchase) - epoch_us(first_purchase)) // 86400000000)::INT
           AS purchase_timespan,
       purchase_timespan / transaction_count AS purchase_frequency
FROM raw_transactions
WHERE customer_id IS NOT NULL
GROUP BY customer_id
