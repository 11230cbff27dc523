WITH firsts AS (
    SELECT t.*, customer_key, country, city
    FROM raw_transactions t
    LEFT JOIN raw_customers USING (customer_id)
    LEFT JOIN raw_locations l ON l.location_id = t.location_id
    WHERE transaction_key IS NOT NULL AND total_amount IS NOT NULL
      AND year(t.created_at) BETWEEN 2023 AND 2025
      AND (t.customer_id IS NULL OR customer_key IS NOT NULL)
      AND (t.location_id IS NULL OR l.location_id IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY transaction_key ORDER BY t.received_at, transaction_id) = 1
)
SELECT transaction_key,
       row_number() OVER (ORDER BY received_at >= '2025-01-01', created_at, transaction_key)
           AS transaction_sk,
       customer_key, country, city,
       strftime(created_at, '%Y%m%d')::INT AS date_id,
       strftime(created_at, '%H:%M:%S') AS transaction_time,
       total_amount, discount_amount, tax_amount, shipping_amount,
       payment_method, channel, is_return, created_at
FROM firsts
