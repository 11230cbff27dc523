SELECT transaction_key, transaction_id, customer_key,
       strftime(t.created_at, '%Y%m%d')::INT AS date_id,
       total_amount, channel, t.created_at, t.received_at
FROM raw_transactions t LEFT JOIN raw_customers USING (customer_id)
WHERE transaction_key IS NOT NULL AND total_amount IS NOT NULL AND t.created_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_key ORDER BY t.received_at, transaction_id) = 1
