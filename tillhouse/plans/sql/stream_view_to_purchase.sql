SELECT DISTINCT transaction_id, view_id, customer_key, product_key,
       (epoch_us(t.created_at) - epoch_us(viewed_at)) // 1000000 AS seconds_before
FROM raw_transactions t
JOIN raw_customers USING (customer_id)
JOIN browsing_history v USING (customer_key)
WHERE t.received_at BETWEEN t.created_at AND t.created_at + INTERVAL 24 HOURS
  AND v.received_at BETWEEN viewed_at AND viewed_at + INTERVAL 24 HOURS
  AND t.created_at BETWEEN viewed_at AND viewed_at + INTERVAL 1 HOUR
