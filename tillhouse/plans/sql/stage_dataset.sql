SELECT transaction_key, t.created_at AS transaction_date, customer_key,
       country, region, state, city, postal_code,
       total_amount, discount_amount, tax_amount, shipping_amount, payment_method, channel, is_return,
       'file_import' AS source, '20260101000000' AS batch_id,
       TIMESTAMP '2026-01-01' AS processed_at
FROM raw_transactions t
LEFT JOIN raw_customers USING (customer_id)
LEFT JOIN raw_locations USING (location_id)
WHERE transaction_key IS NOT NULL
