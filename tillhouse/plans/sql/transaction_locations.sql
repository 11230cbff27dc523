SELECT transaction_id, total_amount, t.created_at, country, region, state, city, postal_code
FROM raw_transactions t JOIN raw_locations USING (location_id)
