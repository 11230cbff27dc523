SELECT customer_id, customer_key, first_name, last_name, email, created_at
FROM raw_customers
WHERE is_active
