WITH latest AS (
    SELECT *, min(received_at) OVER (PARTITION BY customer_key) >= '2025-01-01' AS is_new
    FROM raw_customers
    WHERE customer_key IS NOT NULL AND created_at IS NOT NULL AND updated_at IS NOT NULL
      AND greatest(length(customer_key) - 50, length(first_name) - 100, length(last_name) - 100,
                   length(email) - 255, length(phone) - 20) <= 0
    QUALIFY row_number() OVER (
        PARTITION BY customer_key ORDER BY updated_at DESC, customer_id DESC) = 1
)
SELECT customer_key, row_number() OVER (ORDER BY is_new, customer_key) AS customer_sk,
       first_name, last_name, email, phone, created_at, updated_at, is_active,
       CASE WHEN is_new THEN 'inserted'
            WHEN received_at >= '2025-01-01' THEN 'updated'
            ELSE 'unchanged' END AS last_change,
       count(email) OVER (PARTITION BY email) > 1 AS email_shared
FROM latest
