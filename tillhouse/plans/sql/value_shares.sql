WITH cells(attribute, value) AS (
    SELECT 'is_active', is_active::VARCHAR FROM raw_customers
    UNION ALL SELECT 'payment_method', payment_method FROM raw_transactions
    UNION ALL SELECT 'channel', channel FROM raw_transactions
)
SELECT attribute, value,
       count(*) AS row_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY attribute) AS percent,
       row_number() OVER (PARTITION BY attribute ORDER BY count(*) DESC, value)::INT AS position
FROM cells
WHERE value IS NOT NULL
GROUP BY attribute, value
