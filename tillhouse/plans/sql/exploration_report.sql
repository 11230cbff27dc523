WITH cells AS (
    SELECT unnest(['product', 'category', 'brand']) AS finding,
           unnest([product_id::VARCHAR, category, brand]) AS label,
           line_total AS value
    FROM raw_transaction_items LEFT JOIN raw_products USING (product_id)
    UNION ALL
    SELECT unnest(['customer', 'country', 'payment_method', 'channel', 'month', 'weekday', 'hour']),
           unnest([customer_id::VARCHAR, country, payment_method, channel,
                   strftime(t.created_at, '%Y-%m'), dayname(t.created_at),
                   hour(t.created_at)::VARCHAR]),
           total_amount
    FROM raw_transactions t LEFT JOIN raw_locations USING (location_id)
)
SELECT finding, label,
       coalesce(sum(value), 0)::DECIMAL(22, 2) AS amount,
       count(*) AS row_count,
       count(*) OVER (PARTITION BY finding) AS group_count
FROM cells
WHERE label IS NOT NULL
GROUP BY finding, label
QUALIFY row_number() OVER (PARTITION BY finding ORDER BY amount DESC, label) = 1
