WITH sums AS (
    SELECT transaction_id, sum(line_total) AS line_sum
    FROM (SELECT DISTINCT * FROM raw_transaction_items)
    GROUP BY transaction_id
)
SELECT transaction_id,
       coalesce(nullif(regexp_replace(
           translate(regexp_replace(COLUMNS('^(payment_method|channel)$'), '^ +| +$', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[ -]+', '_', 'g'), ''), 'unknown') AS "\1",
       coalesce(t.total_amount, line_sum)::DECIMAL(22, 2) AS total_amount,
       t.total_amount IS NULL AND line_sum IS NOT NULL AS total_imputed,
       coalesce(discount_amount, 0) AS discount_amount,
       coalesce(tax_amount, 0) AS tax_amount,
       coalesce(shipping_amount, 0) AS shipping_amount,
       coalesce(is_return, false) AS is_return,
       created_at::DATE AS sale_date,
       strftime(created_at, '%Y-%m') AS month,
       dayname(created_at) AS weekday,
       hour(created_at)::INT AS hour
FROM (SELECT DISTINCT * FROM raw_transactions) t LEFT JOIN sums USING (transaction_id)
