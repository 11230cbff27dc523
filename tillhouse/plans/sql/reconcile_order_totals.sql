WITH lines AS (
    SELECT transaction_id, count(*) AS n, sum(line_total) AS total,
           sum(discount_amount) AS discount, sum(tax_amount) AS tax
    FROM (SELECT DISTINCT * FROM raw_transaction_items)
    WHERE transaction_id IS NOT NULL
    GROUP BY transaction_id
)
SELECT transaction_id,
       CASE WHEN h.transaction_id IS NULL THEN 'no_header'
            WHEN n IS NULL THEN 'no_lines'
            ELSE 'mismatch' END AS problem,
       coalesce(n, 0) AS line_count,
       (coalesce(total_amount, 0) - coalesce(total, 0))::DECIMAL(22, 2) AS total_difference,
       (coalesce(discount_amount, 0) - coalesce(discount, 0))::DECIMAL(22, 2) AS discount_difference,
       (coalesce(tax_amount, 0) - coalesce(tax, 0))::DECIMAL(22, 2) AS tax_difference
FROM (SELECT DISTINCT * FROM raw_transactions) h FULL JOIN lines USING (transaction_id)
WHERE problem <> 'mismatch' OR total_difference <> 0 OR discount_difference <> 0 OR tax_difference <> 0
