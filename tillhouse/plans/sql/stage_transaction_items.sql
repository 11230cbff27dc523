SELECT transaction_key, product_key, quantity, i.unit_price, discount_amount, tax_amount, line_total,
       'file_import' AS source, '20260101000000' AS batch_id,
       TIMESTAMP '2026-01-01' AS processed_at
FROM raw_transaction_items i
JOIN (SELECT DISTINCT transaction_id, transaction_key FROM raw_transactions) USING (transaction_id)
JOIN raw_products USING (product_id)
WHERE transaction_key IS NOT NULL AND product_key IS NOT NULL
