SELECT transaction_id, count(*) AS line_count
FROM raw_transaction_items
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
