WITH headers AS (
    SELECT DISTINCT transaction_id, transaction_key,
           first(created_at) OVER (PARTITION BY transaction_key ORDER BY received_at, transaction_id)
               AS ordered_at
    FROM raw_transactions
), judged AS (
    SELECT transaction_item_id, transaction_key, product_key, quantity, line_total, ordered_at,
           CASE WHEN quantity IS NULL OR i.unit_price IS NULL OR line_total IS NULL
                     OR i.created_at IS NULL THEN 'missing_value'
                WHEN quantity <= 0 THEN 'bad_quantity'
                WHEN i.unit_price < 0 THEN 'negative_price'
                WHEN transaction_key IS NULL THEN 'unknown_transaction'
                WHEN product_key IS NULL THEN 'unknown_product'
                ELSE 'loaded' END AS outcome
    FROM (SELECT DISTINCT * FROM raw_transaction_items) i
    LEFT JOIN headers USING (transaction_id)
    LEFT JOIN raw_products USING (product_id)
)
SELECT transaction_item_id,
       if(outcome = 'loaded',
          row_number() OVER (PARTITION BY outcome
                             ORDER BY ordered_at NULLS FIRST, transaction_key, transaction_item_id),
          NULL) AS item_sk,
       transaction_key, product_key, quantity, line_total, outcome
FROM judged
