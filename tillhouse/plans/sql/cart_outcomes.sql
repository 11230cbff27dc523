WITH headers AS (
    SELECT transaction_key, total_amount FROM raw_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_key ORDER BY received_at, transaction_id) = 1
), worth AS (
    SELECT cart_id, sum(quantity * TRY_CAST(price_at_add::VARCHAR AS DECIMAL(22, 2))) AS amount
    FROM (SELECT cart_id, unnest(cart_items, recursive := true) FROM carts)
    WHERE quantity > 0
    GROUP BY cart_id
)
SELECT cart_id, customer_key,
       CASE WHEN status = 'active' AND coalesce(last_activity, created_at) < '2025-12-25' THEN 'stale'
            WHEN status = 'converted' AND h.transaction_key IS NULL THEN 'unconfirmed'
            ELSE status END AS outcome,
       coalesce(len(cart_items), 0)::INT AS item_count,
       coalesce(amount, 0)::DECIMAL(22, 2) AS cart_value,
       total_amount AS order_amount
FROM carts
LEFT JOIN worth USING (cart_id)
LEFT JOIN headers h ON h.transaction_key = if(status = 'converted', conversion_info.transaction_key, NULL)
