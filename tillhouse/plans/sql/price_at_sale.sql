WITH entries AS (
    SELECT product_key, unnest(price.history) AS entry, generate_subscripts(price.history, 1) AS place
    FROM product_catalog
), prices AS (
    SELECT product_key, place, entry.effective_date,
           TRY_CAST(entry.price::VARCHAR AS DECIMAL(12, 2)) AS list_price
    FROM entries WHERE isfinite(entry.price)
)
SELECT transaction_item_id, p.product_key, i.unit_price, effective_date, list_price,
       (i.unit_price - list_price)::DECIMAL(12, 2) AS price_difference
FROM raw_transaction_items i
LEFT JOIN raw_products p USING (product_id)
LEFT JOIN prices ON prices.product_key = p.product_key AND effective_date <= i.created_at
QUALIFY row_number() OVER (
    PARTITION BY transaction_item_id ORDER BY effective_date DESC, place DESC) = 1
