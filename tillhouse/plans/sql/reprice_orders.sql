WITH priced AS (
    SELECT transaction_id,
           p.unit_price::DECIMAL(22, 2) * quantity AS gross,
           round(gross * 0.10, 2) AS discount,
           gross - discount AS total,
           round(total * 0.08, 2) AS tax
    FROM (SELECT DISTINCT * FROM raw_transaction_items) JOIN raw_products p USING (product_id)
    WHERE transaction_id IS NOT NULL AND quantity > 0 AND p.unit_price >= 0
)
SELECT transaction_id,
       count(*) AS line_count,
       sum(total)::DECIMAL(22, 2) AS total_amount,
       sum(discount)::DECIMAL(22, 2) AS discount_amount,
       sum(tax)::DECIMAL(22, 2) AS tax_amount
FROM priced
GROUP BY transaction_id
