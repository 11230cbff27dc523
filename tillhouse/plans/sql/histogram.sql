WITH buyers AS (
    SELECT count(*) AS orders, coalesce(sum(total_amount), 0) AS spend
    FROM raw_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id
), sold AS (
    SELECT (100 * coalesce(sum(line_total), 0))::HUGEINT AS revenue,
           revenue - coalesce(sum(quantity), 0) * (100 * cost_price)::HUGEINT AS profit
    FROM raw_transaction_items JOIN raw_products USING (product_id)
    GROUP BY product_id, cost_price
), scaled(series, value) AS (
    -- Whole ten-thousandths keep the arithmetic exact.
    SELECT 'price', (10000 * unit_price)::HUGEINT FROM raw_products
    UNION ALL SELECT 'amount', (10000 * total_amount)::HUGEINT FROM raw_transactions
    UNION ALL SELECT 'basket', 10000 * count(*) FROM raw_transaction_items
              WHERE transaction_id IS NOT NULL GROUP BY transaction_id
    UNION ALL SELECT 'orders', 10000 * orders FROM buyers
    UNION ALL SELECT 'spend', (10000 * spend)::HUGEINT FROM buyers
    UNION ALL SELECT 'margin',
                     sign(profit * revenue) * ((20000 * abs(profit) + abs(revenue)) // abs(2 * revenue))
              FROM sold WHERE revenue <> 0
), spans AS (
    SELECT series, if(series = 'basket', 20, 30) AS bins,
           if(min(value) = max(value), 5000, 0) AS padding,
           min(value) - padding AS low, max(value) - min(value) + 2 * padding AS width
    FROM scaled WHERE value IS NOT NULL GROUP BY series
), counts AS (
    SELECT series, least(((value - low) * bins) // width + 1, bins) AS bin, count(*) AS n
    FROM scaled JOIN spans USING (series) WHERE value IS NOT NULL GROUP BY ALL
)
SELECT series, bin::INT AS bin,
       (low * bins + width * (bin - 1)) / (10000 * bins) AS lower_edge,
       (low * bins + width * bin) / (10000 * bins) AS upper_edge,
       coalesce(n, 0) AS value_count
FROM (SELECT *, unnest(range(1, bins + 1)) AS bin FROM spans) LEFT JOIN counts USING (series, bin)
