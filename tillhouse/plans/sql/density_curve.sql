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
), numbers AS (
    SELECT series, value / 10000 AS v FROM scaled WHERE value IS NOT NULL
), grid AS (
    SELECT series, min(v) AS low, max(v) - min(v) AS width,
           stddev_samp(v) * pow(count(*), -0.2) AS bandwidth, unnest(range(200))::INT AS point
    FROM numbers GROUP BY series HAVING min(v) < max(v)
), curve AS (
    SELECT series, point, low + point * width / 199 AS x,
           sum(exp(-0.5 * pow((low + point * width / 199 - v) / bandwidth, 2))
               / (bandwidth * sqrt(2 * pi())) * width / if(series = 'basket', 20, 30)) AS raw_height
    FROM grid JOIN numbers USING (series)
    GROUP BY ALL
)
SELECT series, point, x, if(raw_height < 0.000001, 0, raw_height) AS height FROM curve
