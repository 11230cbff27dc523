WITH largest AS (
    SELECT category FROM raw_products WHERE category IS NOT NULL
    GROUP BY category ORDER BY count(*) DESC, category LIMIT 5
), cents(series, value) AS (
    -- In whole cents, quartiles and fences are exact as doubles.
    SELECT 'price', (100 * unit_price)::BIGINT FROM raw_products
    UNION ALL SELECT 'amount', (100 * total_amount)::BIGINT FROM raw_transactions
    UNION ALL SELECT 'basket', 100 * count(*) FROM raw_transaction_items
              WHERE transaction_id IS NOT NULL GROUP BY transaction_id
    UNION ALL SELECT 'price:' || category, (100 * unit_price)::BIGINT
              FROM raw_products JOIN largest USING (category)
), boxes AS (
    SELECT series, quantile_cont(value, [0.25, 0.5, 0.75]) AS q,
           q[1] - 1.5 * (q[3] - q[1]) AS low, q[3] + 1.5 * (q[3] - q[1]) AS high
    FROM cents WHERE value IS NOT NULL GROUP BY series
)
SELECT series, count(value) AS value_count, q[1] / 100 AS q1, q[2] / 100 AS median, q[3] / 100 AS q3,
       min(value) FILTER (value BETWEEN low AND high) / 100 AS lower_whisker,
       max(value) FILTER (value BETWEEN low AND high) / 100 AS upper_whisker,
       count(*) FILTER (value NOT BETWEEN low AND high) AS outlier_count
FROM cents JOIN boxes USING (series)
GROUP BY series, q
