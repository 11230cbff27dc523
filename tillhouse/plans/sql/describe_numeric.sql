WITH wide AS (
    SELECT COLUMNS('(.*_price)')::DOUBLE AS "raw_products.\1" FROM raw_products
    UNION ALL BY NAME
    SELECT COLUMNS('(.*_amount)')::DOUBLE AS "raw_transactions.\1" FROM raw_transactions
    UNION ALL BY NAME
    SELECT COLUMNS('(quantity|unit_price|.*_amount|line_total)')::DOUBLE AS "raw_transaction_items.\1"
    FROM raw_transaction_items
    UNION ALL BY NAME
    SELECT count(*)::DOUBLE AS basket
    FROM raw_transaction_items WHERE transaction_id IS NOT NULL GROUP BY transaction_id
    UNION ALL BY NAME
    SELECT count(*)::DOUBLE AS orders, coalesce(sum(total_amount), 0)::DOUBLE AS spend
    FROM raw_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id
    UNION ALL BY NAME
    SELECT NULL::DOUBLE AS spend
)
SELECT series, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS minimum, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS p75, max(value) AS maximum
FROM wide UNPIVOT INCLUDE NULLS (value FOR series IN (COLUMNS(*)))
GROUP BY series
