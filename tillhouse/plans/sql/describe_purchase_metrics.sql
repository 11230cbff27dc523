WITH buyers AS (
    SELECT count(*) AS transaction_count,
           coalesce(sum(total_amount), 0) AS total_spend,
           (100 * total_spend)::BIGINT / (100 * transaction_count) AS avg_transaction_value,
           DATE '2026-01-01' - min(created_at)::DATE AS days_since_first_purchase,
           DATE '2026-01-01' - max(created_at)::DATE AS days_since_last_purchase,
           (epoch_us(max(created_at)) - epoch_us(min(created_at))) // 86400000000
               AS purchase_timespan,
           purchase_timespan / transaction_count AS purchase_frequency
    FROM raw_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id
), wide AS (
    SELECT COLUMNS(*)::DOUBLE FROM buyers UNION ALL BY NAME SELECT NULL::DOUBLE AS total_spend
)
SELECT metric, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS minimum, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS p75, max(value) AS maximum
FROM wide UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
GROUP BY metric
