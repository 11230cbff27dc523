WITH wide AS (
    SELECT COLUMNS('(.*_at)$') AS "raw_customers.\1" FROM raw_customers
    UNION ALL BY NAME SELECT COLUMNS('(.*_at)$') AS "raw_products.\1" FROM raw_products
    UNION ALL BY NAME SELECT COLUMNS('(.*_at)$') AS "raw_locations.\1" FROM raw_locations
    UNION ALL BY NAME SELECT COLUMNS('(.*_at)$') AS "raw_transactions.\1" FROM raw_transactions
    UNION ALL BY NAME
    SELECT created_at AS "raw_transaction_items.created_at" FROM raw_transaction_items
    UNION ALL BY NAME
    SELECT min(created_at) AS first_purchase, max(created_at) AS last_purchase
    FROM raw_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id
    UNION ALL BY NAME SELECT NULL::TIMESTAMP AS last_purchase
), sorted AS (
    SELECT series, count(value) AS n, min(value) AS earliest, max(value) AS latest,
           date_trunc('second', earliest) AS origin,
           list(epoch_us(value) ORDER BY value) FILTER (value IS NOT NULL) AS micros
    FROM wide UNPIVOT INCLUDE NULLS (value FOR series IN (COLUMNS(*)))
    GROUP BY series
), figures AS (
    SELECT *, [one - epoch_us(origin) FOR one IN micros] AS later, [
        origin + to_seconds((later[place // 4 + 1] * (4 - place % 4)
                             + later[(place + 3) // 4 + 1] * (place % 4)) // 4000000)
        FOR place IN [n - 1, 2 * (n - 1), 3 * (n - 1)]
    ] AS quartiles
    FROM sorted
)
SELECT series, n AS value_count,
       origin + to_seconds((list_sum(later) // nullif(n * 1000000, 0))::BIGINT) AS mean,
       earliest, quartiles[1] AS p25, quartiles[2] AS median, quartiles[3] AS p75, latest
FROM figures
