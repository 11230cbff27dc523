WITH periods AS (
    SELECT unnest(['date', 'month', 'hour', 'weekday']) AS grain,
           unnest(string_split(strftime(created_at, '%Y-%m-%d %Y-%m %H %A'), ' ')) AS period,
           total_amount
    FROM raw_transactions
    WHERE created_at IS NOT NULL
), dated AS (
    SELECT grain, period,
           count(*) AS transaction_count,
           coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS total_sales
    FROM periods
    GROUP BY ALL
), weekdays AS (
    SELECT 'weekday' AS grain, dayname(DATE '2023-12-31' + range::INT) AS period, range AS place
    FROM range(1, 8)
)
SELECT grain, period, row_number() OVER (PARTITION BY grain ORDER BY period)::INT AS position,
       transaction_count, total_sales
FROM dated WHERE grain <> 'weekday'
UNION ALL
SELECT grain, period, place::INT, transaction_count, total_sales
FROM weekdays LEFT JOIN dated USING (grain, period)
