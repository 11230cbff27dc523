WITH buyers AS (
    SELECT customer_id,
           (DATE '2026-01-01' - max(created_at)::DATE)::INT AS recency_days,
           count(*) AS transaction_count,
           coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS total_spend
    FROM raw_transactions
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
), quintiles AS (
    -- No spend lies between an interpolated edge and the sorted value just below it.
    SELECT list(total_spend ORDER BY total_spend) AS sorted,
           [sorted[1 + (fifth * (len(sorted) - 1)) // 5] FOR fifth IN [1, 2, 3, 4]] AS edges
    FROM buyers
), segments AS (
    SELECT buyers.*,
           CASE WHEN recency_days > 180 THEN '181+ days'
                WHEN recency_days > 90 THEN '91-180 days'
                WHEN recency_days > 60 THEN '61-90 days'
                WHEN recency_days > 30 THEN '31-60 days'
                WHEN recency_days > 0 THEN '1-30 days' END AS recency_segment,
           CASE WHEN transaction_count > 20 THEN '21+ transactions'
                WHEN transaction_count > 10 THEN '11-20 transactions'
                WHEN transaction_count > 5 THEN '6-10 transactions'
                WHEN transaction_count > 1 THEN '2-5 transactions'
                ELSE '1 transaction' END AS frequency_segment,
           CASE WHEN total_spend <= 0 THEN NULL
                WHEN total_spend <= edges[1] THEN 'Bottom 20%'
                WHEN total_spend <= edges[2] THEN '20-40%'
                WHEN total_spend <= edges[3] THEN '40-60%'
                WHEN total_spend <= edges[4] THEN '60-80%'
                ELSE 'Top 20%' END AS monetary_segment
    FROM buyers, quintiles
), labels(dimension, names) AS (
    VALUES ('recency', ['1-30 days', '31-60 days', '61-90 days', '91-180 days', '181+ days']),
           ('frequency', ['1 transaction', '2-5 transactions', '6-10 transactions',
                          '11-20 transactions', '21+ transactions']),
           ('monetary', ['Bottom 20%', '20-40%', '40-60%', '60-80%', 'Top 20%'])
)
SELECT dimension, names[place] AS segment, place::INT AS position,
       (SELECT count(*) FROM segments
        WHERE names[place] IN (recency_segment, frequency_segment, monetary_segment))
           AS customer_count
FROM labels, range(1, 6) places(place)
