WITH counts AS (
    SELECT viewed_at::DATE - range::INT AS window_start, product_key,
           count(DISTINCT view_id) AS view_count
    FROM browsing_history, range(7)
    GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY view_count DESC, product_key)::INT
           AS position,
       product_key, view_count
FROM counts
QUALIFY position <= 5
