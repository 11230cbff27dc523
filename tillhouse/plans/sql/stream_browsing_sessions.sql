WITH marked AS (
    SELECT *, viewed_at > lag(viewed_at) OVER (PARTITION BY customer_key ORDER BY viewed_at)
                          + INTERVAL 30 MINUTES AS follows_pause
    FROM (SELECT DISTINCT * FROM browsing_history)
    WHERE received_at BETWEEN viewed_at AND viewed_at + INTERVAL 24 HOURS
), numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY customer_key ORDER BY viewed_at)
                  AS pauses
    FROM marked
)
SELECT customer_key, min(viewed_at) AS session_start, max(viewed_at) AS session_end,
       count(*) AS view_count, count(DISTINCT product_key) AS product_count,
       coalesce(sum(time_spent_seconds) FILTER (time_spent_seconds > 0), 0)::BIGINT AS seconds_spent
FROM numbered
GROUP BY customer_key, pauses
