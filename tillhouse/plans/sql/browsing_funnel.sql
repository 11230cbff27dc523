WITH sessions AS (
    SELECT * FROM browsing_history
    WHERE session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_key, session_id ORDER BY viewed_at, view_id) = 1
), steps AS (
    SELECT customer_key, session_id, unnest(actions, recursive := true) FROM browsing_history
), additions AS (
    SELECT customer_key, session_id, min(action_at) AS added_at
    FROM steps WHERE action_type = 'add_to_cart' GROUP BY ALL
), checkouts AS (
    SELECT DISTINCT customer_key, session_id, true AS checked_out
    FROM steps JOIN additions USING (customer_key, session_id)
    WHERE action_type = 'start_checkout' AND action_at >= added_at
)
SELECT strftime(viewed_at, '%Y-%m') AS month,
       coalesce(translate(device, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                'unknown') AS device,
       count(*) AS session_count,
       count(added_at) AS cart_sessions,
       count(checked_out) AS checkout_sessions,
       checkout_sessions / session_count AS checkout_rate
FROM sessions
LEFT JOIN additions USING (customer_key, session_id)
LEFT JOIN checkouts USING (customer_key, session_id)
GROUP BY 1, 2
