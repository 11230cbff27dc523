SELECT date_trunc('hour', created_at) AS hour_start,
       coalesce(channel, 'unknown') AS channel,
       count(*) AS order_count,
       coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS total_sales
FROM (SELECT DISTINCT * FROM raw_transactions)
WHERE received_at BETWEEN created_at AND created_at + INTERVAL 24 HOURS
GROUP BY 1, 2
