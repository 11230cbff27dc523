SELECT strftime(created_at, '%Y-%m') AS month,
       count(*) AS registrations,
       count(DISTINCT customer_key) AS distinct_customers
FROM raw_customers
WHERE created_at IS NOT NULL
GROUP BY ALL
