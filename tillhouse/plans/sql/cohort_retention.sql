WITH orders AS (
    SELECT *, date_trunc('month', min(created_at) OVER (PARTITION BY customer_id)) AS cohort
    FROM (SELECT DISTINCT * FROM raw_transactions)
    WHERE customer_id IS NOT NULL AND year(created_at) IN (2024, 2025)
), sizes AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM orders GROUP BY cohort
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       date_diff('month', cohort, date_trunc('month', created_at))::INT AS months_since,
       cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention,
       coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS revenue
FROM orders JOIN sizes USING (cohort)
GROUP BY 1, 2, 3
