WITH orders AS (
    SELECT coalesce(strftime(t.created_at, '%Y-%m'), 'unknown') AS m,
           coalesce(country, 'unknown') AS c,
           coalesce(channel, 'unknown') AS h,
           customer_id, total_amount, is_return
    FROM (SELECT DISTINCT * FROM raw_transactions) t LEFT JOIN raw_locations USING (location_id)
)
SELECT grouping(m, c, h)::INT AS level,
       coalesce(m, 'ALL') AS month, coalesce(c, 'ALL') AS country, coalesce(h, 'ALL') AS channel,
       count(*) AS order_count,
       count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS total_sales,
       (100 * total_sales)::BIGINT / (100 * order_count) AS avg_order_value,
       count(*) FILTER (is_return) / order_count AS return_rate
FROM orders
GROUP BY CUBE (m, c, h)
HAVING count(*) > 0
