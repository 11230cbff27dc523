SELECT country,
       count(*) AS transaction_count,
       coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS total_sales,
       (100 * total_sales)::BIGINT / (100 * transaction_count) AS avg_transaction_value,
       row_number() OVER (ORDER BY total_sales DESC, country)::INT AS sales_rank,
       sales_rank <= 10 AS top_ten
FROM raw_transactions JOIN raw_locations USING (location_id)
WHERE country IS NOT NULL
GROUP BY country
