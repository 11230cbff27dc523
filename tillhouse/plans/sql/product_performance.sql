SELECT product_id, product_name, category, brand, p.unit_price, cost_price,
       count(*) AS times_sold,
       coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       coalesce(sum(line_total), 0)::DECIMAL(22, 2) AS total_revenue,
       (units_sold * cost_price)::DECIMAL(22, 2) AS total_cost,
       (total_revenue - total_cost)::DECIMAL(22, 2) AS total_profit,
       (100 * total_profit)::BIGINT / nullif((100 * total_revenue)::BIGINT, 0) AS profit_margin
FROM raw_transaction_items LEFT JOIN raw_products p USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6
