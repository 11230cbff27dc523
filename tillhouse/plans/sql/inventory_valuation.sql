WITH months AS (
    SELECT last_day(DATE '2024-01-01' + to_months(range::INT)) AS month_end FROM range(24)
), stock AS (
    SELECT month_end, product_id, quantity_on_hand
    FROM months JOIN raw_inventory ON count_date <= month_end
    WHERE product_id IS NOT NULL AND location_id IS NOT NULL AND quantity_on_hand IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY month_end, product_id, location_id
        ORDER BY count_date DESC, updated_at DESC NULLS LAST, inventory_id DESC) = 1
)
SELECT month_end, coalesce(category, 'unknown') AS category, count(*) AS pair_count,
       sum(quantity_on_hand)::BIGINT AS units_on_hand,
       coalesce(sum(quantity_on_hand * cost_price::DECIMAL(22, 2)), 0)::DECIMAL(22, 2) AS stock_value,
       count(*) - count(cost_price) AS unpriced_pairs
FROM stock LEFT JOIN raw_products USING (product_id)
GROUP BY ALL
