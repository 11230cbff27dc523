WITH latest AS (
    SELECT * FROM raw_inventory
    WHERE product_id IS NOT NULL AND location_id IS NOT NULL
      AND count_date IS NOT NULL AND quantity_on_hand IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, location_id
        ORDER BY count_date DESC, updated_at DESC NULLS LAST, inventory_id DESC) = 1
), demand AS (
    SELECT product_id, sum(quantity) AS units
    FROM (SELECT DISTINCT * FROM raw_transaction_items)
    WHERE quantity > 0 AND created_at::DATE BETWEEN '2025-12-02' AND '2025-12-31'
    GROUP BY product_id
)
SELECT product_id, location_id, count_date,
       quantity_on_hand::BIGINT - quantity_reserved AS quantity_available,
       reorder_point, reorder_quantity,
       coalesce(units, 0)::BIGINT AS units_last_30_days
FROM latest LEFT JOIN demand USING (product_id)
WHERE quantity_available <= reorder_point
