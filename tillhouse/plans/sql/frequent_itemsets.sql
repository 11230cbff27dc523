WITH baskets AS (
    SELECT DISTINCT transaction_id, product_id FROM raw_transaction_items
    WHERE quantity > 0 AND transaction_id IS NOT NULL AND product_id IS NOT NULL
), needed AS (
    SELECT greatest(10, count(DISTINCT transaction_id) / 50000) FROM baskets
), twos AS (
    SELECT transaction_id, a.product_id AS p1, b.product_id AS p2
    FROM baskets a JOIN baskets b USING (transaction_id)
    WHERE p1 < p2
    QUALIFY count(*) OVER (PARTITION BY p1, p2) >= (FROM needed)
), threes AS (
    SELECT twos.*, product_id AS p3 FROM twos JOIN baskets USING (transaction_id)
    WHERE p2 < p3
    QUALIFY count(*) OVER (PARTITION BY p1, p2, p3) >= (FROM needed)
), fours AS (
    SELECT threes.*, product_id AS p4 FROM threes JOIN baskets USING (transaction_id)
    WHERE p3 < p4
    QUALIFY count(*) OVER (PARTITION BY p1, p2, p3, p4) >= (FROM needed)
)
SELECT p1 AS product_1, p2 AS product_2, p3 AS product_3, p4 AS product_4,
       2 + (p3 IS NOT NULL)::INT + (p4 IS NOT NULL)::INT AS set_size,
       count(*) AS basket_count
FROM (FROM twos UNION ALL BY NAME FROM threes UNION ALL BY NAME FROM fours)
GROUP BY ALL
