WITH baskets AS (
    SELECT DISTINCT transaction_id, product_id FROM raw_transaction_items
    WHERE quantity > 0 AND transaction_id IS NOT NULL AND product_id IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS own,
           (SELECT count(DISTINCT transaction_id) FROM baskets) AS total
    FROM baskets
)
SELECT a.product_id AS antecedent_id, b.product_id AS consequent_id,
       count(*) AS pair_count,
       pair_count / a.total AS support,
       pair_count / a.own AS confidence,
       confidence / (b.own / a.total) AS lift
FROM counted a JOIN counted b ON a.transaction_id = b.transaction_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.own, b.own, a.total
HAVING pair_count >= 5 AND 10 * pair_count >= a.own
