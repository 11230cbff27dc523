WITH seen AS (
    SELECT *, count(*) OVER (PARTITION BY product_key) AS own
    FROM (SELECT DISTINCT customer_key, session_id, product_key FROM browsing_history)
    WHERE session_id IS NOT NULL
), pairs AS (
    SELECT a.product_key, b.product_key AS similar_product_key,
           count(*) AS shared_sessions, shared_sessions / sqrt(a.own * b.own) AS similarity
    FROM seen a JOIN seen b USING (customer_key, session_id)
    WHERE a.product_key <> b.product_key
    GROUP BY a.product_key, b.product_key, a.own, b.own
    HAVING shared_sessions >= 2
)
SELECT product_key,
       row_number() OVER (
           PARTITION BY product_key ORDER BY round(similarity, 9) DESC, similar_product_key
       )::INT AS position,
       similar_product_key, shared_sessions, similarity
FROM pairs
QUALIFY position <= 5
