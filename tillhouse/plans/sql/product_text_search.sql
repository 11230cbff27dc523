WITH words AS (
    SELECT product_key, product_name,
           unnest(regexp_extract_all(
               translate(concat_ws(' ', product_name, description),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[\p{L}\p{N}]+')) AS word
    FROM product_catalog
)
SELECT product_key, product_name, count(DISTINCT word)::INT AS matched_words, count(*) AS hits,
       row_number() OVER (ORDER BY matched_words DESC, hits DESC, product_key) AS search_rank
FROM words
WHERE word IN ('waterproof', 'bamboo', 'lantern')
GROUP BY product_key, product_name
