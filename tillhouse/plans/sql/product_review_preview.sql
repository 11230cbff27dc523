SELECT product_key, shown::INT AS review_number, product_name, price.current_price,
       reviews[shown].rating AS rating, reviews[shown].review_text[1:50] AS review_preview
FROM product_catalog, range(3) numbers(shown)
WHERE if(coalesce(len(reviews), 0) = 0, shown = 0, shown BETWEEN 1 AND len(reviews))
