WITH parsed AS (
    SELECT doc_id, TRY_CAST(body AS JSON) AS doc,
           [entry ->> '$' FOR entry IN json_extract(doc, '$.preferences.favorite_categories[*]')
            IF json_type(entry) = 'VARCHAR'] AS names
    FROM raw_documents WHERE collection_name = 'customers'
)
SELECT doc_id,
       if(json_type(doc, 'customer_key') = 'VARCHAR', doc ->> 'customer_key', NULL) AS customer_key,
       concat_ws(' ',
                 if(json_type(doc, 'first_name') = 'VARCHAR', doc ->> 'first_name', NULL),
                 if(json_type(doc, 'last_name') = 'VARCHAR', doc ->> 'last_name', NULL))
           AS display_name,
       coalesce(array_to_string(names, ', '), '') AS favorite_categories,
       len(names)::INT AS category_count
FROM parsed
WHERE json_type(doc) = 'OBJECT'
