WITH parsed AS (
    SELECT doc_id, TRY_CAST(body AS JSON) AS doc FROM raw_documents WHERE collection_name = 'customers'
), listed AS (
    SELECT doc_id, doc, unnest(doc -> '$.addresses[*]') AS address,
           generate_subscripts(doc -> '$.addresses[*]', 1) - 1 AS place
    FROM parsed
)
SELECT doc_id, place::INT AS position,
       if(json_type(doc, 'customer_key') = 'VARCHAR', doc ->> 'customer_key', NULL) AS customer_key,
       if(json_type(address, 'type') = 'VARCHAR', address ->> 'type', NULL) AS address_type,
       if(json_type(address, 'city') = 'VARCHAR', address ->> 'city', NULL) AS city,
       if(json_type(address, 'country') = 'VARCHAR', address ->> 'country', NULL) AS country,
       if(json_type(address, 'is_default') = 'BOOLEAN', (address ->> 'is_default') = 'true', NULL)
           AS is_default
FROM listed
WHERE json_type(address) = 'OBJECT'
