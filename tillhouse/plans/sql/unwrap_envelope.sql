WITH parsed AS (
    SELECT *, TRY_CAST(body AS JSON) AS doc,
           if(json_type(doc) = 'ARRAY', json_extract(doc, '$[*]'), json_extract(doc, '$.data[*]'))
               AS records
    FROM api_responses WHERE http_status = 200
), listed AS (
    SELECT *, unnest(records) AS record, generate_subscripts(records, 1) - 1 AS place FROM parsed
)
SELECT response_id, place::INT AS position, source_name, endpoint,
       if(json_type(record, 'key') = 'VARCHAR', record ->> 'key', NULL) AS record_key,
       if(json_type(record, 'name') = 'VARCHAR', record ->> 'name', NULL) AS record_name,
       if(json_type(doc, '$.meta.total') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
          AND TRY_CAST(doc ->> '$.meta.total' AS DOUBLE) % 1 = 0,
          TRY_CAST(doc ->> '$.meta.total' AS BIGINT), NULL) AS total,
       if(json_type(doc, '$.meta.next_cursor') = 'VARCHAR', doc ->> '$.meta.next_cursor', NULL)
           AS next_cursor
FROM listed
