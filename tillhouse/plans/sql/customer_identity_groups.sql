WITH RECURSIVE claims AS (
    SELECT customer_id, unnest([1, 2, 3]) AS kind,
           unnest([customer_key,
                   translate(regexp_replace(email, '^ +| +$', '', 'g'),
                             'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   regexp_replace(phone, '[^0-9]', '', 'g')]) AS value
    FROM raw_customers
), anchored AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY kind, value) AS anchor
    FROM claims WHERE value <> ''
), links(here, there) AS (
    SELECT customer_id, anchor FROM anchored UNION SELECT anchor, customer_id FROM anchored
), reach(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM raw_customers
    UNION
    SELECT there, origin FROM reach JOIN links ON here = customer_id WHERE origin < there
), groups AS (
    SELECT customer_id, min(origin) AS group_id FROM reach GROUP BY customer_id
)
SELECT customer_id, group_id,
       count(*) OVER (PARTITION BY group_id) AS group_size,
       count(DISTINCT customer_key) OVER (PARTITION BY group_id) AS key_count
FROM groups JOIN raw_customers USING (customer_id)
