WITH addresses AS (
    SELECT country, region, state, city, postal_code,
           min(created_at) AS created_at, max(updated_at) AS updated_at,
           if(min(received_at) < '2025-01-01', 1, 2) AS first_run
    FROM raw_locations
    WHERE created_at IS NOT NULL AND updated_at IS NOT NULL
      AND greatest(0, length(postal_code) - 20, length(country) - 100, length(region) - 100,
                   length(state) - 100, length(city) - 100) = 0
    GROUP BY ALL
)
SELECT country, region, state, city, postal_code,
       row_number() OVER (ORDER BY first_run, country NULLS FIRST, region NULLS FIRST,
                          state NULLS FIRST, city NULLS FIRST, postal_code NULLS FIRST) AS location_sk,
       created_at, updated_at, first_run
FROM addresses
