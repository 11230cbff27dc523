WITH days AS (
    SELECT unnest(generate_series(
        DATE '2023-01-01', greatest(DATE '2025-12-31', max(received_at)::DATE), INTERVAL 1 DAY
    ))::DATE AS d
    FROM raw_transactions
)
SELECT strftime(d, '%Y%m%d')::INT AS date_id, d AS full_date,
       dayofweek(d)::INT AS day_of_week, dayname(d) AS day_name,
       day(d)::INT AS day_of_month, dayofyear(d)::INT AS day_of_year, week(d)::INT AS week_of_year,
       month(d)::INT AS month_number, monthname(d) AS month_name,
       quarter(d)::INT AS quarter, year(d)::INT AS year,
       dayofweek(d) IN (0, 6) AS is_weekend, false AS is_holiday, NULL::VARCHAR AS holiday_name
FROM days
