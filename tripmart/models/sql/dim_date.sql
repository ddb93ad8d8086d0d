WITH days AS (
    SELECT unnest(range(
        TIMESTAMP '2025-01-01',
        timezone('America/New_York', max(_loaded_at))::DATE + INTERVAL 1 YEAR,
        INTERVAL 1 DAY
    ))::DATE AS d
    FROM raw_trips
)
SELECT d AS date_day, year(d) AS year, quarter(d) AS quarter, month(d) AS month,
    monthname(d) AS month_name, week(d) AS iso_week, dayofweek(d) + 1 AS day_of_week,
    dayname(d) AS day_name, isodow(d) > 5 AS is_weekend,
    d - (day(d) - 1)::INT AS month_start_date, d - (isodow(d) - 1)::INT AS week_start_date
FROM days
