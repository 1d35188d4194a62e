-- The date dimension for 2020-01-01 through 2030-12-31: calendar year, month,
-- day, weekday numbered from Sunday = 0, day of year, ISO week, quarter, and
-- Saturday/Sunday weekend flags.
WITH d AS (
    SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY)) AS DATE) AS date_key
)
SELECT date_key,
       CAST(year(date_key) AS INTEGER) AS year,
       CAST(month(date_key) AS INTEGER) AS month,
       CAST(day(date_key) AS INTEGER) AS day,
       CAST(dayofweek(date_key) AS INTEGER) AS day_of_week,
       CAST(dayofyear(date_key) AS INTEGER) AS day_of_year,
       CAST(weekofyear(date_key) AS INTEGER) AS week_of_year,
       CAST(quarter(date_key) AS INTEGER) AS quarter,
       dayofweek(date_key) IN (0, 6) AS is_weekend,
       dayofweek(date_key) BETWEEN 1 AND 5 AS is_weekday
FROM d
