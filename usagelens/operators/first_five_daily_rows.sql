-- The first five days of the daily series.
SELECT * FROM (
:sql(daily_active_users)
) ORDER BY date_key LIMIT 5
