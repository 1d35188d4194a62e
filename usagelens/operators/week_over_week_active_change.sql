-- Weekly active users against the week exactly seven days earlier.
WITH w AS (
:sql(weekly_active_users)
)
SELECT a.week_start_date, a.weekly_active_users, b.weekly_active_users AS previous_week_active_users,
       a.weekly_active_users - b.weekly_active_users AS change,
       CAST(a.weekly_active_users - b.weekly_active_users AS DOUBLE) / nullif(b.weekly_active_users, 0) AS pct_change
FROM w a LEFT JOIN w b ON b.week_start_date = a.week_start_date - 7
