-- Least-squares line of weekly active users over weeks since the first week.
WITH w AS (
:sql(weekly_active_users)
), p AS (
    SELECT CAST(week_start_date - (SELECT min(week_start_date) FROM w) AS DOUBLE) / 7 AS x,
           CAST(weekly_active_users AS DOUBLE) AS y FROM w
)
SELECT count(*) AS n_weeks,
       CASE WHEN count(*) >= 2 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(y) > 0 THEN regr_r2(y, x) END AS r_squared
FROM p
