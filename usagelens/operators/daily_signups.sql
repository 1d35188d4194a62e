-- Ready signups per creation day (distinct ids, total and four segments),
-- from the first creation date of any user through :as_of within 2020-2030.
WITH u AS (
    SELECT * FROM (
:sql(stage_users)
    )
), per_day AS (
    SELECT CAST(created_at AS DATE) AS d,
           count(DISTINCT user_id) AS total,
           count(DISTINCT CASE WHEN is_demo_booked THEN user_id END) AS demo,
           count(DISTINCT CASE WHEN is_invite_flow THEN user_id END) AS invite_flow,
           count(DISTINCT CASE WHEN is_mic_available THEN user_id END) AS mic,
           count(DISTINCT CASE WHEN invited_by IS NOT NULL THEN user_id END) AS invited
    FROM u WHERE status = 'ready' AND created_at IS NOT NULL GROUP BY 1
), spine AS (
    SELECT CAST(unnest(generate_series(
               CASE WHEN (SELECT min(CAST(created_at AS DATE)) FROM u) IS NOT NULL THEN greatest((SELECT min(CAST(created_at AS DATE)) FROM u), DATE '2020-01-01') END,
               least(:as_of, DATE '2030-12-31'), INTERVAL 1 DAY)) AS DATE) AS date_key
)
SELECT s.date_key,
       CAST(coalesce(total, 0) AS BIGINT) AS daily_total_signups,
       CAST(coalesce(demo, 0) AS BIGINT) AS daily_demo_booked_signups,
       CAST(coalesce(invite_flow, 0) AS BIGINT) AS daily_invite_flow_signups,
       CAST(coalesce(mic, 0) AS BIGINT) AS daily_mic_available_signups,
       CAST(coalesce(invited, 0) AS BIGINT) AS daily_invited_signups
FROM spine s LEFT JOIN per_day p ON p.d = s.date_key
