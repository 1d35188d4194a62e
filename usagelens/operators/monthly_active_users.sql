-- Active and engaged users and minutes per calendar month through the month of :as_of.
WITH c AS (
    SELECT * FROM (
:sql(stage_conversations)
    ) WHERE is_deleted = false AND CAST(created_at AS DATE) <= :as_of
), per_user AS (
    SELECT CAST(date_trunc('month', created_at) AS DATE) AS mth, owner_id, sum(conversation_length_minutes) AS m
    FROM c GROUP BY 1, 2
), per_month AS (
    SELECT mth, count(owner_id) AS active, count(CASE WHEN m >= 1 THEN owner_id END) AS engaged,
           coalesce(sum(m), 0) AS total
    FROM per_user GROUP BY mth
), spine AS (
    SELECT CAST(unnest(generate_series((SELECT min(mth) FROM per_month),
                                       CAST(date_trunc('month', :as_of) AS DATE), INTERVAL 1 MONTH)) AS DATE) AS month_start
)
SELECT s.month_start,
       CAST(coalesce(active, 0) AS BIGINT) AS monthly_active_users,
       CAST(coalesce(engaged, 0) AS BIGINT) AS monthly_engaged_users,
       CAST(coalesce(total, 0) AS BIGINT) AS monthly_total_minutes,
       coalesce(CAST(total AS DOUBLE) / nullif(active, 0), 0.0) AS monthly_average_minutes
FROM spine s LEFT JOIN per_month p ON p.mth = s.month_start
