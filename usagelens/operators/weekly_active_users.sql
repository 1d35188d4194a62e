-- Active and engaged users, minutes and conversations per user for each
-- Monday week holding any conversation row, from the first week with a live
-- row through the week starting on or before :as_of.
WITH c AS (
    SELECT * FROM (
:sql(stage_conversations)
    )
), per_user AS (
    SELECT CAST(date_trunc('week', created_at) AS DATE) AS w, owner_id,
           count(DISTINCT conversation_uuid) AS cc, sum(conversation_length_minutes) AS m
    FROM c WHERE is_deleted = false GROUP BY 1, 2
), per_week AS (
    SELECT w, count(owner_id) AS active, count(CASE WHEN m >= 1 THEN owner_id END) AS engaged,
           coalesce(sum(m), 0) AS total, sum(cc) AS convs
    FROM per_user GROUP BY w
), weeks AS (
    SELECT DISTINCT CAST(date_trunc('week', created_at) AS DATE) AS w FROM c
)
SELECT weeks.w AS week_start_date,
       CAST(coalesce(p.active, 0) AS BIGINT) AS weekly_active_users,
       CAST(coalesce(p.engaged, 0) AS BIGINT) AS weekly_engaged_users,
       CAST(coalesce(p.total, 0) AS BIGINT) AS weekly_total_conversation_length_minutes,
       coalesce(CAST(p.total AS DOUBLE) / nullif(p.active, 0), 0.0) AS weekly_average_conversation_length_minutes,
       coalesce(CAST(p.convs AS DOUBLE) / nullif(p.active, 0), 0.0) AS weekly_conversation_count_per_user
FROM weeks LEFT JOIN per_week p ON p.w = weeks.w
WHERE weeks.w <= :as_of AND weeks.w >= (SELECT min(w) FROM per_week)
