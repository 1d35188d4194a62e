-- Per Monday week with live rows: the known owner with the most live minutes
-- (smallest id on ties), their minutes, all live minutes and their share.
WITH per_user AS (
    SELECT CAST(date_trunc('week', created_at) AS DATE) AS week_start_date, owner_id,
           coalesce(sum(conversation_length_minutes), 0) AS m
    FROM (
:sql(stage_conversations)
    ) WHERE is_deleted = false GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY week_start_date ORDER BY m DESC, owner_id) AS rn
    FROM per_user WHERE owner_id IS NOT NULL
), totals AS (
    SELECT week_start_date, CAST(sum(m) AS BIGINT) AS total_minutes FROM per_user GROUP BY 1
)
SELECT t.week_start_date, r.owner_id AS top_owner_id, CAST(r.m AS BIGINT) AS top_owner_minutes, t.total_minutes,
       CASE WHEN t.total_minutes > 0 THEN CAST(r.m AS DOUBLE) / t.total_minutes END AS top_owner_share
FROM totals t LEFT JOIN ranked r ON r.week_start_date = t.week_start_date AND r.rn = 1
