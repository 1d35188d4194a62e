-- Live conversations, owners and minutes per (start date, replica).
SELECT CAST(created_at AS DATE) AS activity_date, replica_uuid,
       CAST(count(DISTINCT conversation_uuid) AS BIGINT) AS conversation_count,
       CAST(count(DISTINCT owner_id) AS BIGINT) AS active_users,
       CAST(coalesce(sum(conversation_length_minutes), 0) AS BIGINT) AS total_minutes
FROM (
:sql(stage_conversations)
) WHERE is_deleted = false
GROUP BY 1, 2
