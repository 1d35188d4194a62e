-- Per (activity_date, owner) over live conversations: distinct uuids, minutes, engagement.
SELECT CAST(created_at AS DATE) AS activity_date, owner_id,
       CAST(count(DISTINCT conversation_uuid) AS BIGINT) AS conversation_count,
       CAST(sum(conversation_length_minutes) AS BIGINT) AS total_minutes,
       coalesce(sum(conversation_length_minutes) >= 1, false) AS is_engaged
FROM (
:sql(stage_conversations)
) WHERE is_deleted = false
GROUP BY 1, 2
