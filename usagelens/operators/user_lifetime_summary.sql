-- All-time live usage per known owner.
SELECT owner_id,
       CAST(count(DISTINCT conversation_uuid) AS BIGINT) AS conversation_count,
       CAST(coalesce(sum(conversation_length_minutes), 0) AS BIGINT) AS total_minutes,
       CAST(count(DISTINCT CASE WHEN conversation_length_minutes >= 1 THEN conversation_uuid END) AS BIGINT) AS engaged_conversation_count,
       CAST(count(DISTINCT CAST(created_at AS DATE)) AS BIGINT) AS active_days,
       min(created_at) AS first_conversation_at,
       max(created_at) AS last_conversation_at
FROM (
:sql(stage_conversations)
) WHERE is_deleted = false AND owner_id IS NOT NULL
GROUP BY owner_id
