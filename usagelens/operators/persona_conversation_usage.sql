-- Per persona row: live conversations matched by persona uuid.
WITH u AS (
    SELECT persona_uuid, count(DISTINCT conversation_uuid) AS cc, sum(conversation_length_minutes) AS m,
           count(DISTINCT owner_id) AS owners, max(created_at) AS last_at
    FROM (
:sql(stage_conversations)
    ) WHERE is_deleted = false AND persona_uuid IS NOT NULL GROUP BY persona_uuid
)
SELECT p.id AS persona_id, CAST(coalesce(cc, 0) AS BIGINT) AS conversation_count,
       CAST(coalesce(m, 0) AS BIGINT) AS total_minutes, CAST(coalesce(owners, 0) AS BIGINT) AS distinct_users,
       last_at AS last_conversation_at
FROM persona p LEFT JOIN u ON u.persona_uuid = p.uuid
