-- Staged conversations: keys renamed, loader columns dropped, and the length
-- in minute boundaries crossed from start to end.
SELECT id AS conversation_id, uuid AS conversation_uuid, status, replica_uuid, persona_uuid,
       context_override, owner_id, webhook_url, is_deleted, created_at, updated_at,
       CAST((epoch_us(date_trunc('minute', updated_at)) - epoch_us(date_trunc('minute', created_at))) // 60000000 AS BIGINT) AS conversation_length_minutes
FROM conversation
