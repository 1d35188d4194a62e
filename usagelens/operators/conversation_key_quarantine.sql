-- Every staged conversation row with the first failed key check.
SELECT id AS conversation_id, uuid AS conversation_uuid,
       CASE WHEN id IS NULL THEN 'null_id'
            WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'repeated_id'
            WHEN uuid IS NOT NULL AND count(*) OVER (PARTITION BY uuid) > 1 THEN 'repeated_uuid'
       END AS quarantine_reason
FROM conversation
