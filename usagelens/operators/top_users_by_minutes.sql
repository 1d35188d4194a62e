-- The 100 known owners with the most live minutes, ties by owner id.
WITH t AS (
    SELECT owner_id, CAST(coalesce(sum(conversation_length_minutes), 0) AS BIGINT) AS total_minutes
    FROM (
:sql(stage_conversations)
    ) WHERE is_deleted = false AND owner_id IS NOT NULL GROUP BY owner_id
)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY total_minutes DESC, owner_id) AS INTEGER) AS rank, owner_id, total_minutes
    FROM t
) WHERE rank <= 100
