-- Failure counts of the eight declared checks on staged users and conversations.
WITH c AS (SELECT * FROM (
:sql(stage_conversations)
)), u AS (SELECT * FROM (
:sql(stage_users)
)), r AS (
    SELECT 'stg_conversation' AS model, 'conversation_id' AS column_name, 'unique' AS test,
           (SELECT count(*) FROM (SELECT conversation_id FROM c WHERE conversation_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'stg_conversation', 'conversation_id', 'not_null', (SELECT count(*) FROM c WHERE conversation_id IS NULL)
    UNION ALL SELECT 'stg_conversation', 'conversation_uuid', 'unique',
           (SELECT count(*) FROM (SELECT conversation_uuid FROM c WHERE conversation_uuid IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'stg_users', 'user_id', 'unique',
           (SELECT count(*) FROM (SELECT user_id FROM u WHERE user_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'stg_users', 'user_id', 'not_null', (SELECT count(*) FROM u WHERE user_id IS NULL)
    UNION ALL SELECT 'stg_users', 'email', 'unique',
           (SELECT count(*) FROM (SELECT email FROM u WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'stg_users', 'email', 'not_null', (SELECT count(*) FROM u WHERE email IS NULL)
    UNION ALL SELECT 'stg_users', 'uuid', 'unique',
           (SELECT count(*) FROM (SELECT uuid FROM u WHERE uuid IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
)
SELECT model, column_name, test, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM r
