-- Each repeated non-NULL value of the columns declared unique.
SELECT 'stg_conversation' AS model, 'conversation_id' AS column_name, CAST(id AS VARCHAR) AS value, count(*) AS occurrences
FROM conversation WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'stg_conversation', 'conversation_uuid', uuid, count(*) FROM conversation WHERE uuid IS NOT NULL GROUP BY uuid HAVING count(*) > 1
UNION ALL
SELECT 'stg_users', 'user_id', CAST(ID AS VARCHAR), count(*) FROM users WHERE ID IS NOT NULL GROUP BY ID HAVING count(*) > 1
UNION ALL
SELECT 'stg_users', 'email', EMAIL, count(*) FROM users WHERE EMAIL IS NOT NULL GROUP BY EMAIL HAVING count(*) > 1
UNION ALL
SELECT 'stg_users', 'uuid', UUID, count(*) FROM users WHERE UUID IS NOT NULL GROUP BY UUID HAVING count(*) > 1
