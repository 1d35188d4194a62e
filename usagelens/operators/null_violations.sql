-- Staged rows breaking the three declared not-NULL checks.
SELECT 'stg_conversation' AS model, 'conversation_id' AS column_name, id AS row_id FROM conversation WHERE id IS NULL
UNION ALL SELECT 'stg_users', 'user_id', ID FROM users WHERE ID IS NULL
UNION ALL SELECT 'stg_users', 'email', ID FROM users WHERE EMAIL IS NULL
