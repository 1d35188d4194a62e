-- Per user id: signup time, first live conversation and the midnights between.
WITH s AS (
    SELECT ID AS user_id, min(strptime(CREATED_AT, '%m/%d/%Y %H:%M:%S')) AS signup_at FROM users GROUP BY ID
), f AS (
    SELECT owner_id, min(created_at) AS first_conversation_at FROM conversation
    WHERE is_deleted = false GROUP BY owner_id
)
SELECT s.user_id, s.signup_at, f.first_conversation_at,
       CAST(CAST(f.first_conversation_at AS DATE) - CAST(s.signup_at AS DATE) AS BIGINT) AS days_to_first_conversation
FROM s LEFT JOIN f ON f.owner_id = s.user_id
