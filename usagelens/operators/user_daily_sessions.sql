-- Per (session start date, owner): sessions of live conversations split by
-- starts more than 30 minutes apart, rows, the most rows in one session, and
-- summed session spans in minute boundaries from first start to latest end.
-- Sessions are numbered over distinct (start, id) keys, so rows sharing a key
-- (versions and repeats) always share a session.
WITH c AS (
    SELECT id, owner_id, created_at, greatest(created_at, coalesce(updated_at, created_at)) AS e
    FROM conversation WHERE is_deleted = false AND owner_id IS NOT NULL
), k AS (
    SELECT DISTINCT owner_id, created_at, id FROM c
), f AS (
    SELECT *, CASE WHEN lag(created_at) OVER w IS NULL
                     OR epoch(created_at) - epoch(lag(created_at) OVER w) > 1800 THEN 1 ELSE 0 END AS new_session
    FROM k WINDOW w AS (PARTITION BY owner_id ORDER BY created_at, id)
), s AS (
    SELECT *, sum(new_session) OVER (PARTITION BY owner_id ORDER BY created_at, id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_id
    FROM f
), per_session AS (
    SELECT c.owner_id, s.session_id, min(c.created_at) AS st, max(c.e) AS en, count(*) AS n
    FROM c JOIN s USING (owner_id, created_at, id) GROUP BY 1, 2
)
SELECT CAST(st AS DATE) AS activity_date, owner_id, count(*) AS sessions, CAST(sum(n) AS BIGINT) AS conversations,
       max(n) AS max_conversations_per_session,
       CAST(sum((epoch_us(date_trunc('minute', en)) - epoch_us(date_trunc('minute', st))) // 60000000) AS BIGINT) AS session_minutes
FROM per_session GROUP BY 1, 2
