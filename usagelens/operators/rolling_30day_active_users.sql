-- Per day: distinct known owners active that day and in the 30 days ending that day.
WITH od AS (
    SELECT DISTINCT owner_id, CAST(created_at AS DATE) AS d
    FROM conversation WHERE is_deleted = false AND owner_id IS NOT NULL
), spine AS (
    SELECT CAST(unnest(generate_series(
        (SELECT min(CAST(created_at AS DATE)) FROM conversation WHERE is_deleted = false),
        :as_of, INTERVAL 1 DAY)) AS DATE) AS date_key
)
SELECT s.date_key,
       CAST(count(DISTINCT CASE WHEN od.d = s.date_key THEN od.owner_id END) AS BIGINT) AS daily_active_users,
       CAST(count(DISTINCT od.owner_id) AS BIGINT) AS active_users_30d
FROM spine s LEFT JOIN od ON od.d BETWEEN s.date_key - 29 AND s.date_key
GROUP BY s.date_key
